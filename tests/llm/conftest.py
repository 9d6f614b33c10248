import random

import pytest

SHAPE = "doc_id long, text string, lang string, n_words string, ids string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents with copies, near copies and odd rows; two extra columns have clashing names."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(2, 9))) for _ in range(900)]
    make = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    texts = [None, "", " \n\t", "one", "one", "a b", "é ñ #*$ %", "x" * 30_000, " ".join(make(9000))]
    for _ in range(25):
        words = make(draw.randrange(60, 200))
        texts.append("\n".join(" ".join(words[k:k + 15]) for k in range(0, len(words), 15)))
    for k in range(9, 24):
        words = texts[k].split(" ")
        for _ in range(k % 4):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        texts.append(" ".join(words))
    rows = [(k, text, "en", "?", "?") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[12]], SHAPE)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SHAPE)
