"""Tokens, quality, licenses, leaks and chats against plain Python and the public tokenizer libraries."""

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from sluice.llm import byte_bpe, chat_format, decontamination, license_scan, quality_classifier, quality_rules, statistics, token_counts, trees


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(1)
    some = [32, 32, 10, 9, 0x2581, 0x3000, 160, 39, 115, 116]
    char = lambda: chr(draw.choice(some) if draw.random() < 0.4 else draw.choice([draw.randrange(32, 127), draw.randrange(0xA0, 0x2FF), 0x4E2D, 0x1F600]))
    return ["", "a", "<s> it's </s>", " " * 300, "ab" * 4000, *("".join(char() for _ in range(draw.randrange(80))) for _ in range(1500))]


def test_byte_tokens_equal_the_library(odd_texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        own = byte_bpe.BytePairEncoder(file.read(), byte_bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for text, packed in zip(odd_texts, own.encode(odd_texts)):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(packed) == text.encode()


def test_documents_round_trip_through_ids(corpus, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(corpus, path), path).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in rows) == sorted((r.doc_id, (r.text or "").encode()) for r in corpus.collect())
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_token_counts_equal_the_library(corpus, odd_texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        own = token_counts.PieceCounter(file.read())
    assert [own.count_text(t) for t in odd_texts] == [len(library.encode(t)) for t in odd_texts]
    for row in token_counts.count_tokens(corpus, path).join(corpus.select("doc_id", "text").distinct(), "doc_id").collect():
        assert (row.n_bytes, row.n_tokens) == (len((row.text or "").encode()), len(library.encode(row.text or "")))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        covered.update(range(i, i + 8) if often[window] > 1 else ())
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_document_counts_match_plain_python(spark, corpus):
    texts = [r.text or "" for r in corpus.collect()] + ["a b c d e f g h " * 3, "x\n\nx\n x\nx", "é é\x0bé", "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in statistics.document_statistics(docs).collect():
        assert tuple(row[1:6]) == plain_counts(texts[row.doc_id])


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up good and bad documents: bad ones are full of symbols or repeat a few words."""
    draw = random.Random(8)
    make = lambda n: ["".join(draw.choice("abcdefghijk") for _ in range(draw.randrange(2, 9))) for _ in range(n)]
    bad = lambda k: " ".join(w + "***" for w in make(60)) if k % 2 else " ".join(make(5) * 20)
    docs = [(k, bad(k) if k % 5 == 0 or k % 7 == 0 else " ".join(make(draw.randrange(25, 150)))) for k in range(400)]
    return (spark.createDataFrame([*docs, (1000, None), (1001, "")], "doc_id long, text string"),
            spark.createDataFrame([(k, int(k % 5 > 0 and k % 7 > 0)) for k in range(400)] + [(1000, None)], "doc_id long, quality int"))


def test_classifier_separates_held_out_documents(marked):
    docs, labels = marked
    scores = {r.doc_id: r.score for r in quality_classifier.classify_quality(docs, labels.where("doc_id % 4 <> 2")).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    held_out = [k for k in range(400) if k % 4 == 2]
    assert np.mean([(scores[k] >= 0.7) == (k % 5 > 0 and k % 7 > 0) for k in held_out]) > 0.95
    assert {r.score for r in quality_classifier.classify_quality(docs, labels.where("false")).collect()} == {0.5}


def test_quality_rules_keep_good_documents(marked):
    docs, labels = marked
    verdicts = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert np.mean([verdicts[k].kept == (k % 5 > 0 and k % 7 > 0) for k in range(400)]) > 0.98
    assert verdicts[1000].base_failed and verdicts[1001].base_failed and not verdicts[1000].kept


def test_constrained_trees_never_rise_with_the_column():
    draw = np.random.default_rng(0)
    x = draw.random((2000, 2))
    y = (draw.random(2000) < 0.5 + 0.4 * np.sin(9 * x[:, 0]) * x[:, 1]).astype(float)
    fitted = trees.fit_trees(x, y, monotone={0: -1})
    for other in (0.1, 0.5, 0.9):
        line = np.column_stack([np.linspace(0, 1, 300), np.full(300, other)])
        assert (np.diff(fitted.margin(line)) <= 1e-9).all()


def test_licenses(spark):
    notice = dict(reversed(license_scan.NOTICES))["bsd"].split()  # the first of them
    texts = ["The MIT-License; an Apache license. mit license!", "GNU General Public License", "gnu general license", None, "",
             "x " + " ".join([*notice[:9], "and", *notice[9:]]), "CC BY", "İmit license", "mité license"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    base = {k: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for k, r in rows.items()}
    assert base == {0: (8, 3, 1, 6, "apache,mit"), 1: (4, 1, 0, 0, "gpl"), 2: (3, 0, None, None, ""), 3: (0, 0, None, None, ""),
                    4: (0, 0, None, None, ""), 5: (len(notice) + 2, 0, None, None, ""), 6: (2, 1, 0, 0, "cc-by"),
                    7: (2, 0, None, None, ""), 8: (2, 0, None, None, "")}
    assert rows[5].labels == "bsd" and rows[3].score == 0 and rows[1].score == 1


def plain_scan(text):
    """Base phrases and notices of a text by plain search; a notice is tried at every word."""
    words = [w for w in re.split(license_scan.BETWEEN_WORDS, (text or "").translate(str.maketrans(license_scan.UPPER, license_scan.LOWER))) if w]
    starts, labels = [], set()
    for phrase, label in license_scan.PHRASES.items():
        parts = phrase.split()
        found = [k for k in range(len(words)) if words[k:k + len(parts)] == parts]
        starts += found
        labels |= {label} if found else set()
    base = set(labels)
    pairs = list(zip(words, words[1:]))
    for label, notice in license_scan.NOTICES:
        wanted = list(zip(notice.split(), notice.split()[1:]))
        for place in range(-len(wanted) - license_scan.MAX_SHIFT, len(pairs)):
            lengths = {}  # longest common subsequence of pairs that keep within the band around this place
            for i in range(len(wanted)):
                for at in range(place + i, place + i + license_scan.MAX_SHIFT + 1):
                    same = 0 <= at < len(pairs) and pairs[at] == wanted[i]
                    lengths[i, at] = max(lengths.get((i - 1, at - 1), 0) + same, lengths.get((i - 1, at), 0), lengths.get((i, at - 1), 0))
            if max(lengths.values()) >= license_scan.MIN_COVERAGE * len(wanted):
                labels.add(label)
    return len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels))


def test_licenses_match_a_plain_search(spark, empty):
    draw = random.Random(3)
    known = [text.split() for text in [*(text for _, text in license_scan.NOTICES), *license_scan.PHRASES]]
    texts = [None, "", "the license " * 15, "free software " * 12]
    for _ in range(60):  # made-up texts from changed, cut and shuffled notices
        words = []
        for _ in range(draw.randrange(1, 4)):
            part = list(draw.choice(known))
            for _ in range(draw.randrange(5)):
                at = draw.randrange(len(part))
                part[at:at + draw.randrange(2)] = draw.choice([[], ["word"], [part[at]] * 2])
                part = part or ["word"]
            if draw.random() < 0.15:
                draw.shuffle(part)
            words += part
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    got = {k: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for k, r in rows.items()}
    assert got == {k: plain_scan(text) for k, text in enumerate(texts)}
    assert rows[2].labels == rows[3].labels == "" and rows[2].score < 0.5
    assert license_scan.scan_licenses(empty).count() == 0


def test_each_part_of_a_license_tells_only_that_license(spark):
    docs = spark.createDataFrame([(k, f"some words before {text} and after") for k, (_, text) in enumerate(license_scan.NOTICES)], "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert {k: rows[k].labels for k in rows} == {k: label for k, (label, _) in enumerate(license_scan.NOTICES)}
    assert all(r.score == 1 for r in rows.values())


def test_leaks_are_found_whole_and_reworded(spark, empty):
    draw = random.Random(9)
    vocabulary = ["".join(draw.choice("abcdefghijk") for _ in range(draw.randrange(2, 8))) for _ in range(3000)]
    make = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    items = [make(draw.randrange(15, 60)) for _ in range(30)]
    docs, want = [], set()
    for k in range(150):
        text = make(200)
        if k % 3 < 2:
            item = k % 30
            words = items[item] if k % 3 == 0 else [draw.choice(vocabulary) if draw.random() < 0.12 else w.title() + "," for w in items[item]]
            text[50:50] = words
            want.add((k, item))
        docs.append((k, " ".join(text)))
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame([*docs, (900, None)], "doc_id long, text string"), bench).collect()}
    assert found <= want and len(found) >= 0.97 * len(want)
    assert decontamination.find_leaks(empty, bench).count() == 0


def test_large_benchmarks_are_found_like_small_ones(spark):
    draw = random.Random(2)
    vocabulary = ["".join(draw.choice("abcdefghijk") for _ in range(draw.randrange(2, 8))) for _ in range(6000)]
    make = lambda n: [draw.choice(vocabulary[:300] if draw.random() < 0.4 else vocabulary) for _ in range(n)]
    items = [make(draw.randrange(14, 40)) for _ in range(3000)] + [make(n) for n in (3, 5, 7)] + [[]]
    docs, exact, reworded = [], {(1000, 3000), (1000, 3001), (1000, 3002)}, set()
    for k in range(300):
        text, item = make(150), draw.randrange(3000)
        words = items[item] if k % 2 else [draw.choice(vocabulary) if draw.random() < 0.1 else w for w in items[item]]
        (exact if k % 2 else reworded).add((k, item))
        docs.append((k, " ".join(text[:70] + words + text[70:])))
    docs.append((1000, ", ".join(" ".join(items[k]).title() for k in (3002, 3000, 3001))))
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    rows = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    found = {(r.doc_id, r.item_id): r for r in rows}
    assert len(found) == len(rows) and exact <= set(found)
    assert all(found[key].share == 1 and found[key].start_word == 70 for key in exact if key[0] < 1000)
    assert len(reworded & set(found)) >= 0.9 * len(reworded)
    assert set(found) <= exact | reworded


def test_whole_items_match_a_plain_search():
    draw = random.Random(4)
    items = [np.array([draw.randrange(3) for _ in range(draw.randrange(1, 13))]) for _ in range(60)]
    texts = [[draw.randrange(-1, 3) for _ in range(draw.choice([0, 1, 5, 300]))] for _ in range(40)]
    row, term = np.repeat(np.arange(40), [len(t) for t in texts]), np.array(sum(texts, []))
    want = [(sum(map(len, texts[:k])) + at, item) for k, text in enumerate(texts) for at in range(len(text))
            for item, words in enumerate(items) if text[at:at + len(words)] == words.tolist()]
    assert sorted(decontamination.WholeItems(items).places(row, term)) == sorted(want)


def test_roles_are_recovered_without_markers(spark):
    # made-up chat turns
    chats = [("User: how are you?\n\nfine, thanks\n\nwhere is it?\n\nAssistant: there", ["user", "assistant", "user", "assistant"]),
             ("### System:\nbe brief\nand kind\n\n### Human:\nhello", ["system", "user"]), ("", []), (None, [])]
    frame = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(chats)], "conv_id long, text string")
    known = [("User: a\n\nb\n\nc\n\nAssistant: d", ["+user", "+assistant", "+user", "+assistant"])] * 20 + [(None, None)]
    model = chat_format.fit_roles(spark.createDataFrame(known, "text string, turn_roles array<string>"))
    parsed = chat_format.parse_transcripts(frame, model).select("*", chat_format.rendered().alias("chat"))
    rows = {r.conv_id: r for r in parsed.collect()}
    assert {k: [t.role for t in r.turns] for k, r in rows.items()} == {k: roles for k, (_, roles) in enumerate(chats)}
    assert rows[1].chat == "<|system|>\nbe brief\nand kind\n<|end|>\n<|user|>\nhello\n<|end|>"
