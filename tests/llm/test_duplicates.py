"""Duplicate detection against comparisons of all pairs."""

import random
import tracemalloc
from collections import Counter

import numpy as np

from sluice.llm import line_dedup, linking, near_dedup, passage_dedup
from sluice.llm.textblocks import aligned_places


def components(ids, linked):
    """The least id of each component, by union of all linked pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[:k]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes_match_all_pairs(corpus):
    sets = {r.doc_id: shingles(r.text) for r in corpus.collect()}
    near = lambda a, b: bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    found = near_dedup.near_duplicate_classes(corpus).collect()
    assert len(found) == corpus.count()
    assert {r.doc_id: r.class_id for r in found} == components(sorted(sets), near)


def test_all_classes_of_a_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 4)
    draw = random.Random(9)
    texts = []
    for k in range(12):
        words = [f"{k}-{draw.randrange(10**6)}" for _ in range(100)]
        texts += [" ".join(words[:100 - n]) for n in range(3)]
    draw.shuffle(texts)
    sketch = [0] * near_dedup.SKETCH_LONGS
    signatures = spark.createDataFrame([(i, [1], sketch) for i in range(len(texts))], "doc_id long, bands array<long>, sketch array<long>")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = near_dedup.near_duplicate_links(signatures, docs, 0.8)
    subject = [t.split("-")[0] for t in texts]
    assert {r.id: r.class_id for r in linking.linked_classes(links).collect()} == {i: subject.index(s) for i, s in enumerate(subject)}


def test_one_of_each_class_stays(corpus, empty):
    kept = near_dedup.keep_one_of_each(corpus)
    assert kept.columns == corpus.columns
    classes = {r.class_id for r in near_dedup.near_duplicate_classes(corpus).collect()}
    assert {r.doc_id for r in kept.collect()} == classes
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(3)
    common, own = draw.integers(1, 2**62, 400).astype(np.uint64), draw.integers(1, 2**62, (60, 100)).astype(np.uint64)
    row = np.repeat(np.arange(60), 500)
    shingle = np.column_stack([np.tile(common, (60, 1)), own]).reshape(-1)
    signature = near_dedup.prob_min_hash(row, shingle, np.ones(len(row)), 60)
    agree = np.mean([(signature[i] == signature[j]).mean() for i in range(60) for j in range(i)])
    assert abs(agree - 400 / 600) < 0.02


def test_repeated_blocks_leave_signatures_unchanged(spark):
    block, own = ([f"{name}{k}" for k in range(50)] for name in "ab")
    docs = spark.createDataFrame([(n, " ".join(block * n + own)) for n in (2, 12)], "doc_id long, text string")
    one, other = near_dedup.document_signatures(docs).collect()
    assert one.bands == other.bands and one.sketch == other.sketch


def test_chain_of_links_is_one_class(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    got = {r.id: r.class_id for r in linking.linked_classes(links).distinct().collect()}
    assert got == {k: 1 for k in range(1, 41)} | {50: 50, 51: 50}


def test_edit_distance_within_a_band():
    draw = random.Random(2)
    left, right = [], []
    for _ in range(1500):
        text = bytes(draw.choice(b"abc d") for _ in range(draw.randrange(30)))
        other = bytearray(text)
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(other) + 1)
            other[at:at + draw.randrange(2)] = bytes(draw.choice(b"abc") for _ in range(draw.randrange(2)))
        left.append(text)
        right.append(bytes(other))
    assert line_dedup.within_edits(left, right).tolist() == [edit_distance(a, b) <= 2 for a, b in zip(left, right)]


def test_repeated_lines_match_all_pairs(spark):
    draw = random.Random(4)
    base = ["".join(draw.choice("abcdefgh ") for _ in range(draw.choice([5, 20, 21, 30, 45]))) for _ in range(30)]
    rows = []
    for doc in range(60):
        lines = []
        for _ in range(draw.randrange(6)):
            line = draw.choice(base)
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                at = draw.randrange(len(line))
                line = line[:at] + draw.choice(["", "x", "yz"]) + line[at + draw.randrange(2):]
            lines.append(line)
        rows.append((doc, None if doc == 7 else "\n".join(lines)))
    places = [(doc, k, line.strip().encode()) for doc, text in rows if text for k, line in enumerate(text.split("\n")) if line.strip()]

    def near(i, j):
        a, b = places[i][2], places[j][2]
        return a == b or (min(len(a), len(b)) >= line_dedup.MIN_BYTES and abs(len(a) - len(b)) <= 2 and edit_distance(a, b) <= 2)

    first = components(range(len(places)), near)
    size = Counter(first.values())
    want = {places[i][:2]: places[f][:2] for i, f in first.items() if size[f] > 1}
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no): (r.first_doc, r.first_line) for r in found} == want


def test_only_partly_repeated_documents_lose_lines(spark):
    notice, own = "this notice stands below every page", "and these words stand in one document only, number "
    rows = [(k, f"{own}{'abcdefgh'[k] * 9}\n{notice}", "en") for k in range(4)] + [(9, f"{own}{'a' * 9}\n{notice}", "en"), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: rows[0][1], 9: rows[0][1], 10: None} | {k: rows[k][1].split("\n")[0] for k in (1, 2, 3)}


def test_pages_of_common_lines_are_no_copies(spark):
    line = lambda k: f"line {k} " + "abcdefghijklmnop"[k] * 30
    texts = ["\n".join(map(line, some)) for some in ([0, 1], [2, 3], [4, 5], [0, 2, 4, 6], [7, 7, 7], [0, 8, 9, 10], [0, 8, 9, 10])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    want = [[0, 1], [2, 3], [4, 5], [6], [7], [8, 9, 10], [8, 9, 10]]  # the last is a copy of the one before
    assert got == {k: "\n".join(map(line, some)) for k, some in enumerate(want)}


def test_fuzzy_passages_are_found_and_others_are_not(spark):
    draw = random.Random(6)
    make = lambda n: ["".join(draw.choice("abcdefghijk") for _ in range(7)) for _ in range(n)]
    passage, short = make(70), make(20)
    edited = [*passage[:30], "changed", *passage[31:50], *passage[51:]]
    texts = [make(90) + passage + make(40), make(15) + edited + make(100), make(60) + short, short + make(80), make(200), []]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(7, None)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.source_id, r.start_word, r.end_word, r.source_start, r.source_end) for r in found] == [(1, 0, 15, 84, 90, 160)]
    assert found[0].similarity > 0.95


def test_passages_with_other_text_between_them_are_each_found(spark):
    draw = random.Random(7)
    make = lambda n: ["".join(draw.choice("abcdefghijk") for _ in range(7)) for _ in range(n)]
    one, other = make(100), make(60)
    texts = [make(20) + one + make(70) + other + make(9), one + make(80) + other + make(30)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.start_word, r.end_word, r.source_start, r.source_end, r.similarity) for r in found) == [
        (0, 100, 20, 120, 1.0), (180, 240, 190, 250, 1.0)]


def test_passages_with_many_changed_words_are_found_whole(spark):
    draw = random.Random(11)
    make = lambda n: ["".join(draw.choice("abcdefghijk") for _ in range(7)) for _ in range(n)]
    rows = []
    for k in range(40):
        passage = make(60)
        edited = [f"changed{i}" if i % 10 == 5 else w for i, w in enumerate(passage)]
        rows += [(2 * k, " ".join(make(50) + passage + make(50))), (2 * k + 1, " ".join(make(70) + edited + make(50)))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.source_id, r.start_word, r.end_word, r.source_start, r.source_end) for r in found) == [
        (2 * k + 1, 2 * k, 70, 130, 50, 110) for k in range(40)]


def test_passages_of_phrases_from_many_documents_are_found(spark):
    draw = random.Random(12)
    make = lambda n: ["".join(draw.choice("abcdefghijk") for _ in range(7)) for _ in range(n)]
    passage = make(60)
    # every run of five words stands in an earlier document of its own
    texts = [make(30) + passage[k:k + 5] + make(30) for k in range(56)] + [make(30) + passage + make(30), make(50) + passage + make(9)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.source_id, r.start_word, r.end_word) for r in found] == [(57, 56, 50, 110)]


def test_passages_with_every_fifth_word_changed_are_found(spark):
    draw = random.Random(13)
    make = lambda n: ["".join(draw.choice("abcdefghijk") for _ in range(7)) for _ in range(n)]
    rows = []
    for k in range(40):
        passage = make(99)
        edited = [f"changed{i}" if i % 5 == 2 else w for i, w in enumerate(passage)]
        rows += [(2 * k, " ".join(make(50) + passage + make(50))), (2 * k + 1, " ".join(make(70) + edited + make(50)))]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.source_id) for r in found) == [(2 * k + 1, 2 * k) for k in range(40)]


def test_all_pairs_of_documents_with_a_passage_are_in_one_class(spark):
    draw = random.Random(14)
    make = lambda n: ["".join(draw.choice("abcdefghijk") for _ in range(7)) for _ in range(n)]
    passages = [make(80) for _ in range(3)]
    has = [draw.sample(range(3), draw.choice([0, 1, 1, 2])) for _ in range(24)]
    texts = []
    for some in has:
        text = make(20)
        for k in some:
            at = draw.randrange(5, 75)
            text += [*passages[k][:at], "changed", *passages[k][at + 1:], *make(60)]
        texts.append((len(texts), " ".join(text)))
    found = passage_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    place = lambda doc, start: has[doc][(start - 10) // 140]  # each passage has 80 words, with 60 others after it
    classes = {}
    for r in found:
        for doc, start in ((r.doc_id, r.start_word), (r.source_id, r.source_start)):
            classes.setdefault((r.first_id, r.first_word), set()).add((doc, place(doc, start)))
    assert sorted(map(sorted, classes.values())) == sorted([(doc, k) for doc, some in enumerate(has) if k in some] for k in range(3))


def test_aligned_places_are_a_longest_common_subsequence():
    draw = np.random.default_rng(8)
    for _ in range(200):
        left, right = (draw.integers(0, 6, draw.integers(0, 40)) for _ in range(2))
        table = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                table[i + 1, j + 1] = table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
        x, y = aligned_places(left, right, every=7)
        assert len(x) == table[-1, -1] and (left[x] == right[y]).all() and (np.diff(x) > 0).all() and (np.diff(y) > 0).all()


def test_linked_classes_of_chains_rings_and_stars(spark):
    chain = [(i, i + 1) for i in range(40, 60)]
    ring = [(1, 5), (5, 3), (3, 1), (3, 3)]
    star = [(100, 107), (104, 100), (100, 107)]
    got = linking.linked_classes(spark.createDataFrame(chain + ring + star, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted([(i, 40) for i in range(40, 61)] + [(i, 1) for i in (1, 3, 5)]
                                             + [(i, 100) for i in (100, 104, 107)])
    assert linking.linked_classes(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_places_of_long_near_copies_are_aligned_in_little_memory():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 1 << 62, 20_000)
    edited = text.copy()
    edited[50::100] = text[::100]  # changed words that the text has elsewhere
    tracemalloc.start()
    x, y = aligned_places(text, edited)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(x, np.flatnonzero(text == edited)) and np.array_equal(x, y)
    assert peak < 10_000_000


def test_aligned_places_are_the_earliest_ones():
    rng = np.random.default_rng(6)
    for size in range(2, 400):
        left = rng.integers(0, 3 + size % 40, size % 50)
        right = np.where(rng.random(len(left)) < 0.85, left, rng.integers(0, 60, len(left)))[rng.random(len(left)) < 0.95]
        right = np.concatenate([rng.integers(0, 9, size % 7), right, left[:size % 5]])
        longest = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, a in enumerate(left, 1):
            for j, b in enumerate(right, 1):
                longest[i, j] = longest[i - 1, j - 1] + 1 if a == b else max(longest[i - 1, j], longest[i, j - 1])
        i, j, pairs = len(left), len(right), []
        while longest[i, j]:
            if longest[i - 1, j] == longest[i, j]:
                i -= 1
            elif longest[i, j - 1] == longest[i, j]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
        x, y = aligned_places(left, right, every=7)
        assert list(zip(x, y)) == pairs[::-1]
