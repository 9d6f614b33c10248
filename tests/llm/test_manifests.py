"""Source mixes, token alignment and Merkle manifests against plain Python."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluice.llm import alignment, manifest, mixing
from sluice.llm.places import numbered

DOCS = "doc_id long, source string, lang string, n_chars long, text string, size string, place string"


@pytest.fixture(scope="module")
def docs(spark, corpus):
    """The made-up corpus under eight sources, one null and one with most rows, with repeated and null ids."""
    names = ["b", "b", "b", "b", "b", None, "é", "a", "zz", "", "c", "b"]
    rows = [(r.doc_id, names[k % 12], "en" if k % 5 else None, len(r.text or ""), r.text, "?", "?") for k, r in enumerate(corpus.collect())]
    rows += [(None, "b", "en", 3, "x y", "?", "?")] * 2 + [(None, "b", "en", 3, "y\nz", "?", "?")] + [(9, "b", "en", 3, f"t\n{k}", "?", "?") for k in range(3)] + [rows[14]] * 3
    rows += [(-k * 77_777_777_777, "far", None, 1, f"line\n{k}", "?", "?") for k in range(40)]
    return spark.createDataFrame(rows, DOCS)


def test_numbered_rows_follow_the_order(spark):
    rows = numbered(spark.range(1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(7), F.desc("x")).collect()
    assert sorted((r.place, r.x) for r in rows) == [(k, 999 - k) for k in range(1000)]


def highest_quotients(votes, seats, most):
    won = [0] * len(votes)
    for _ in range(seats):
        open_ = [k for k in range(len(votes)) if won[k] < most[k] and votes[k]]
        if open_:
            won[min(open_, key=lambda k: (-votes[k] / (2 * won[k] + 1), k))] += 1
    return won


@pytest.mark.parametrize("seats", [0, 3, 40, 1001])
def test_seats_go_to_the_highest_quotients(spark, seats):
    votes = [0.0, 1.0, 3.0, 3.0, 50.0, 900.0, 17.5, 0.25]
    most = [9, 1000, 1, 1000, 1000, 1000, 1000, 1000]
    claims = spark.createDataFrame([(g, k, v, m, seats) for g in (None, 1) for k, (v, m) in enumerate(zip(votes, most))],
                                   "g long, k long, votes double, most long, seats long")
    won = {(r.g, r.k): r.won for r in mixing.apportion(claims, "g", "k").collect()}
    for g in (None, 1):
        assert [won[g, k] for k in range(len(votes))] == highest_quotients(votes, seats, most)


def plain_targets(sizes, weights, share, most):
    """Share the words by weight; what is over a source's limit goes to the others until none is over."""
    targets, full, left = {}, set(), share * sum(sizes.values())
    while True:
        total = sum(weights[s] for s in sizes if s not in full)
        targets |= {s: left * weights[s] / total for s in sizes if s not in full}
        over = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
        full |= over


@pytest.mark.parametrize("shard_rows", [4, 1 << 17])
def test_mix_meets_its_targets(docs, shard_rows):
    sized, sources = mixing.source_sizes(docs)
    weights = {s: w for s, w in zip(sorted({r.source for r in docs.collect()} - {None}, key=str.encode), [5, 2, 1] * 3)} | {None: 1}
    weight = F.coalesce(*(F.when(F.col("source").eqNullSafe(s), w) for s, w in weights.items()))
    mix = lambda: mixing.mix_to_targets(sized, mixing.with_targets(sources.withColumn("weight", weight), 1.5, 2), 2, shard_rows=shard_rows).collect()
    rows = mix()
    count = lambda text: len(re.findall(mixing.WORD, text or ""))
    assert Counter((r.doc_id, r.source, r.size) for r in rows) == Counter((r.doc_id, r.source, count(r.text)) for r in docs.collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = plain_targets(sizes, weights, 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    shards = 1 if shard_rows > 100 else 10
    assert all(abs(taken[s] - targets[s]) <= 2 * shards * mixing.BLOCK_WORDS for s in sizes)
    assert Counter(rows) == Counter(mix())


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    sized, sources = mixing.source_sizes(none)
    assert mixing.mix_to_targets(sized, mixing.with_targets(sources.withColumn("weight", F.lit(1)), 1.5, 2), 2).count() == 0
    assert manifest.merkle_proofs(none).count() == 0
    assert alignment.align_tokens(none, *paths()).count() == 0


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes):
    """(root, siblings of each node as (before, after) from the bottom up)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i - i % 3
            ways[k].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
            at[k] = i // 3
        nodes = [digest("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain_proofs(rows, changed):
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append((r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text), leaf_of(r, changed(r)), r.doc_id))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[2] for x in sorted(sources[s])]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    for s, above in zip(order, upper):
        for (_, _, leaf, folded, doc_id), way in zip(sorted(sources[s]), trees[s][1]):
            for before, after in way + above:
                folded = digest(before + folded + after)
            yield doc_id, leaf, trees[s][0], root, digest("".join(b + a for b, a in way + above)), folded


@pytest.mark.parametrize("height", [2, manifest.LEVELS])
def test_proofs_equal_a_plain_tree(docs, height):
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    found = Counter(tuple(r) for r in manifest.merkle_proofs(docs, changed, height).collect())
    plain = lambda r: r.text.replace("\n", "") if r.text and r.doc_id is not None and r.doc_id % 2 == 0 else r.text
    assert found == Counter(plain_proofs(docs.collect(), plain))
    assert any(x[3] != x[5] for x in found)


def test_one_row_is_its_own_root(docs):
    row = manifest.merkle_proofs(docs.where("doc_id = 3").limit(1)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")


def plain_alignment(a, b, sizes_a, sizes_b):
    """(groups as text, all pairs of tokens whose bytes overlap), by comparing every token with every other."""
    spans = []
    for tokens, sizes in ((a, sizes_a), (b, sizes_b)):
        ends = [sum(sizes[:k + 1]) for k in range(len(sizes))]
        spans.append([(t, e - s, e) for t, s, e in zip(tokens, sizes, ends)])
    links = [(x, y) for x, i, j in spans[0] for y, k, m in spans[1] if i < m and k < j]
    groups, start = [], 0
    for cut in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
        groups.append("|".join(",".join(str(t) for t, _, e in side if start < e <= cut) for side in spans))
        start = cut
    return ";".join(groups), links


def test_alignment_equals_comparing_all_tokens(spark, corpus):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    byte_path, piece_path = paths()
    left, right = tokenizers.Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    left.encode_special_tokens = True
    texts = [r.text for r in corpus.collect() if len(r.text or "") < 1500]
    texts += ["a▁b", "  two  spaces ", "<|endoftext|> </s>", "naïve 😀 über-ß", "ﬁ x\n\n", "tabs\t\tand  \n lines", "<0x41>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected, held = {}, Counter()
    for k, text in enumerate(texts):
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        bytes_b = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [right.id_to_piece(i)]]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            a, b, bytes_b = [], [], []
        sizes_a = [len(left.id_to_token(i)) for i in a]
        groups, links = plain_alignment(a, b, sizes_a, list(map(len, bytes_b)))
        held.update(set(links))
        expected[k] = (len(a), len(b), groups.count(";") + bool(a), links, digest(groups) if a else "")
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    found = {r.doc_id: r for r in alignment.align_tokens(rows, byte_path, piece_path, links_in_bundle=300).collect()}
    assert len(found) == len(texts)
    for k, (n_a, n_b, n_groups, links, groups) in expected.items():
        r = found[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, n_groups, len(links), groups)
        assert (r.n_best, r.count_sum) == (sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links))
