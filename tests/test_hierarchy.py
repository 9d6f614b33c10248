"""Hierarchies against a walk along every chain in plain Python."""

import random

import pytest

from sluice.operators.hierarchy import rolled_up


def walked(parents, items):
    """What ``rolled_up`` returns, by following each chain until it ends or comes back."""
    chains, cyclic = {}, set()
    for start in parents:
        chain, at = [start], parents[start]
        while at in parents and at not in chain:
            chain.append(at)
            at = parents[at]
        chains[start] = chain
        if at in chain:
            cyclic.add(start)
    rows = set()
    for id_ in parents:
        below = {other for other, chain in chains.items() if id_ in chain}
        held = {item for owner, item in items if owner in below and item is not None}
        top, level = (None, None) if id_ in cyclic else (chains[id_][-1], len(chains[id_]) - 1)
        rows.add((id_, top, level, len(below) - 1, len(held)))
    return rows


def chain(n):
    return {f"c{i:03d}": f"c{i + 1:03d}" for i in range(n)}


def scattered(seed, n=60):
    rng = random.Random(seed)
    return {f"n{i}": rng.choice([None, "gone", *(f"n{rng.randrange(n)}" for _ in range(8))]) for i in range(n)}


@pytest.mark.parametrize("parents", [
    chain(37),                                                        # the last parent doesn't exist
    {**chain(12), "c012": "c004"},                                    # a chain that leads into a cycle of nine
    {"a": "a", "b": "a", "c": "b", "d": None, "e": "d", "f": ""},     # its own parent
    {f"k{i}": "k0" if i else None for i in range(50)},                # one parent has nearly all
    scattered(1), scattered(2),
], ids=["chain", "cycle", "self", "star", "scattered 1", "scattered 2"])
def test_matches_a_walk_along_every_chain(spark, parents):
    rng = random.Random(3)
    items = [(rng.choice([*parents, "unknown", None]), rng.choice([None, "", *(f"s{rng.randrange(40)}" for _ in range(9))])) for _ in range(90)]
    rows = [*parents.items(), *list(parents.items())[:5]]  # some rows stand twice
    got = rolled_up(spark.createDataFrame(rows, "id string, parent string"), spark.createDataFrame(items, "id string, item string")).collect()
    assert len(got) == len(parents) and {tuple(r) for r in got} == walked(parents, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id string, parent string")
    assert rolled_up(none, none.withColumnRenamed("parent", "item")).isEmpty()
