"""Near-duplicate groups against all pairs of fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from tests.llm.texts import corpus, prose
from vaxspark.llm import simhash
from vaxspark.llm.components import smallest_reachable


def slow_fingerprint(text: str | None, n: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    best = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
    return best


def test_groups(spark):
    draw, long = random.Random(5), prose(400, 9).split()
    near = []
    for _ in range(12):
        words = long.copy()
        words[draw.randrange(400)] = "changed"
        near.append(" ".join(words))
    rows = [*corpus(), *enumerate([*near, near[0]], 1000)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fp", "2 AS node")).collect()
    prints = {doc_id: slow_fingerprint(text, 4) for doc_id, text in rows}
    ids = sorted(prints)
    want = groups([(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4], ids)
    assert {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in found} == {i: (prints[i], want[i]) for i in ids}
    assert len({want[i] for i in range(1000, 1013)}) < 13


@pytest.mark.parametrize("dense", [2, 1000])
def test_links_between_random_fingerprints(spark, monkeypatch, dense):
    """Pairs up to the limit are found, each once, also where keys are split."""
    monkeypatch.setattr(simhash, "DENSE", dense)
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), k)) for c in centres for k in range(6)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame(list(enumerate(signed)), "node long, fp long")
    want = sorted((a, b) for b, y in enumerate(signed) for a, x in enumerate(signed[:b]) if ((x ^ y) % (1 << 64)).bit_count() <= 4)
    assert sorted(map(tuple, simhash.links(table, 4, all_pairs=True).collect())) == want
    nodes = list(range(len(signed)))
    some = list(map(tuple, simhash.links(table, 4).collect()))
    assert groups(some, nodes) == groups(want, nodes)


def test_close_fingerprints_get_few_links(spark):
    """All fingerprints within one bit of a centre are near each other."""
    ball = [0, *(1 << b for b in range(63))]
    table = spark.createDataFrame(list(enumerate(ball)), "node long, fp long")
    found = list(map(tuple, simhash.links(table, 4).collect()))
    assert len(found) < 3 * len(ball) < len(ball) * (len(ball) - 1) / 2
    assert set(groups(found, list(range(64))).values()) == {0}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1, i) for i in range(2, 30)]
    links = [*chain, *star, (7, 7), (5, 1), (200, 201), (201, 200)]
    nodes = sorted({n for pair in links for n in pair})
    found = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()))
    want = groups(links, nodes)
    assert {n: found.get(n, n) for n in nodes} == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
