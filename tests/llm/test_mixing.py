"""Targets of the source mix against sharing the excess step by step."""

from __future__ import annotations

import pytest

from tests.llm.texts import corpus
from vaxspark.llm.mixing import mix, mixed_corpus


def shared_out(sizes: dict, weights: tuple, most: float) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if most * sizes[s] <= level * weight[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_targets_and_copies(spark):
    sizes = {"b": 50, "a": 3, "ab": 900, None: 20, "": 400, "é": 7, "Z": 0}
    rows = [(i, " ".join(["w"] * 1), s) for s, n in sizes.items() for i in range(n)] + [(1, None, "Z"), (2, " ", "Z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "9 AS copies", "'x' AS target")
    found = mix(docs, (5, 2, 1)).collect()
    want = shared_out(sizes, (5, 2, 1), 3.0)
    assert len(found) == len(rows)
    for source, size in sizes.items():
        mine = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in mine} == {size}
        assert {round(r["target"], 6) for r in mine} == {round(want[source], 6)}
        assert max(r["copies"] for r in mine) <= 3
        assert sum(r["copies"] * r["size"] for r in mine) == pytest.approx(want[source], rel=0.05, abs=1)
    again = mix(docs.repartition(7), (5, 2, 1)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_corpus_repeats_documents(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in corpus()], "doc_id long, text string, source string")
    taken = {r["doc_id"]: r["copies"] for r in mix(docs, (1,)).collect()}
    out = mixed_corpus(docs, (1,))
    assert out.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in taken.items() if n}


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string"), (1, 2)).collect() == []
