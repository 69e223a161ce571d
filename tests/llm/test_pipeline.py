"""The corpus pipeline, stage by stage, on an invented corpus."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import corpus, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, texts: list) -> str:
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(40, 1, 9_000))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, scratch):
    clean = [(i, prose(120, i, 9_000)) for i in range(100, 130)]
    shared = prose(80, 7, 9_000)
    planted = {
        1: " ".join(f"{w}***" for w in prose(60, 2).split()),
        200: clean[0][1],
        300: f"{prose(150, 3, 9_000)} {shared}", 301: f"{prose(150, 4, 9_000)} {shared}",
        400: f"{prose(100, 5, 9_000)} {prose(40, 1, 9_000)}",
    }
    folder = tables(spark, scratch, [*clean, *planted.items()])
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
    ids = {i for i, _ in clean}
    assert set(seen["quality_rules"]) == ids | {200, 300, 301, 400}
    assert set(seen["near_duplicates"]) == ids | {300, 301, 400}
    cut = seen["repeated_text"]
    assert set(cut) == ids | {300, 301, 400}
    assert all(shared[5:] not in cut[i]["text"] and cut[i]["n_chars"] == len(cut[i]["text"]) for i in (300, 301))
    assert all(cut[i]["text"] == text for i, text in clean)
    assert set(seen["benchmark_leaks"]) == ids | {300, 301}
    assert set(seen["source_mix"]) <= ids | {300, 301}


def test_columns_named_like_results_are_kept(spark, scratch):
    """Each stage returns the text that was in them."""
    names = ("n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept rejected_by fp component_id n_bytes n_removed "
             "n_spans n_hit n_items item_ids token at run size source_size target copies").split()
    folder = tables(spark, scratch, [(i, prose(120, i, 9_000)) for i in range(20)])
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *(f"concat(doc_id, '{name}') AS {name}" for name in names))
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        rows = found.collect()
        assert len(rows) > 10 and all(r[name] == f"{r.doc_id}{name}" for r in rows for name in names)


def test_repeated_rows_and_rows_without_id(spark, scratch):
    """A document loaded twice stays once, and a benchmark passage goes even
    from a row without id."""
    clean = [(i, prose(120, i, 9_000)) for i in range(100, 110)]
    leaked = f"{prose(100, 5, 9_000)} {prose(40, 1, 9_000)}"
    unnamed = prose(120, 6, 9_000)
    rows = [(i, t, "en", "s", len(t)) for i, t in [*clean, clean[3], (None, leaked), (None, unnamed), (None, unnamed)]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(40, 1, 9_000))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(scratch))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == [(0, unnamed), *clean]
    mixed = {r["text"] for r in corpus_pipeline.run(spark, str(scratch)).collect()}
    assert clean[3][1] in mixed and leaked not in mixed


def test_odd_and_empty_corpora(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch / "odd", corpus())).columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.run(spark, tables(spark, scratch / "empty", [])).count() == 0
