"""Benchmark passages in documents against a scan of every window."""

from __future__ import annotations

import re

from tests.llm.texts import corpus, prose
from vaxspark.llm import decontamination
from vaxspark.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_hits(text: str | None, items: list[tuple]) -> tuple:
    mine, hit, ids = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        n = min(10, len(theirs))
        for j in range(len(theirs) - n + 1 if n else 0):
            for i in range(len(mine) - n + 1):
                if mine[i : i + n] == theirs[j : j + n]:
                    hit |= set(range(i, i + n))
                    ids |= {item_id} - {None}
    return len(mine), len(hit), sorted(map(str, ids))


def test_hits(spark):
    passage = prose(25, 77)
    items = [(1, passage), (2, prose(12, 78)), (10, "Short ITEM é"), (3, None), (4, "..."), (5, "never seen anywhere in any text"),
             (6, "again and again and again and again and again and"), (1, passage), (7, passage), (None, prose(15, 79))]
    texts = [f"Before {passage.upper()} after", passage[:90], f"short,item;é {prose(12, 78)} {passage}", f"x {prose(15, 79)}", "É short item É"]
    rows = [*corpus(), *enumerate(texts, 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item", "'a' AS token", "2 AS at")
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'b' AS doc_id"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found.collect()}
    assert got == {doc_id: slow_hits(text, items) for doc_id, text in rows}


def test_near_matches(spark):
    passage = prose(30, 5, 10_000).split()
    changed = [*passage[:14], "other", *passage[15:]]
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    row = find_passages(spark.createDataFrame([(1, " ".join(changed[5:23]))], "doc_id long, text string"), items).first()
    assert (row["n_hit"], row["n_near_items"]) == (0, 1)


def slow_near(text: str, items: list[tuple]) -> int:
    mine, ids = words(text), set()
    for item_id, item in items:
        theirs = words(item)
        n = min(10, len(theirs))
        for start in range(-len(theirs), len(mine)):
            same = [0 <= start + o < len(mine) and mine[start + o] == w for o, w in enumerate(theirs)]
            if any(sum(same[o : o + n]) >= min(n, 8) for o in range(len(theirs) - n + 1)):
                ids.add(item_id)
    return len(ids)


def test_near_matches_with_words_that_the_corpus_has_elsewhere(spark):
    """Every pair of changed words in a window; the replaced words occur in
    another document, as distinctive words do in a large corpus."""
    items = [(1, prose(17, 5, 10_000)), (2, prose(10, 6, 10_000)), (3, prose(9, 7, 10_000)), (4, "two words"), (5, "single")]
    texts = [" ".join(reversed(item.split())) for _, item in items] + ["some two words", "single two", "words two"]
    for _, item in items[:3]:
        for i in range(10):
            for j in range(i, 10):
                texts.append(" ".join("other" if o in (i, j, i + 10) else w for o, w in enumerate(item.split())))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: r["n_near_items"] for r in found.collect()}
    assert got == {i: slow_near(text, items) for i, text in enumerate(texts)}
    assert sum(got.values()) > 100


def test_repeated_rows_and_rows_without_id(spark):
    passage = prose(30, 9, 10_000)
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, passage), (None, passage), (None, None), (None, "x")], "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in found.collect()) == [
        (0, 0, 0), (0, 1, 0), (0, 30, 30), (1, 30, 30), (2, 30, 30), (2, 30, 30),
    ]


def test_a_common_phrase_gives_no_candidates(spark):
    """Documents and items that share only how questions begin."""
    stem = "which of the following is the"
    docs = spark.createDataFrame([(i, f"{prose(20, i)} {stem} {prose(20, 500 + i, 10_000)}") for i in range(80)], "row long, text string")
    items = spark.createDataFrame([(i, f"{stem} {prose(12, 900 + i, 10_000)}") for i in range(60)], "item_id long, text string")
    words = decontamination.passages(items, 10, "text", "item_id")
    wanted = decontamination.seeds(words, decontamination.word_counts(docs, words), 8)
    assert decontamination.likely_starts(decontamination.build_index(docs, wanted, 10), wanted).count() < 80


def test_passages_where_pieces_of_a_long_text_meet(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE", 7)
    passage = prose(12, 9, 10_000)
    docs = spark.createDataFrame([(i, f"{prose(i, i)} {passage} {prose(9, 50 + i)}") for i in range(1, 9)], "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()
    assert [r["n_hit"] for r in found] == [12] * 8


def test_empty_tables(spark):
    no_docs = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert find_passages(no_docs, no_items).collect() == []
    assert [(r["n_words"], r["n_hit"]) for r in find_passages(one, no_items).collect()] == [(2, 0)]
