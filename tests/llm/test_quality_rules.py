"""Counts and verdicts of the quality rules against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.texts import corpus, prose
from vaxspark.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def test_counts(spark):
    lines = "a line that returns\n" * 3 + "another line\n \n\n" + "a line that returns"
    rows = [*corpus(), (900, lines), (901, "# *b* $c |d| <e> 100%"), (902, f"{prose(9, 1)}\n{prose(30, 2)}\r\n{prose(9, 1)}\v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "true AS kept", "7 AS n_words")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in quality_rules.apply_rules(docs).collect():
        assert tuple(row[c] for c in columns) == slow_counts(dict(rows)[row["doc_id"]]), row["doc_id"]
        assert row["kept"] == (row["rejected_by"] is None)
        assert not (row["base_failed"] and row["kept"])


def test_rules_reject_junk_and_keep_prose(spark):
    clean = prose(100, 1)
    junk = [" ".join(f"{w}###" for w in clean.split()), clean.upper() + " ", " ".join(f"{w}!" for w in clean.split())]
    docs = spark.createDataFrame(list(enumerate([clean, *junk])), "doc_id long, text string")
    assert [r["kept"] for r in quality_rules.apply_rules(docs).orderBy("doc_id").collect()] == [True, False, False, False]


def test_cheap_and_selective_rules_go_first(spark):
    docs = spark.range(50).select("id", F.lit(prose(50, 1)).alias("text"))
    rules = [quality_rules.Rule("never", F.lit(False)), quality_rules.Rule("always", F.lit(True))]
    assert [r.name for r in quality_rules.cascade_order(docs, rules)] == ["always", "never"]


def test_empty_table(spark):
    assert quality_rules.apply_rules(spark.createDataFrame([], "doc_id long, text string")).collect() == []
