"""Quality rules as a short-circuit cascade.

A text passes if no rule rejects it.  Rules are tried one after the other
and the first that rejects ends the evaluation.  A sample tells how long each
rule takes and what share of the texts it rejects; rules with the most
rejections per second go first.  The order changes the time, not the result.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark.llm.tables import WORD, saved

_NOT_WORD = r"[\x20\x09-\x0D]+"
_WHITE = " \t\n\x0b\f\r"

#: Rows on which rules are timed; the order of rules is all that depends on them.
SAMPLE_ROWS = 500


class Rule(NamedTuple):
    """``rejects`` is a condition over the text and the counts of ``counts``."""

    name: str
    rejects: Column


def production_rules(text: str = "text") -> list[Rule]:
    """Rules for web prose: markup left over, repeated lines, shouting, a
    symbol after every word, and words of improbable length.  The last assumes
    that spaces part words; leave it out for scripts where they don't."""
    column, words = F.col(text), F.col("n_words")
    capitals = F.regexp_count(column, F.lit(r"\p{Lu}"))
    return [
        Rule("symbols", F.col("n_symbols") * 20 > F.col("word_chars")),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.size(F.split(column, "\n"))),
        Rule("capitals", capitals * 10 > F.regexp_count(column, F.lit(r"\p{L}")) * 3),
        Rule("exclamations", F.regexp_count(column, F.lit("!")) * 5 > words),
        Rule("word_length", (F.col("word_chars") > 25 * words) | (F.col("word_chars") < 2 * words)),
    ]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_windows(words: Column, window: int) -> Column:
    """How many words lie in windows that occur at least twice in the text.

    Windows are compared by 64-bit hashes.  Most texts repeat none, which the
    number of distinct hashes shows; only the others are sorted by hash.
    """
    last = F.size(words) - window + 1
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, window)))

    def places(sorted_pairs: Column) -> Column:
        def again(pair: Column, i: Column) -> Column:
            before, after = F.get(sorted_pairs, i - 1), F.get(sorted_pairs, i + 1)
            return F.coalesce(before["h"] == pair["h"], F.lit(False)) | F.coalesce(after["h"] == pair["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(sorted_pairs, again), lambda pair: pair["at"]))

    def in_windows(at: Column) -> Column:
        """Each place adds what the next one doesn't cover; the last, all."""
        steps = F.transform(at, lambda place, i: F.least(F.coalesce(F.get(at, i + 1) - place, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_let(_let(pairs, places), in_windows))

    return F.when(last < 2, 0).otherwise(_let(hashes, repeated))


def counts(docs: DataFrame, text: str = "text", window: int = 8) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; a null text has none of any."""
    column = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_windows(words, window).cast("long").alias("n_repeat_words"),
        )

    trimmed = F.btrim(column, F.lit(_WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _NOT_WORD))
    lines = F.filter(F.split(column, "\n"), lambda line: line.rlike(WORD))
    duplicates = _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (
        docs.drop(*results, "_words")
        .withColumn("_words", _let(words, of_words))
        .select(
            "*",
            F.col("_words.n_words"),
            F.col("_words.word_chars"),
            F.regexp_count(column, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            duplicates.cast("long").alias("n_dup_lines"),
            F.col("_words.n_repeat_words"),
        )
        .drop("_words")
    )


def cascade_order(docs: DataFrame, rules: list[Rule], text: str = "text") -> list[Rule]:
    """The rules by rejections per second on a sample, best first."""
    sample = saved(counts(docs.limit(SAMPLE_ROWS), text))
    sample.agg(F.count(F.lit(1))).first()
    gains = []
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        gains.append(rejected / (time.perf_counter() - start))
    return [rule for _, rule in sorted(zip(gains, rules), key=lambda x: -x[0])]


def apply_rules(
    docs: DataFrame, rules: list[Rule] | None = None, text: str = "text",
    least_words: int = 20, most_repeated: int = 30,
) -> DataFrame:
    """``docs`` with the counts of ``counts``, ``base_failed``, ``kept`` and
    ``rejected_by``, the rule that ended the cascade (null for kept texts).

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` per cent of them in repeated windows.  Null and empty
    texts fail it.  Columns of ``docs`` named like a result are replaced.
    """
    rules = production_rules(text) if rules is None else rules
    docs = docs.drop("base_failed", "kept", "rejected_by")
    base = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    verdict = F.when(F.col("base_failed"), "base")
    for rule in cascade_order(docs, rules, text):
        verdict = verdict.when(rule.rejects, rule.name)
    return (
        counts(docs, text)
        .withColumn("base_failed", base)
        .withColumn("rejected_by", verdict)
        .withColumn("kept", F.col("rejected_by").isNull())
    )
