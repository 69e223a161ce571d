"""Mix the sources of a corpus to target weights.

Each source gets a share of all words by its weight, at most ``max_repeats``
times its own size; what it can't take goes to the others by weight.  A
document is then taken ``floor(rate)`` times, and once more with probability
equal to the fraction, drawn from a hash of the document and a seed, so that
reruns agree.  Few long documents can take a draw far from its target, so
several seeds are tried and each source uses the one that comes closest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.tables import restored, saved, set_aside, small_side, word_count

RESULTS = ("size", "source_size", "target", "copies")
SEEDS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Per source of ``sizes(source, source_size)``: its ``target`` in words.

    The weights repeat over the sources in code point order, null last.
    Sources stop at ``max_repeats`` times their size in the order of size per
    weight.  With ``left`` the words and weights that remain before each
    source in that order, the final level is the largest ratio of the two.
    The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1)).withColumn(
        "most", F.col("source_size") * F.lit(float(max_repeats))
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        weighted.withColumn("level", words_left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def mix(
    docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0, first_seed: int = 17,
    text: str = "text", doc_id: str = "doc_id", source: str = "source",
) -> DataFrame:
    """Every document with its ``size`` in words, its source's ``source_size``
    and ``target``, and the number of ``copies`` that the mix takes.

    Null texts and texts without words have size 0; a source of such texts
    has target 0.  A null source counts as a source.  Columns of ``docs``
    named like a result are replaced.  Only per-source sums are shuffled.
    """
    sized = docs.drop(*RESULTS).withColumn("size", word_count(F.col(text)))
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(totals, weights, max_repeats)).withColumnRenamed("source", "_mixed_source")
    rate = F.least(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(float(max_repeats)))

    def copies(seed: Column) -> Column:
        draw = F.pmod(F.xxhash64(F.col(doc_id), F.col("size"), seed), F.lit(1 << 53)) / F.lit(float(1 << 53))
        whole = F.floor(rate)
        return F.coalesce(whole + (draw < rate - whole).cast("long"), F.lit(0)).cast("long")

    def with_targets(rows: DataFrame, by_source: DataFrame) -> DataFrame:
        return rows.join(small_side(by_source), F.col(source).eqNullSafe(F.col("_mixed_source")), "left")

    seeds = [F.lit(first_seed + i) for i in range(SEEDS)]
    taken = [F.sum(F.col("size") * copies(seed)) for seed in seeds]
    missed = [F.struct(F.abs(words - F.col("target")), seed.alias("seed")) for words, seed in zip(taken, seeds)]
    narrow = sized.select(*{source: None, doc_id: None, "size": None})
    by_source = with_targets(narrow, targets).groupBy("_mixed_source", "source_size", "target")
    tried = by_source.agg(F.array_min(F.array(*missed)).alias("best"))
    chosen = saved(tried.select("_mixed_source", "source_size", "target", F.col("best.seed").alias("_seed")))
    return with_targets(sized, chosen).withColumn("copies", copies(F.col("_seed"))).drop("_mixed_source", "_seed")


def mixed_corpus(
    docs: DataFrame, weights: Sequence[float], text: str = "text", doc_id: str = "doc_id", source: str = "source", **options
) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it, with
    the columns of ``docs`` unchanged."""
    used = (text, doc_id, source)
    taken = mix(set_aside(docs, *used), weights, text=text, doc_id=doc_id, source=source, **options)
    repeated = taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return restored(repeated, docs, *used)
