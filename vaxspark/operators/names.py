"""Spellings of one name, found by an approximate join.

Two texts that differ by a few changed characters share most of their groups
of three letters.  Of each name it is therefore enough to look at its rarest
groups, one more than the changes can break: alike names have one of them in
common.  Common groups, which nearly all names share, are never joined on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxspark import presets
from vaxspark.functions import contains_any_upper
from vaxspark.session import checkpoint_root

LETTERS = 3


def alike_names(names: DataFrame, changes: int = 2, shortest: int = 10) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of ``names(name)`` that at most ``changes``
    inserted, deleted or replaced characters turn into each other, both with
    at least ``shortest`` characters.  Names must be distinct."""
    kept = LETTERS * changes + 1
    if shortest < kept + LETTERS - 1:
        raise ValueError(f"names of {shortest} characters have too few groups of letters for {changes} changes")
    long = names.where(F.length("name") >= shortest)
    groups = F.transform(F.sequence(F.lit(1), F.length("name") - LETTERS + 1), lambda i: F.substring(F.col("name"), i, F.lit(LETTERS)))
    # A group that a name has twice is two different ones.
    times = F.row_number().over(Window.partitionBy("name", "letters").orderBy("letters"))
    placed = long.select("name", F.explode(groups).alias("letters")).withColumn("time", times)
    common = placed.groupBy("letters", "time").agg(F.count(F.lit(1)).alias("names"))
    rarest = Window.partitionBy("name").orderBy("names", "letters", "time")
    keys = placed.join(common, ["letters", "time"]).withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= kept)
    left, right = (keys.select("letters", "time", F.col("name").alias(side)) for side in "ab")
    near = (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= changes)
    candidates = left.join(right, ["letters", "time"]).where(near).select("a", "b").distinct()
    return candidates.where(F.levenshtein("a", "b", changes) >= 0)


def linked_groups(links: DataFrame) -> DataFrame:
    """``(name, first)`` for each name in ``links(a, b)``: the first name that
    a chain of links leads to, itself included.

    Every round, names take the first that a neighbour knows, and then the
    one that this one knows.  Rounds are written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    both = links.union(links.select("b", "a")).toDF("name", "other").checkpoint()
    known = both.groupBy("name").agg(F.least("name", F.min("other")).alias("first")).checkpoint()
    while True:
        of_other = known.select(F.col("name").alias("other"), F.col("first").alias("theirs"))
        nearest = both.join(of_other, "other").groupBy("name").agg(F.min("theirs").alias("theirs"))
        closer = known.join(nearest, "name").select("name", F.least("first", "theirs").alias("first"), F.col("first").alias("before"))
        further = known.select(F.col("name").alias("first"), F.col("first").alias("beyond"))
        step = closer.join(further, "first").select("name", F.least("first", "beyond").alias("first"), "before").checkpoint()
        if step.where("first != before").isEmpty():
            return known
        known = step.drop("before")


def vaccine_name_groups(raw: DataFrame, terms: Sequence[str] = presets.VACCINE_TERMS) -> DataFrame:
    """Vaccine names as stored, each with its rows and the most frequent
    spelling of its group, and whether the name filter misses it although it
    keeps another name of the group.

    Case and outer spaces don't count.  Only distinct names are compared.
    """
    counts = raw.where(F.col("ds_vacina").isNotNull()).groupBy("ds_vacina").agg(F.count(F.lit(1)).alias("total_doses"))
    counts = counts.withColumn("name", F.lower(F.trim("ds_vacina")))
    first = linked_groups(alike_names(counts.select("name").distinct()))
    group = Window.partitionBy(F.coalesce("first", "name"))
    passes = contains_any_upper(F.col("ds_vacina"), terms)
    most = F.min(F.struct(-F.col("total_doses"), "ds_vacina")).over(group)
    return (
        counts.join(first, "name", "left")
        .withColumns({"passa_filtro": passes, "grupo": most["ds_vacina"]})
        .withColumn("perdida", ~F.col("passa_filtro") & F.max("passa_filtro").over(group))
        .select("ds_vacina", "grupo", "total_doses", "passa_filtro", "perdida")
    )
