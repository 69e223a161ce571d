"""The dose registry over time: what recent months still lack, and what
changed between two deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaxspark.functions import month_label
from vaxspark.functions.packing import BETWEEN, pack_id, pack_texts, unpack_id, unpack_texts
from vaxspark.operators.coverage import UF, count_doses

DOCUMENT = "co_documento"
BEFORE, AFTER = "copias_antes", "copias_depois"
TEXTS = "texts"
# So many rows of a delivery, counted in memory, fit a task of 1 GB.
ROWS_PER_TASK = 400_000


def final_dose_estimate(prepared: DataFrame) -> DataFrame:
    """Registered doses per state and month, and how many there will be once
    late records are in.

    Months that are complete up to a delay tell by which factor the doses
    known by then grew over the delay before.  A month's doses are multiplied
    by the factors of all delays that it hasn't seen yet.  ``prepared``
    carries ``dt_entrada_rnds``, whose month is taken in UTC, as it was
    stored; doses without a date are left out.
    """
    entry = F.to_utc_timestamp("dt_entrada_rnds", F.current_timezone())
    entered = F.year(entry) * 12 + F.month(entry) - 1
    dated = prepared.where(F.col("dt_vacina").isNotNull()).withColumn("month", F.year("dt_vacina") * 12 + F.month("dt_vacina") - 1)
    # From here on, rows are bounded by states, months and delays.
    counts = count_doses(dated.withColumn("entered", entered), [UF, "month", "entered"], "n")
    counts = counts.withColumn("delay", F.greatest(F.col("entered") - F.col("month"), F.lit(0)))
    age = F.greatest(F.max("entered").over(Window.partitionBy()) - F.col("month"), F.lit(0))
    months = (
        counts.withColumn("age", age)
        .groupBy(UF, "month", "age")
        .agg(F.sum("n").alias("doses"), F.collect_list(F.struct("delay", "n")).alias("arrived"))
    )
    known = F.aggregate(
        F.filter("arrived", lambda a: a.delay <= F.col("d")), F.lit(0).cast("bigint"), lambda total, a: total + a.n
    )
    by_delay = months.select(UF, "month", F.explode(F.sequence(F.lit(0), F.col("age"))).alias("d"), "arrived").withColumn("known", known)
    before = F.lag("known").over(Window.partitionBy(UF, "month").orderBy("d"))
    grown = by_delay.withColumn("before", before).where("d > 0").groupBy(UF, "d").agg(F.try_divide(F.sum("known"), F.sum("before")).alias("factor"))
    later = grown.select(F.col(UF).alias("state"), "d", F.coalesce("factor", F.lit(1.0)).alias("factor"))
    rest = months.join(later, F.col(UF).eqNullSafe(F.col("state")) & (F.col("d") > F.col("age")), "left")
    estimate = F.col("doses") * F.coalesce(F.product("factor"), F.lit(1.0))
    return rest.groupBy(UF, "month", "doses").agg(estimate.alias("estimate")).select(
        UF, month_label(F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("mes_ano"),
        F.col("doses").alias("doses_registradas"), F.col("estimate").alias("doses_estimadas"),
    )


def _by_document(rows: DataFrame, texts: list[str], tasks: int) -> DataFrame:
    """``rows`` with their texts packed, all rows of a document in one task."""
    others = [c for c in rows.columns if c != DOCUMENT and c not in texts]
    packed = rows.select(pack_id(F.col(DOCUMENT)).alias(DOCUMENT), pack_texts(texts).alias(TEXTS), *others)
    return packed.repartition(tasks, DOCUMENT)


def _unpacked(rows: DataFrame, texts: list[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in (DOCUMENT, TEXTS)]
    parts = rows.withColumn(TEXTS, F.split(TEXTS, BETWEEN))
    return parts.select(unpack_id(F.col(DOCUMENT)).alias(DOCUMENT), *unpack_texts(F.col(TEXTS), texts), *others)


def _texts(rows: DataFrame) -> list[str]:
    return [f.name for f in rows.schema if f.dataType == StringType() and f.name != DOCUMENT]


def _tasks(*tables: DataFrame) -> int:
    return sum(table.count() for table in tables) // ROWS_PER_TASK + 1


def delivery_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows that two deliveries hold in different numbers, with
    ``copias_antes``, ``copias_depois`` and ``situacao``: ``incluido`` if the
    old one lacks the document, ``removido`` if the new one does, else
    ``alterado``.  NULL equals NULL.

    Each delivery is shuffled once, by document, which serves both to count
    equal rows and to tell which documents are new or gone.
    """
    columns, texts = new.columns, _texts(new)
    marked = old.select(*columns, F.lit(1).alias("a"), F.lit(0).alias("b")).union(new.select(*columns, F.lit(0), F.lit(1)))
    dealt = _by_document(marked, texts, _tasks(old, new))
    values = [c for c in dealt.columns if c not in (DOCUMENT, "a", "b")]
    rows = dealt.groupBy(DOCUMENT, *values).agg(F.sum("a").alias(BEFORE), F.sum("b").alias(AFTER))
    changed = F.when(F.col(BEFORE) != F.col(AFTER), F.struct(*values, BEFORE, AFTER))
    documents = rows.groupBy(DOCUMENT).agg(
        F.max(F.col(BEFORE) > 0).alias("was"), F.max(F.col(AFTER) > 0).alias("is"), F.collect_list(changed).alias("changed")
    )
    status = F.when(~F.col("was"), "incluido").when(~F.col("is"), "removido").otherwise("alterado")
    found = documents.select(DOCUMENT, status.alias("situacao"), F.inline("changed"))
    return _unpacked(found, texts).select("situacao", BEFORE, AFTER, *columns)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` with each row of ``changes`` in its new number of copies.

    Both are shuffled once.  The number is set, not added, so applying the
    same changes again makes no difference.
    """
    columns, texts = stored.columns, _texts(stored)
    kept = stored.select(*columns, F.lit(1).alias("n"), F.lit(None).cast("bigint").alias("wanted"))
    dealt = _by_document(kept.union(changes.select(*columns, F.lit(0), AFTER)), texts, _tasks(stored, changes))
    counted = dealt.groupBy(*(c for c in dealt.columns if c not in ("n", "wanted"))).agg(
        F.coalesce(F.max("wanted"), F.sum("n")).cast("int").alias("n")
    )
    copies = counted.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("n"))))
    return _unpacked(copies, texts).select(*columns)
