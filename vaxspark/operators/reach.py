"""Municipalities reached, answered from stored summaries.

A summary is a HyperLogLog sketch of the municipalities that one state reached
in one month, at most some tens of kilobytes however many doses there were.
Sketches can be united in any mix, each municipality counting once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxspark import presets
from vaxspark.operators.coverage import UF

#: Logarithm of a sketch's size.  The standard error is about 0.6 %; below
#: some thousand municipalities, counts are nearly exact.
SKETCH_SIZE = 15

SUMMARIES = f"{UF} string, mes_ano string, municipios binary"


def summarise_reach(prepared: DataFrame) -> DataFrame:
    """One sketch per state and month; doses without a date are left out."""
    sketch = F.hll_sketch_agg("co_municipio_paciente", SKETCH_SIZE)
    return prepared.where(F.col("mes_ano").isNotNull()).groupBy(UF, "mes_ano").agg(sketch.alias("municipios"))


def reach_by_region(
    summaries: DataFrame, state_dim: DataFrame, start: str = presets.STUDY_START, end: str = presets.STUDY_END
) -> DataFrame:
    """Estimated municipalities reached per region from any month to any
    later or equal one between ``start`` and ``end``; 0 where none was."""
    months = F.transform(
        F.sequence(F.trunc(F.lit(start), "month"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH")),
        lambda month: F.date_format(month, "yyyy-MM"),
    )
    spans = (
        state_dim.select("regiao").distinct()
        .withColumn("mes_de", F.explode(months))
        .withColumn("mes_ate", F.explode(F.filter(months, lambda month: month >= F.col("mes_de"))))
    )
    by_month = (
        summaries.join(state_dim.select(UF, "regiao"), UF)
        .groupBy("regiao", "mes_ano")
        .agg(F.hll_union_agg("municipios").alias("municipios"))
    )
    within = by_month.withColumnRenamed("regiao", "of").withColumnRenamed("mes_ano", "month")
    reached = spans.join(within, (F.col("regiao") == F.col("of")) & F.col("month").between(F.col("mes_de"), F.col("mes_ate")), "left")
    count = F.hll_sketch_estimate(F.hll_union_agg("municipios"))
    return reached.groupBy("regiao", "mes_de", "mes_ate").agg(F.coalesce(count, F.lit(0)).cast("double").alias("municipios_aprox"))
