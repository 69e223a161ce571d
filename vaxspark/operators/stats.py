"""Correlation, trend and the gap score that ranks places needing attention.

All statistics are built from Spark's own aggregates (``covar_pop``,
``stddev_pop``, ``regr_*``).  The p-value of the correlation uses the
regularised incomplete beta function of the Apache Commons Math library that
ships with Spark, called through ``reflect``, so it stays inside the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UF = "sg_uf_paciente"


def pearson_correlation(df: DataFrame, x: str = "total_doses", y: str = "internacoes") -> DataFrame:
    """One row ``(n, r, p)``: Pearson correlation of the complete pairs and
    its two-sided p-value against zero correlation.

    ``p = I(1 - r^2; (n - 2) / 2, 1 / 2)``, which equals ``P(|T| >= |t|)``
    for Student's T with ``n - 2`` degrees of freedom; ``p = 0`` when
    ``|r| = 1``.  ``r`` and ``p`` are NULL, never NaN or an error, with fewer
    than three pairs or a constant column.
    """
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    moments = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    raw_r = F.when(F.col("n") >= 3, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    r = F.when(raw_r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_r)))
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        1.0 - F.col("r") * F.col("r"),
        (F.col("n") - 2) / 2.0,
        F.lit(0.5),
    ).cast("double")
    p = F.when(F.col("r").isNotNull(), F.when(F.abs(F.col("r")) >= 1.0, F.lit(0.0)).otherwise(beta))
    return moments.select("n", r.alias("r")).withColumn("p", p)


def correlation_interval(
    results: DataFrame, x: str = "total_doses", outcomes: Sequence[str] = ("internacoes", "obitos"),
    confidence: float = 0.95, resamples: int = 10_000,
) -> DataFrame:
    """The correlation of ``x`` with each outcome and the interval in which it
    lies if the pairs are drawn anew, as many as there are, with replacement.

    The pairs are one row per state and month, few enough to travel with each
    resample.  Which of them a resample draws follows from its number alone
    and the pairs are sorted, so reruns agree.  Resamples in which a column is
    constant have no correlation and don't count.  ``r`` and its bounds are
    NULL as in ``pearson_correlation``.
    """

    def correlation(a: str | Column, b: str | Column) -> Column:
        r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    def of(outcome: str) -> Column:
        both = F.col(x).isNotNull() & F.col(outcome).isNotNull()
        a, b = (F.when(both, F.col(c).cast("double")) for c in (x, outcome))
        pairs = F.sort_array(F.collect_list(F.when(both, F.struct(a.alias("x"), b.alias("y")))))
        return F.struct(F.lit(outcome).alias("desfecho"), F.count(a).alias("n"), correlation(a, b).alias("r"), pairs.alias("pairs"))

    found = results.agg(F.array(*map(of, outcomes)).alias("found")).select(F.inline("found"))
    found = found.withColumn("r", F.when(F.col("n") >= 3, F.col("r")))
    slots = F.when(F.col("n") > 0, F.sequence(F.lit(1), F.col("n").cast("int")))
    drawn = F.transform(slots, lambda i: F.element_at("pairs", (F.pmod(F.xxhash64("id", i), F.col("n")) + 1).cast("int")))
    draws = results.sparkSession.range(resamples).crossJoin(F.broadcast(found))  # one row for each outcome
    keys = ["desfecho", "n", "r"]
    redrawn = draws.select(*keys, "id", F.inline_outer(drawn)).groupBy(*keys, "id").agg(correlation("x", "y").alias("again"))
    tail = (1 - confidence) / 2
    bounds = redrawn.groupBy(*keys).agg(F.percentile("again", F.array(F.lit(tail), F.lit(1 - tail))).alias("bounds"))
    return bounds.select(
        *keys, *(F.when(F.col("r").isNotNull(), F.col("bounds")[i]).alias(name) for i, name in enumerate(("r_min", "r_max")))
    )


def state_totals(results: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per-state sums of the given result columns, NULL state dropped."""
    return (
        results.where(F.col(UF).isNotNull())
        .groupBy(UF)
        .agg(*(F.sum(c).alias(c) for c in measures))
    )


def linear_trend(totals: DataFrame, x: str, y: str, scope: Sequence[str] = ()) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` across the rows of each
    scope, repeated on every row with the row's fitted value.

    NULL with fewer than two rows or constant ``x``; constant ``y`` gives
    slope 0, intercept ``y`` and r2 = 1.  The input is a per-state aggregate,
    bounded by the number of state codes, so a window over the whole scope
    is one small partition.
    """
    w = Window.partitionBy(*scope)
    fit = totals.withColumns(
        {
            "slope": F.regr_slope(y, x).over(w),
            "intercept": F.regr_intercept(y, x).over(w),
            "r2": F.regr_r2(y, x).over(w),
        }
    )
    return fit.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x)).select(
        *totals.columns, "fitted", "slope", "intercept", "r2"
    )


def outcome_trend(results: DataFrame, outcome: str = "internacoes") -> DataFrame:
    """Trend of per-state outcome totals on per-state dose totals."""
    totals = state_totals(results, ["total_doses", outcome])
    return linear_trend(totals, "total_doses", outcome).orderBy(UF)


def score_gaps(
    totals: DataFrame,
    doses: str = "total_doses",
    admissions: str = "total_internacoes",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Gap score of low doses combined with high admissions.

    With maxima taken over each scope: ``doses_norm = doses / max``,
    ``internacoes_norm = admissions / max`` and
    ``gap_score = (1 - doses_norm) * internacoes_norm``, in [0, 1].  When
    either maximum is at most 0 the score is 0.0 and both norms are NULL.
    Highest score first, ties by state.
    """
    w = Window.partitionBy(*scope)
    max_d, max_a = F.max(doses).over(w), F.max(admissions).over(w)
    scored = totals.withColumns({"__ok": (max_d > 0) & (max_a > 0), "__max_d": max_d, "__max_a": max_a})
    ok = F.col("__ok")
    scored = scored.withColumns(
        {
            "doses_norm": F.when(ok, F.col(doses) / F.col("__max_d")),
            "internacoes_norm": F.when(ok, F.col(admissions) / F.col("__max_a")),
        }
    ).withColumn(
        "gap_score",
        F.when(ok, (1 - F.col("doses_norm")) * F.col("internacoes_norm")).otherwise(F.lit(0.0)),
    )
    return scored.drop("__ok", "__max_d", "__max_a").orderBy(
        *scope, F.col("gap_score").desc(), F.col(UF).asc()
    )


def gap_score(results: DataFrame) -> DataFrame:
    """Gap score per state from the results table (admissions in months
    without doses were already lost there)."""
    totals = state_totals(results, ["total_doses", "internacoes"]).withColumnRenamed(
        "internacoes", "total_internacoes"
    )
    return score_gaps(totals)


def join_state_admissions(state_doses: DataFrame, admissions: DataFrame) -> DataFrame:
    """Each state's admission total (all months, 0 when none) beside its dose
    total.  Admission states without doses are lost."""
    per_state = admissions.groupBy(UF).agg(F.sum("internacoes").alias("total_internacoes"))
    return (
        state_doses.where(F.col(UF).isNotNull())
        .join(per_state, on=UF, how="left")
        .fillna(0, subset=["total_internacoes"])
    )


def top_gap_states(coverage: DataFrame, admissions: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` states by gap score, with their coverage per 100,000.

    ``coverage`` has one row per state with its dose total, so the admissions
    join it without another read of the doses."""
    return (
        score_gaps(join_state_admissions(coverage, admissions))
        .orderBy(F.col("gap_score").desc(), F.col(UF).asc())
        .limit(top_n)
        .select(UF, "cobertura_100k", "gap_score")
    )
