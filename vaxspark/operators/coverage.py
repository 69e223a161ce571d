"""Dose counts, coverage and demographic breakdowns of prepared doses.

Every aggregate here groups by a key whose domain is bounded (states, regions,
months, bands, ages, codes), so Spark's partial aggregation shrinks each task
to a handful of rows before the shuffle.  That also absorbs the skew of hot
states and municipalities: a key holding a third of the rows still sends one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark import presets
from vaxspark.functions import contains_any_upper, text_between
from vaxspark.operators.prepare import race_label

UF = "sg_uf_paciente"


def count_doses(
    prepared: DataFrame, keys: Sequence[str], name: str = "total_doses", weight: str | None = None
) -> DataFrame:
    """Rows per distinct key; NULL is a group value like any other.

    With ``weight`` the input is already counted (one row per combination
    with its row count in that column) and the counts are summed instead.
    """
    total = F.sum(weight) if weight else F.count(F.lit(1))
    return prepared.groupBy(*keys).agg(total.alias(name))


def doses_state_month(prepared: DataFrame) -> DataFrame:
    """Doses per patient state, year and month, ordered by the key (NULLs first)."""
    keys = list(presets.RESULT_KEY)
    return count_doses(prepared, keys).orderBy(*keys)


def doses_state(prepared: DataFrame) -> DataFrame:
    """Doses per stored patient state code (``EX`` and ``sp`` are codes too)."""
    return count_doses(prepared, [UF])


def doses_region_month(prepared: DataFrame) -> DataFrame:
    """Doses per region, year and month, ordered by the key."""
    keys = ["regiao", "ano_vacina", "mes"]
    return count_doses(prepared, keys).orderBy(*keys)


def doses_age_band_state(prepared: DataFrame) -> DataFrame:
    """Doses per age band and patient state."""
    return count_doses(prepared, ["faixa_etaria", UF])


def doses_sex_state(prepared: DataFrame) -> DataFrame:
    """Doses per stored sex code and patient state."""
    return count_doses(prepared, ["tp_sexo_paciente", UF])


def join_population(prepared: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Per-state dose totals (NULL state dropped) with the state population.

    ``populacao`` is NULL for codes without a dimension row and for states
    whose population is unknown; no figure is invented.
    """
    totals = doses_state(prepared).where(F.col(UF).isNotNull())
    return totals.join(state_dim.select(UF, "populacao"), on=UF, how="left")


def coverage_rates(with_population: DataFrame) -> DataFrame:
    """Doses per 100,000 residents and per cent of residents; NULL where the
    population is NULL or 0.  Highest first, NULLs last, ties by state."""
    share = F.try_divide(F.col("total_doses"), F.col("populacao"))
    return with_population.withColumns(
        {"cobertura_100k": share * 100_000, "cobertura_pct": share * 100}
    ).orderBy(F.col("cobertura_100k").desc_nulls_last(), F.col(UF).asc())


def coverage_by_state(prepared: DataFrame, state_dim: DataFrame) -> DataFrame:
    """``join_population`` followed by ``coverage_rates``."""
    return coverage_rates(join_population(prepared, state_dim))


def doses_by_region(state_totals: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Per-state totals summed by the region of each code, highest first.

    Codes without a region are dropped.
    """
    regions = state_dim.select(UF, "regiao")
    return (
        state_totals.join(regions, on=UF, how="inner")
        .groupBy("regiao")
        .agg(F.sum("total_doses").alias("total_doses"))
        .orderBy(F.col("total_doses").desc(), F.col("regiao").asc())
    )


def doses_by_region_year(
    prepared: DataFrame, years: Sequence[int] = presets.RUN_YEARS, weight: str | None = None
) -> DataFrame:
    """Dashboard counts per vaccination year and region, NULL region kept;
    within a year, largest first."""
    in_years = prepared.where(F.col("ano_vacina").isin(list(years)))
    return (
        count_doses(in_years, ["ano_vacina", "regiao"], weight=weight)
        .orderBy("ano_vacina", F.col("total_doses").desc(), F.col("regiao").asc_nulls_last())
    )


def doses_by_age_band(
    prepared: DataFrame, order: Sequence[str] = presets.AGE_BAND_ORDER, weight: str | None = None
) -> DataFrame:
    """Doses per age band, in age order rather than text order."""
    rank = F.array_position(F.array(*(F.lit(b) for b in order)), F.col("faixa_etaria"))
    return count_doses(prepared, ["faixa_etaria"], weight=weight).orderBy(rank, "faixa_etaria")


def doses_by_sex(prepared: DataFrame) -> DataFrame:
    """Doses per stored sex code; rows with NULL sex are left out."""
    return count_doses(prepared.where(F.col("tp_sexo_paciente").isNotNull()), ["tp_sexo_paciente"])


def doses_by_sex_dashboard(prepared: DataFrame, weight: str | None = None) -> DataFrame:
    """Dashboard form: doses per sex code, NULL a group, named ``co_sexo``."""
    counts = count_doses(prepared, ["tp_sexo_paciente"], weight=weight)
    return counts.withColumnRenamed("tp_sexo_paciente", "co_sexo")


def doses_by_race(prepared: DataFrame) -> DataFrame:
    """Doses per race description (report labels), most frequent first."""
    return count_doses(race_label(prepared), ["raca_desc"]).orderBy(
        F.col("total_doses").desc(), F.col("raca_desc").asc()
    )


def doses_by_race_code(prepared: DataFrame, weight: str | None = None) -> DataFrame:
    """Dashboard form: doses per stored race code, each with its label.

    Counting by code first keeps the aggregate narrow; several codes may share
    the label ``Outros``.
    """
    counts = count_doses(prepared, ["co_raca_cor_paciente"], weight=weight)
    return race_label(counts, dashboard=True).select("co_raca_cor_paciente", "raca_desc", "total_doses")


def monthly_series(prepared: DataFrame) -> DataFrame:
    """Doses per year and month in time order; undated rows dropped."""
    keys = ["ano_vacina", "mes"]
    return count_doses(prepared.dropna(subset=keys), keys).orderBy(*keys)


def summary_metrics(prepared: DataFrame, days: int = presets.CAMPAIGN_DAYS) -> DataFrame:
    """One-row campaign summary.

    The daily mean divides by ``days`` whatever the data spans; rounding is
    half to even; sex shares count NULL sex in the denominator.  Doses are
    counted per state and municipality first, so that the distinct counts see
    one row for each of these.
    """
    places = prepared.groupBy(UF, "co_municipio_paciente").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("nu_idade_paciente").alias("ages"),
        F.count("nu_idade_paciente").alias("aged"),
        F.count_if(F.col("tp_sexo_paciente") == "F").alias("f"),
        F.count_if(F.col("tp_sexo_paciente") == "M").alias("m"),
    )
    n = F.coalesce(F.sum("n"), F.lit(0))

    def share(count: str) -> Column:
        return F.bround(F.try_divide(F.sum(count) * 100, n), 1)

    return places.agg(
        n.alias("total_doses"),
        F.bround(n / days, 0).alias("media_diaria"),
        F.count_distinct(UF).alias("ufs_atendidas"),
        F.count_distinct("co_municipio_paciente").alias("municipios_atendidos"),
        F.bround(F.try_divide(F.sum("ages"), F.sum("aged")), 1).alias("media_idade"),
        share("f").alias("pct_feminino"),
        share("m").alias("pct_masculino"),
    )


def region_timeline(
    prepared: DataFrame, years: Sequence[int] = presets.RUN_YEARS, weight: str | None = None
) -> DataFrame:
    """Doses per month label and region for the campaign years, in time order."""
    in_years = prepared.where(F.col("ano_vacina").isin(list(years)))
    return count_doses(in_years, ["mes_ano", "regiao"], weight=weight).orderBy(
        "mes_ano", F.col("regiao").asc_nulls_last()
    )


def age_histogram(prepared: DataFrame, weight: str | None = None) -> DataFrame:
    """Doses (``Quantidade``) per year of age, ascending."""
    return count_doses(prepared, ["nu_idade_paciente"], "Quantidade", weight).orderBy("nu_idade_paciente")


def age_quartiles_by_region(
    prepared: DataFrame, age: str = "nu_idade_paciente", weight: str | None = None
) -> DataFrame:
    """Exact minimum, q1, median, q3 and maximum of age per region.

    With a group's ages sorted as a_0 .. a_(n-1): q1 and q3 are a_k with
    k = floor((n-1) * q + 0.5); the median is the middle value, or the mean of
    the two middle values.  The rows are first counted per (region, age), so
    the window that finds positions sees one row per distinct age, however
    many doses a region holds.
    """
    hist = count_doses(prepared, ["regiao", age], "c", weight)
    running = Window.partitionBy("regiao").orderBy(age).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("regiao")
    hist = hist.withColumns({"cum": F.sum("c").over(running), "n": F.sum("c").over(whole)})

    def at(position):
        return F.min(F.when(F.col("cum") > position, F.col(age)))

    last = F.col("n") - 1
    return hist.groupBy("regiao").agg(
        F.min(age).alias("min"),
        at(F.floor(last * 0.25 + 0.5)).cast("double").alias("q1"),
        ((at(F.floor(last / 2)) + at(F.ceil(last / 2))) / 2).alias("median"),
        at(F.floor(last * 0.75 + 0.5)).cast("double").alias("q3"),
        F.max(age).alias("max"),
    )


def approx_age_quartiles_by_region(
    prepared: DataFrame, age: str = "nu_idade_paciente", accuracy: int = 10_000
) -> DataFrame:
    """Approximate q1, median and q3 of age per region from one sketch pass.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    n / accuracy), so it needs no per-group sort and suits groups of any size.
    """
    qs = F.percentile_approx(age, [0.25, 0.5, 0.75], accuracy)
    return (
        prepared.groupBy("regiao")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("qs"))
        .select("regiao", "n", *(F.col("qs")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])))
    )


def approx_distinct_municipalities(prepared: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact dose rows and a HyperLogLog++ estimate of distinct municipalities
    per patient state (relative standard deviation ``rsd``)."""
    return prepared.groupBy(UF).agg(
        F.count(F.lit(1)).alias("dose_rows"),
        F.approx_count_distinct("co_municipio_paciente", rsd).cast("double").alias("municipios_aprox"),
    )


def region_month_pivot(prepared: DataFrame) -> DataFrame:
    """Region by calendar month matrix of dose counts (``mes_1`` .. ``mes_12``),
    the same month of different years added; empty cells are 0."""
    months = list(range(1, 13))
    pivot = (
        prepared.where(F.col("regiao").isNotNull() & F.col("mes").isNotNull())
        .groupBy("regiao")
        .pivot("mes", months)
        .count()
        .fillna(0)
    )
    return pivot.select("regiao", *(F.col(str(m)).alias(f"mes_{m}") for m in months))


def distinct_vaccines(raw: DataFrame, terms: Sequence[str] = presets.VACCINE_TERMS) -> DataFrame:
    """Sorted distinct vaccine names that the name filter keeps."""
    return (
        raw.where(contains_any_upper(F.col("ds_vacina"), terms))
        .select("ds_vacina")
        .distinct()
        .orderBy("ds_vacina")
    )


def load_counts(
    raw: DataFrame,
    start: str = presets.STUDY_START,
    end: str = presets.STUDY_END,
    terms: Sequence[str] = presets.VACCINE_TERMS,
) -> DataFrame:
    """Rows per folder state before and after the period and vaccine filters."""
    kept = text_between(F.col("dt_vacina"), start, end) & contains_any_upper(F.col("ds_vacina"), terms)
    return (
        raw.groupBy("uf")
        .agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(kept).alias("rows_kept"))
        .withColumn("has_rows", F.col("rows_kept") > 0)
    )


def lowest_municipalities(prepared: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` (municipality, state) pairs with the fewest doses; ties
    by municipality then state.  Places without doses never appear."""
    keys = ["co_municipio_paciente", UF]
    return (
        count_doses(prepared.dropna(subset=keys), keys)
        .orderBy("total_doses", *keys)
        .limit(top_n)
    )


def top_priority_groups(
    prepared: DataFrame, top_n: int = 10, column: str = "ds_vacina_grupo_atendimento", weight: str | None = None
) -> DataFrame:
    """The ``top_n`` priority groups with the most doses, listed smallest
    first.  NULL is a group and competes; ties by label, NULL last."""
    label = F.col(column).asc_nulls_last()
    return (
        count_doses(prepared, [column], weight=weight)
        .orderBy(F.col("total_doses").desc(), label)
        .limit(top_n)
        .orderBy(F.col("total_doses").asc(), label)
    )


def preview_rows(raw: DataFrame, n: int = 20, order: Sequence[str] = ("co_documento",)) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-k, not a full sort)."""
    return raw.orderBy(*order).limit(n)


def coverage_by_state_month(prepared: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Monthly uptake curve per state: doses of each month and of the
    vaccination year so far, each per 100,000 residents.

    Rows with a NULL state, year or month are left out.  The running total
    is a window over one state's months of one year (at most twelve rows),
    so it stays small whatever the number of doses.  Rates are NULL where the
    population is unknown or 0.
    """
    keys = [UF, "ano_vacina", "mes"]
    monthly = count_doses(prepared.dropna(subset=keys), keys)
    so_far = Window.partitionBy(UF, "ano_vacina").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    population = state_dim.select(UF, "populacao")
    out = monthly.withColumn("doses_acumuladas", F.sum("total_doses").over(so_far)).join(population, on=UF, how="left")
    return out.withColumns(
        {
            "cobertura_100k": F.try_divide(F.col("total_doses"), F.col("populacao")) * 100_000,
            "cobertura_100k_acumulada": F.try_divide(F.col("doses_acumuladas"), F.col("populacao")) * 100_000,
        }
    ).orderBy(*keys)


def doses_by_vaccine(prepared: DataFrame) -> DataFrame:
    """Prepared doses per stored vaccine name, most first (ties by name), to
    audit what the name filter lets in, such as Haemophilus influenzae
    vaccines or padded and differently cased spellings."""
    return count_doses(prepared, ["ds_vacina"]).orderBy(F.col("total_doses").desc(), F.col("ds_vacina"))


def coverage_hierarchy(prepared: DataFrame) -> DataFrame:
    """Doses per age band of the country, its regions, states and
    municipalities, told apart by ``nivel``.

    Doses are counted per municipality first; only these counts are summed at
    each level.  A place without a known region, state or municipality is one
    of its own, and ``nivel`` tells it from a total."""
    places, band = ["regiao", UF, "co_municipio_paciente"], "faixa_etaria"
    counts = count_doses(prepared, [*places, band])
    levels = [[*places[:depth], band] for depth in range(len(places) + 1)]
    # One bit for each place that the level leaves out.
    left_out = F.bit_count(F.grouping_id(*places, band))
    name = F.element_at(F.array(*map(F.lit, ("municipio", "estado", "regiao", "pais"))), left_out + 1)
    totals = counts.groupingSets([[F.col(c) for c in level] for level in levels], *places, band)
    return totals.agg(name.alias("nivel"), F.sum("total_doses").alias("total_doses")).select("nivel", *places, band, "total_doses")
