"""Influenza stays in hospital: beds in use, the coverage that a state had
reached when a stay began, the causes certified for fatal ones, and the start
of outbreaks.

Stays and doses are counted per state and day or week before they meet, so a
state with very many stays adds no more rows than a small one.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxspark import presets
from vaxspark.functions import parse_compact_date, starts_with_any
from vaxspark.operators.coverage import UF, count_doses
from vaxspark.operators.outcomes import ADMISSION_DATE_FORMAT, DEATH_DATE_FORMAT, death_age_years, filter_diagnosis

ADMITTED, DISCHARGED = "DT_INTER", "DT_SAIDA"


def influenza_stays(stays: DataFrame, *dates: str) -> DataFrame:
    """Influenza stays of which each of ``dates`` is a real day, as a date,
    with the folder state in ``sg_uf_paciente``."""
    dated = filter_diagnosis(stays).withColumns({name: parse_compact_date(F.col(name), ADMISSION_DATE_FORMAT) for name in dates})
    return dated.dropna(subset=list(dates)).withColumn(UF, F.col("uf"))


def beds_in_use_by_day(stays: DataFrame, start: str = presets.STUDY_START, end: str = presets.STUDY_END) -> DataFrame:
    """Influenza patients in hospital per folder state on each day from
    ``start`` to ``end``, both days of a stay included.

    Records with one number are one patient: of each record only the days
    that no earlier one covers count.  These parts raise a running sum on
    their first day and lower it after their last, so no stay is spread out
    over its days.
    """
    first, last = (F.lit(day).cast("date") for day in (start, end))
    came, left = F.greatest(F.col(ADMITTED), first).alias("came"), F.col(DISCHARGED).alias("left")
    dated = influenza_stays(stays, ADMITTED, DISCHARGED).where(F.col(DISCHARGED) >= F.col(ADMITTED))
    present = dated.where((F.col(DISCHARGED) >= first) & (F.col(ADMITTED) <= last)).select(UF, "N_AIH", came, left)
    earlier = Window.partitionBy(UF, "N_AIH").orderBy("came", "left").rowsBetween(Window.unboundedPreceding, -1)
    parts = present.withColumn("came", F.greatest("came", F.date_add(F.max("left").over(earlier), 1))).where("came <= left")
    change = F.array(
        F.struct(F.col("came").alias("dia"), F.lit(1).alias("n")), F.struct(F.date_add("left", 1).alias("dia"), F.lit(-1).alias("n"))
    )
    changes = parts.select(UF, F.inline(change)).groupBy(UF, "dia").agg(F.sum("n").alias("n"))
    days = stays.select(F.col("uf").alias(UF)).distinct().withColumn("dia", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy(UF).orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    in_use = F.sum(F.coalesce("n", F.lit(0))).over(so_far)
    return days.join(changes, [UF, "dia"], "left").select(UF, "dia", in_use.alias("pacientes"))


def coverage_at_admission(prepared: DataFrame, stays: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Each influenza stay with the doses that its state had given before the
    day of admission, in all and per 100,000 residents.

    Doses are summed up once for every day on which a state gave some or
    admitted someone.  Each stay then looks up its own day, which spreads a
    busy state's stays over as many keys as there are days.
    """
    day = "data_internacao"
    admitted = influenza_stays(stays, ADMITTED).select("N_AIH", UF, F.col(ADMITTED).alias(day))
    given = count_doses(prepared.withColumn(day, F.col("dt_vacina")).dropna(subset=[day, UF]), [UF, day])
    asked = admitted.select(UF, day, F.lit(0).cast("bigint").alias("total_doses")).distinct()
    per_day = given.unionByName(asked).groupBy(UF, day).agg(F.sum("total_doses").alias("doses"))
    before = Window.partitionBy(UF).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    reached = per_day.select(UF, day, F.coalesce(F.sum("doses").over(before), F.lit(0)).alias("total_doses"))
    population = state_dim.where(F.col("populacao") > 0).select(UF, "populacao")
    return admitted.join(reached, [UF, day]).join(population, UF, "left").select(
        "N_AIH", UF, day, "total_doses", (F.col("total_doses") / F.col("populacao") * 100_000).alias("cobertura_100k")
    )


def fatal_stay_causes(stays: DataFrame, deaths: DataFrame) -> DataFrame:
    """Influenza stays that ended in death, with the number of death
    certificates that fit the patient and how many of them name influenza.

    Nothing identifies a patient in both tables.  A certificate fits if day of
    death, municipality, sex and age in years agree; NULL fits nothing.
    """
    keys = ["data_obito", "municipality", "sex", "age"]
    dead = influenza_stays(stays.where("MORTE = 1"), DISCHARGED).select(
        "N_AIH", "uf", F.col(DISCHARGED).alias("data_obito"), F.col("MUNIC_RES").alias("municipality"),
        F.when(F.col("SEXO") == "1", "1").when(F.col("SEXO") == "3", "2").alias("sex"), F.col("IDADE").alias("age"),
    )
    certificates = deaths.select(
        parse_compact_date(F.col("DTOBITO"), DEATH_DATE_FORMAT).alias("data_obito"), F.col("CODMUNRES").alias("municipality"),
        F.col("SEXO").alias("sex"), death_age_years().alias("age"), starts_with_any(F.col("CAUSABAS"), presets.ICD_INFLUENZA).alias("flu"),
    )
    counts = certificates.dropna(subset=keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("certidoes"), F.count_if("flu").alias("certidoes_gripe")
    )
    found = dead.join(counts, keys, "left").fillna(0, ["certidoes", "certidoes_gripe"])
    return found.select("N_AIH", "uf", "data_obito", "certidoes", "certidoes_gripe")


def whole_weeks(start: str, end: str) -> tuple[date, date]:
    """The first and the last Monday of the weeks that lie within a period."""
    first, after = date.fromisoformat(start), date.fromisoformat(end) + timedelta(1)
    return first + timedelta(-first.weekday() % 7), after - timedelta(after.weekday() + 7)


def outbreak_onsets(
    stays: DataFrame, start: str = presets.STUDY_START, end: str = presets.STUDY_END, slack: float = 0.5, alarm: float = 5.0
) -> DataFrame:
    """When a state's weekly influenza admissions left their usual level.

    What exceeds the mean by more than ``slack`` standard deviations adds up
    from week to week, and never falls below 0.  An outbreak is a run of weeks
    above 0 that reaches more than ``alarm`` standard deviations.  This sum is
    the running total of all differences less the lowest that it has been, so
    no step needs the one before.
    """
    first, last = whole_weeks(start, end)
    monday = F.date_sub(ADMITTED, F.weekday(ADMITTED))
    counts = influenza_stays(stays, ADMITTED).groupBy(UF, monday.alias("week")).agg(F.count(F.lit(1)).alias("x"))
    weeks = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS")))
    state, in_order = Window.partitionBy(UF), Window.partitionBy(UF).orderBy("week")
    series = (
        counts.select(UF).distinct().withColumn("week", weeks).join(counts, [UF, "week"], "left").fillna(0, ["x"])
        .withColumn("deviation", F.stddev_pop("x").over(state))
        .withColumn("total", F.sum(F.col("x") - F.avg("x").over(state) - slack * F.col("deviation")).over(in_order))
        .withColumn("excess", F.col("total") - F.least(F.lit(0.0), F.min("total").over(in_order)))
        .withColumn("run", F.count(F.when(F.col("excess") <= 0, 1)).over(in_order))
        .where("excess > 0")
        .withColumn("admitted", F.sum("x").over(Window.partitionBy(UF, "run").orderBy("week")))
    )
    alarmed = F.min(F.when(F.col("excess") > alarm * F.col("deviation"), F.struct("week", "admitted")))
    runs = series.groupBy(UF, "run").agg(F.min("week").alias("inicio"), alarmed.alias("alarm")).where("alarm is not null")
    return runs.select(UF, "inicio", F.col("alarm.week").alias("alerta"), F.col("alarm.admitted").alias("internacoes"))
