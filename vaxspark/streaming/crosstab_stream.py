"""Keep the monthly dose counts and the national crosstab current while raw
files land.

Each source is a file stream with a declared schema.  Dose, admission and
death rows are prepared exactly as in batch, turned into unit contributions
``(doses, admissions, deaths)`` on the run-year key, unioned, and summed by
one streaming aggregation.  The aggregation state holds one row per key, and
keys are bounded by (run year, state code, year, month), so the state does
not grow with the number of rows and needs no watermark: a row arriving
months late still updates its own key.  Because left-join semantics are a
filter on the summed dose count (an outcome key without doses has zero
doses), no stream-stream join is needed.

Progress (files seen and aggregation state) lives in the checkpoint folder,
so a restart resumes without losing or re-counting a file.  Every micro-batch
writes the whole table (complete mode, bounded by the key domain) to a folder
of its own, and then adds a line to a log that names this folder.  Readers
take the folder of the newest line, so a batch that stops midway leaves the
table before it readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaxspark import presets, schemas
from vaxspark.operators.outcomes import (
    ADMISSION_DATE_FORMAT,
    DEATH_DATE_FORMAT,
    filter_diagnosis,
    outcome_month,
)
from vaxspark.operators.prepare import prepare_doses
from vaxspark.sources.raw import read_state_dim

RUN_YEAR = "ano_execucao"
KEY = list(presets.RESULT_KEY)


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _contributions(df: DataFrame, doses: int, admissions: int, deaths: int) -> DataFrame:
    return df.select(
        F.col("ano").try_cast("int").alias(RUN_YEAR),
        *KEY,
        F.lit(doses).cast("bigint").alias("d"),
        F.lit(admissions).cast("bigint").alias("a"),
        F.lit(deaths).cast("bigint").alias("o"),
    )


def _outcome_rows(df: DataFrame, diagnosis: str, date: str, fmt: str) -> DataFrame:
    dated = outcome_month(filter_diagnosis(df, diagnosis), date, fmt)
    return dated.withColumn("sg_uf_paciente", F.col("uf")).dropna(subset=["ano", *KEY])


def publish(path: str, keep: Callable[[DataFrame], DataFrame], **options: str) -> Callable[[DataFrame, int], None]:
    """Write each batch as a new version of the table under ``path``, then log
    it.  ``options`` are Spark's for the table's files."""

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:09d}-{uuid.uuid4().hex[:12]}"
        keep(batch).write.options(**options).parquet(f"{path}/versions/{version}")
        line = batch.sparkSession.range(1).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(version).alias("version"),
            F.current_timestamp().alias("written"),
        )
        line.write.mode("append").parquet(f"{path}/log")

    return write


def _start(aggregated: DataFrame, output: str, checkpoint: str, keep, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish(output, keep))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_doses_state_month(
    spark: SparkSession,
    doses_root: str,
    state_dim_path: str,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Monthly prepared dose counts per patient state, kept current in
    ``output`` as raw dose files land under ``doses_root``."""
    raw = _stream(spark, doses_root, schemas.RAW_DOSES, max_files_per_trigger)
    prepared = prepare_doses(raw, read_state_dim(spark, state_dim_path))
    counts = prepared.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total_doses"))
    return _start(counts, output, checkpoint, lambda b: b, available_now)


def start_crosstab(
    spark: SparkSession,
    doses_root: str,
    admissions_root: str,
    deaths_root: str,
    state_dim_path: str,
    output: str,
    checkpoint: str,
    *,
    years: Sequence[int] = presets.RUN_YEARS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """The national crosstab kept current in ``output`` while dose, admission
    and death files land; equal to the batch crosstab once all input is in."""
    raw = _stream(spark, doses_root, schemas.RAW_DOSES, max_files_per_trigger)
    doses = prepare_doses(raw, read_state_dim(spark, state_dim_path), keep=("ano",))
    acts = _stream(spark, admissions_root, schemas.ADMISSION_ACTS, max_files_per_trigger)
    deaths = _stream(spark, deaths_root, schemas.DEATH_RECORDS, max_files_per_trigger)
    units = (
        _contributions(doses, 1, 0, 0)
        .unionByName(_contributions(_outcome_rows(acts, "SP_CIDPRI", "SP_DTINTER", ADMISSION_DATE_FORMAT), 0, 1, 0))
        .unionByName(_contributions(_outcome_rows(deaths, "CAUSABAS", "DTOBITO", DEATH_DATE_FORMAT), 0, 0, 1))
        .where(F.col(RUN_YEAR).isin(list(years)))
    )
    totals = units.groupBy(RUN_YEAR, *KEY).agg(
        F.sum("d").alias("total_doses"), F.sum("a").alias("internacoes"), F.sum("o").alias("obitos")
    )
    return _start(totals, output, checkpoint, lambda b: b.where(F.col("total_doses") > 0), available_now)


def read_current(spark: SparkSession, output: str, schema) -> DataFrame:
    """The table a stream keeps current, as last written in full."""
    log = spark.read.schema("batch_id bigint, version string, written timestamp").parquet(f"{output}/log")
    newest = log.orderBy(F.desc("batch_id"), F.desc("written")).first()
    return spark.read.schema(schema).parquet(f"{output}/versions/{newest['version']}")
