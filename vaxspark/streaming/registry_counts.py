"""Count live how many influenza doses enter the registry each week, each
document once.

Copies of a document carry its entry time, so Spark has to remember documents
only until the watermark passes that time; what comes later is dropped from
the live count.  The same query therefore also passes on every row as it came.
Those that the watermark may have dropped are kept in a side table, and
``registry_counts`` adds the documents among them that were never counted.

Each micro-batch writes its documents once, under a name of its own, counts
them, and then adds a line to a log.  Readers take what the log names, so a
batch that stops midway and runs again counts once.  Files seen, watermark and
remembered documents are in the checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaxspark import schemas
from vaxspark.operators.coverage import UF
from vaxspark.operators.prepare import filter_period, filter_vaccine

DOCUMENTS = f"co_documento string, entry timestamp, semana date, {UF} string, counted boolean, version string"
WEEKLY = f"semana date, {UF} string, total_doses bigint, newest timestamp, version string"
LOG = "batch_id bigint, version string, newest timestamp, written timestamp"


def _entries(raw: DataFrame) -> DataFrame:
    """Influenza doses of the study period by the Monday of their week of
    entry, in UTC, as it was stored."""
    day = F.to_date(F.to_utc_timestamp("dt_entrada_rnds", F.current_timezone()))
    doses = filter_vaccine(filter_period(raw))
    return doses.select("co_documento", F.col("dt_entrada_rnds").alias("entry"), F.date_sub(day, F.weekday(day)).alias("semana"), UF)


def _log(spark: SparkSession, output: str) -> DataFrame:
    """One line for each batch; of one that ran twice, the last."""
    lines = spark.read.schema(LOG).parquet(f"{output}/log")
    return lines.groupBy("batch_id").agg(F.max_by(F.struct("version", "newest"), "written").alias("last")).select("batch_id", "last.*")


def _write(output: str, delay: timedelta) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, f"{batch_id:09d}-{uuid.uuid4().hex[:12]}"
        newest = _log(spark, output).where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0] if batch_id else None
        # The watermark is never beyond this.
        late = F.col("entry") <= F.lit(newest - delay) if newest else F.lit(False)
        batch.where(F.col("counted") | late).write.partitionBy("counted").parquet(f"{output}/documents/version={version}")
        written = spark.read.schema(DOCUMENTS).parquet(f"{output}/documents/version={version}")
        weekly = written.where("counted").groupBy("semana", UF).agg(F.count(F.lit(1)).alias("total_doses"), F.max("entry").alias("newest"))
        weekly.write.parquet(f"{output}/weekly/version={version}")
        counted = spark.read.schema(WEEKLY).parquet(f"{output}/weekly/version={version}")
        line = counted.agg(F.max("newest").alias("newest")).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(version).alias("version"), "newest", F.current_timestamp().alias("written")
        )
        line.write.mode("append").parquet(f"{output}/log")

    return write


def start_registry_counts(
    spark: SparkSession, doses_root: str, output: str, checkpoint: str, *, delay: timedelta = timedelta(days=14),
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Count documents into ``output`` as raw dose files land under
    ``doses_root``.  Those that enter more than ``delay`` before the newest
    one seen are late."""
    reader = spark.readStream.schema(schemas.RAW_DOSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    entries = _entries(reader.parquet(doses_root))
    once = entries.withWatermark("entry", f"{int(delay.total_seconds())} seconds").dropDuplicates(["co_documento", "entry"])
    rows = once.withColumn("counted", F.lit(True)).union(entries.withColumn("counted", F.lit(False)))
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(_write(output, delay))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _logged(spark: SparkSession, output: str, table: str, schema: str) -> DataFrame:
    rows = spark.read.schema(schema).parquet(f"{output}/{table}")
    return rows.join(_log(spark, output).select("version"), "version", "left_semi")


def live_counts(spark: SparkSession, output: str) -> DataFrame:
    """Documents per week and state counted so far, without late ones."""
    weekly = _logged(spark, output, "weekly", WEEKLY)
    return weekly.groupBy("semana", UF).agg(F.sum("total_doses").alias("total_doses"))


def late_documents(spark: SparkSession, output: str) -> DataFrame:
    """Documents of the side table that the live count lacks, each once."""
    documents = _logged(spark, output, "documents", DOCUMENTS)
    late = documents.where(~F.col("counted")).dropDuplicates(["co_documento"])
    return late.join(documents.where("counted").select("co_documento", "semana"), ["co_documento", "semana"], "left_anti")


def registry_counts(spark: SparkSession, output: str) -> DataFrame:
    """Documents per week of entry and patient state, late ones included."""
    late = late_documents(spark, output).groupBy("semana", UF).agg(F.count(F.lit(1)).alias("total_doses"))
    both = live_counts(spark, output).unionByName(late)
    return both.groupBy("semana", UF).agg(F.sum("total_doses").alias("total_doses"))
