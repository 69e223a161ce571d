"""Keep a stored copy of the dose registry up to date with new deliveries.

The copy is a series of versions, each written whole before a log names it,
so readers never see half an update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vaxspark import schemas
from vaxspark.operators.registry import apply_changes, delivery_changes
from vaxspark.streaming.crosstab_stream import publish, read_current

# Whole registries are written here; their files are a third smaller than by default.
COMPRESSION = "zstd"


def store_delivery(rows: DataFrame, store: str, number: int = 0) -> None:
    """Write a delivery as the newest version of the copy."""
    publish(store, lambda df: df, compression=COMPRESSION)(rows.select(*schemas.RAW_DOSES.fieldNames()), number)


def stored_delivery(spark: SparkSession, store: str) -> DataFrame:
    return read_current(spark, store, schemas.RAW_DOSES)


def update_stored(delivery: DataFrame, store: str) -> DataFrame:
    """Bring the stored copy up to date with a new delivery and return what
    changed, as written.  If nothing did, the copy stays as it is, so a rerun
    makes no new version."""
    spark = delivery.sparkSession
    stored, path = stored_delivery(spark, store), f"{store}/changes/{uuid.uuid4().hex}"
    found = delivery_changes(stored, delivery.select(*stored.columns))
    found.write.parquet(path, compression=COMPRESSION)
    changes = spark.read.schema(found.schema).parquet(path)
    if not changes.isEmpty():
        last = spark.read.schema("batch_id bigint").parquet(f"{store}/log").agg({"batch_id": "max"}).first()[0]
        store_delivery(apply_changes(stored, changes), store, last + 1)
    return changes
