"""Dose records split into a clean store and a quarantine.

Both parts are one table, partitioned by whether a document has a fault.  A
single write replaces them together, so that every document is in exactly
one part, also after a rerun.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark import schemas
from vaxspark.operators.monitoring import FAULTS

PART = "quarentena"


def split_faulty(documents: DataFrame, path: str) -> None:
    """Write the result of ``faulty_documents``, replacing an earlier split."""
    faulty = reduce(or_, (F.col(name) for name in FAULTS))
    (
        documents.withColumn(PART, faulty)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PART)
        .parquet(path)
    )


def _part(spark: SparkSession, path: str, faulty: bool) -> DataFrame:
    columns = ", ".join([*(f"{name} boolean" for name in FAULTS), "copias bigint", f"{PART} boolean"])
    raw = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_DOSES)
    return spark.read.schema(f"{raw}, {columns}").parquet(path).where(F.col(PART) == faulty).drop(PART)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Documents with a fault: raw values, faults and number of copies."""
    return _part(spark, path, True)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows of documents without a fault, each document once."""
    return _part(spark, path, False).select(*schemas.RAW_DOSES.fieldNames())
