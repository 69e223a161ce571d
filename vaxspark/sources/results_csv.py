"""The yearly results files: one CSV file with one header per run year.

Files are written under ``ano_execucao=<year>/`` folders with dynamic
partition overwrite, so a rerun of a year replaces that year's file and no
row is ever written twice.  The results table is an aggregate bounded by the
number of (state, month) keys, so gathering each year into one file is cheap.

State codes are kept exactly as stored: surrounding spaces, quotes, commas
and line breaks survive, and an empty text is told from NULL.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from vaxspark import schemas
from vaxspark.operators.results import with_month_label
from vaxspark.session import checkpoint_root

RUN_YEAR = "ano_execucao"
_COLUMNS = schemas.RESULTS.fieldNames()
_READ_SCHEMA = StructType(schemas.RESULTS_CSV_READ.fields + [StructField(RUN_YEAR, IntegerType(), True)])

#: Quotes inside a value are doubled, and white space around it is kept.
_WRITE_OPTIONS = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: An unquoted empty field is read as this mark and so as NULL; "" stays an empty text.
_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\x00"}


def write_results_csv(results: DataFrame, path: str, years: Sequence[int] = ()) -> None:
    """Write each run year's rows as one CSV file with a single header.

    Every file carries all six columns in a fixed order; an outcome column the
    table lacks is written empty.  Counts are written as integers, NULL keys
    as empty fields.  A year of ``years`` without rows gets a file with just
    the header, in place of an earlier file.
    """
    cols = [F.col(c) if c in results.columns else F.lit(None).cast("bigint").alias(c) for c in _COLUMNS]
    checkpoint_root(results.sparkSession)
    rows = results.select(F.col(RUN_YEAR), *cols).repartition(RUN_YEAR).checkpoint()
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_WRITE_OPTIONS)
        .partitionBy(RUN_YEAR)
        .csv(path)
    )
    written = {r[RUN_YEAR] for r in rows.select(RUN_YEAR).distinct().collect()}
    for year in sorted({int(y) for y in years} - written):
        rows.drop(RUN_YEAR).limit(0).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(f"{path}/{RUN_YEAR}={year}")


def _header_groups(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files under ``path`` grouped by their column names (one line per file,
    so the collected list is as long as the number of files)."""
    headers = (
        spark.read.text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file"), F.substring_index("value", "\n", 1).alias("header"))
        .where("header != ''")
        .collect()
    )
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in headers:
        names = tuple(name.strip() for name in next(csv.reader([row["header"].strip("\ufeff\r")])))
        if missing := [name for name in _COLUMNS[:3] if name not in names]:
            raise ValueError(f"{row['file']} has no column {', '.join(missing)}")
        groups.setdefault(names, []).append(row["file"])
    return groups


def read_results_csv(
    spark: SparkSession, path: str, years: Sequence[int] | None = None, keep_run_year: bool = False
) -> DataFrame:
    """The results rows of the yearly files that exist, stacked, with
    ``mes_ano``.  Absent years are skipped; no files at all give an empty
    table.  Columns are matched by each file's own header, in any order and
    quoted or not, so an outcome column a file lacks reads as NULL; a file
    that lacks a key column is an error.  Counts stored as ``376`` or
    ``376.0`` both read as 376.
    """
    read_types = {f.name: f.dataType for f in _READ_SCHEMA.fields}
    parts = []
    try:
        groups = _header_groups(spark, path)
    except AnalysisException as error:
        if (error.getCondition() or "") != "PATH_NOT_FOUND":
            raise
        groups = {}
    for names, files in sorted(groups.items()):
        schema = StructType(
            [StructField(n, read_types.get(n, StringType()), True) for n in names]
            + [StructField(RUN_YEAR, IntegerType(), True)]
        )
        parts.append(spark.read.schema(schema).options(**_READ_OPTIONS).option("basePath", path).csv(files))
    raw = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        if parts
        else spark.createDataFrame([], _READ_SCHEMA)
    )
    if years is not None:
        raw = raw.where(F.col(RUN_YEAR).isin([int(y) for y in years]))
    typed = raw.select(
        F.col(RUN_YEAR),
        F.col("sg_uf_paciente"),
        *(
            (F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.RESULTS.fields[1:]
        ),
    )
    out = with_month_label(typed)
    return out if keep_run_year else out.drop(RUN_YEAR)


def export_csv(table: DataFrame, path: str) -> None:
    """Write an aggregated table as a single CSV file with one header,
    replacing an earlier export at ``path``.

    Only for aggregates whose size is bounded by their keys (such as the
    results table or a roll-up of it): the rows are gathered into one task
    to produce one file.
    """
    table.repartition(1).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by ``export_csv``, with its values as they were."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
