"""Scans of the raw landed tables: doses, admissions, deaths and states."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from vaxspark import schemas

ALL_MONTHS = tuple(f"{m:02d}" for m in range(1, 13))


class EmptyScanError(ValueError):
    """Raised when a requested set of folders holds no rows at all."""


def _stack(frames: Sequence[DataFrame], combine) -> DataFrame:
    """Combine many tables pairwise, level by level, so the plan is analysed
    O(n log n) times rather than once per added table."""
    frames = list(frames)
    while len(frames) > 1:
        paired = [combine(frames[i], frames[i + 1]) for i in range(0, len(frames) - 1, 2)]
        frames = paired + ([frames[-1]] if len(frames) % 2 else [])
    return frames[0]


def _texts(values: Iterable[object]) -> list[str]:
    return [str(v) for v in values]


def read_doses(spark: SparkSession, root: str) -> DataFrame:
    """All raw dose rows under ``root``, with the declared 18-column schema."""
    return spark.read.schema(schemas.RAW_DOSES).parquet(root)


def read_admission_acts(spark: SparkSession, root: str) -> DataFrame:
    """Raw admission act rows (one per professional act of a stay)."""
    return spark.read.schema(schemas.ADMISSION_ACTS).parquet(root)


def read_admission_stays(spark: SparkSession, root: str) -> DataFrame:
    """Raw hospital stay rows (the other admission layout)."""
    return spark.read.schema(schemas.ADMISSION_STAYS).parquet(root)


def read_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Raw death certificate rows, all causes."""
    return spark.read.schema(schemas.DEATH_RECORDS).parquet(root)


def read_state_dim(spark: SparkSession, path: str) -> DataFrame:
    """The state dimension: code, name, region and population (one row each)."""
    return spark.read.schema(schemas.STATE_DIM).parquet(path)


def in_folders(
    df: DataFrame,
    states: Sequence[str] | None = None,
    years: Sequence[object] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose folder keys are in the given lists (``None`` = all).

    Keys compare as text, exactly: month ``5`` does not match folder ``05``.
    """
    if states is not None:
        df = df.where(F.col("uf").isin(_texts(states)))
    if years is not None:
        df = df.where(F.col("ano").isin(_texts(years)))
    if months is not None:
        df = df.where(F.col("mes").isin(_texts(months)))
    return df


def _require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise EmptyScanError(f"no rows in {what}")
    return df


def scan_partition(spark: SparkSession, root: str, uf: str, ano: str, mes: str) -> DataFrame:
    """The 13 projected dose columns of one ``(uf, ano, mes)`` folder, as stored.

    A folder without rows is an error rather than an empty result.
    """
    df = in_folders(read_doses(spark, root), [uf], [ano], [mes]).select(*schemas.DOSE_COLUMNS)
    return _require_rows(df, f"folder uf={uf} ano={ano} mes={mes}")


def scan_partitions(
    spark: SparkSession,
    root: str,
    states: Sequence[str],
    years: Sequence[object],
    months: Sequence[str] | None = None,
) -> DataFrame:
    """The 13 projected dose columns of every requested folder that exists.

    Months default to all twelve.  Requested folders without rows are skipped;
    if none of them has rows the scan fails.  Read errors propagate as they are.
    """
    months = ALL_MONTHS if months is None else months
    df = in_folders(read_doses(spark, root), states, years, months).select(*schemas.DOSE_COLUMNS)
    return _require_rows(df, "any requested folder")


def scan_years(spark: SparkSession, root: str, years: Sequence[object]) -> DataFrame:
    """Every raw dose row in the folders of the given years, all columns."""
    return in_folders(read_doses(spark, root), years=years)


def stamp_folder_state(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Outcome rows with the folder state as ``sg_uf_paciente`` and the folder
    year as an integer ``ano``; the state a file was loaded for is credited,
    whatever the patient's residence."""
    return df.select(
        *columns,
        F.col("uf").alias("sg_uf_paciente"),
        F.col("ano").try_cast("int").alias("ano"),
    )


def scan_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Admission act rows of all folders, stamped with their folder state."""
    return stamp_folder_state(read_admission_acts(spark, root), ["SP_NAIH", "SP_CIDPRI", "SP_DTINTER"])


def scan_admission_stays(spark: SparkSession, root: str) -> DataFrame:
    """Hospital stay rows of all folders, stamped with their folder state."""
    return stamp_folder_state(read_admission_stays(spark, root), ["N_AIH", "DIAG_PRINC", "DT_INTER"])


def scan_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Death records of all folders, stamped with their folder state."""
    return stamp_folder_state(read_deaths(spark, root), ["CONTADOR", "CAUSABAS", "DTOBITO"])


def union_strict(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of tables that share one schema (names, order and types)."""
    if not frames:
        raise ValueError("union_strict needs at least one table")
    first = frames[0].schema
    for other in frames[1:]:
        if other.schema != first:
            raise ValueError(f"schemas differ: {first.simpleString()} vs {other.schema.simpleString()}")
    return _stack(frames, DataFrame.union)


def union_relaxed(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column a table lacks is NULL in its rows.

    Numeric types of a shared column widen (integer with double gives
    double).  When one table holds a column as text and another as a number,
    both are read as text, so values are never parsed across layouts.
    """
    if not frames:
        raise ValueError("union_relaxed needs at least one table")
    kinds: dict[str, set[str]] = {}
    for df in frames:
        for field in df.schema.fields:
            kind = "text" if isinstance(field.dataType, StringType) else (
                "number" if isinstance(field.dataType, NumericType) else field.dataType.simpleString()
            )
            kinds.setdefault(field.name, set()).add(kind)
    to_text = {name for name, k in kinds.items() if "text" in k and len(k) > 1}
    if to_text:
        frames = [
            df.withColumns({c: F.col(c).cast("string") for c in df.columns if c in to_text})
            for df in frames
        ]
    return _stack(frames, lambda a, b: a.unionByName(b, allowMissingColumns=True))
