"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark.session import checkpoint_root, work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Most rows of a lookup table that is sent to every executor.
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The rows from the shared checkpoint folder, so that a lost executor
    costs no recomputation and later steps don't repeat earlier ones."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``saved``, as a compressed columnar table; for large row counts."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A lookup table marked for broadcast if it has at most so many rows; if
    not, as it is, and Spark joins it by a shuffle.  ``df`` should be cheap to
    count."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


#: Column that holds what ``set_aside`` puts away.
ASIDE = "_aside"


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one, so that no column that an
    operator adds takes the place of a given one."""
    others = [F.col(f"`{name}`") for name in df.columns if name not in used]
    return df.select(*used, (F.struct(*others) if others else F.lit(None)).alias(ASIDE))


def restored(df: DataFrame, like: DataFrame, *used: str) -> DataFrame:
    """The columns of ``like``, which ``set_aside(like, *used)`` went through
    an operator to become ``df``."""
    return df.select(*(F.col(name) if name in used else F.col(ASIDE)[name].alias(name) for name in like.columns))


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
