"""The prepared dose store: prepared rows partitioned by folder year and state.

Writes use dynamic partition overwrite, so a run replaces exactly the
``(ano, uf)`` partitions it covers and leaves the others alone; repeating a
run changes nothing.  A covered partition that no longer has any rows is
replaced by one blank row, which readers leave out.  On a Hive-partitioned raw layout a scan task reads
splits of files from one folder, or packs a few small files of neighbouring
folders, so it writes into one or a few store partitions and the write needs
no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark import schemas
from vaxspark.operators.prepare import prepare_doses
from vaxspark.sources.raw import in_folders, read_doses

STORE_KEYS = ("ano", "uf")


def _stored_pairs(
    spark: SparkSession, path: str, states: Sequence[str] | None, years: Sequence[object] | None
) -> set[tuple[str, str]]:
    """The ``(ano, uf)`` pairs that the store has, from the names of its
    folders; none if it doesn't exist.  No job runs for this."""
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = jvm.org.apache.hadoop.fs.Path(f"{path}/{'/'.join(f'{key}=*' for key in STORE_KEYS)}")
    found = folders.getFileSystem(hadoop).globStatus(folders) or []
    names = (status.getPath().toString().split("/")[-len(STORE_KEYS):] for status in found)
    pairs = {tuple(name.split("=", 1)[1] for name in pair) for pair in names}
    chosen = None if years is None else {str(year) for year in years}
    return {(ano, uf) for ano, uf in pairs if (chosen is None or ano in chosen) and (states is None or uf in map(str, states))}


def write_prepared(
    prepared: DataFrame,
    path: str,
    states: Sequence[str] | None = (),
    years: Sequence[object] | None = (),
) -> None:
    """Store prepared rows that carry their folder keys ``ano`` and ``uf``,
    replacing the partitions present in ``prepared``.

    ``states`` and ``years`` name the folders that ``prepared`` was made from;
    None stands for all.  Stored partitions of these folders that got no rows
    this time are emptied.  By default, none are.
    """
    stored = _stored_pairs(prepared.sparkSession, path, states, years)
    if stored:
        blank = prepared.sparkSession.createDataFrame(sorted(stored), "ano string, uf string")
        prepared = prepared.unionByName(blank, allowMissingColumns=True)
    (
        prepared.select(*schemas.PREPARED_STORE.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_KEYS)
        .parquet(path)
    )


def read_prepared(
    spark: SparkSession,
    path: str,
    states: Sequence[str] | None = None,
    years: Sequence[object] | None = None,
) -> DataFrame:
    """Stored prepared rows of the chosen folder states and years (partition
    pruning keeps the others unread)."""
    store = spark.read.schema(schemas.PREPARED_STORE).parquet(path)
    return in_folders(store, states, years).where(F.col("ds_vacina").isNotNull())


def _pairs_predicate(pairs: set[tuple[str, str]]) -> Column:
    by_year: dict[str, list[str]] = {}
    for ano, uf in sorted(pairs):
        by_year.setdefault(ano, []).append(uf)
    terms = [(F.col("ano") == ano) & F.col("uf").isin(ufs) for ano, ufs in by_year.items()]
    return reduce(lambda a, b: a | b, terms)


def fill_store(
    spark: SparkSession,
    store_path: str,
    raw_root: str,
    state_dim: DataFrame,
    states: Sequence[str],
    years: Sequence[object],
) -> DataFrame:
    """Prepare and store the chosen ``(ano, uf)`` pairs that the store lacks,
    and return all chosen pairs from the store.  A later call with the same
    store reads no raw row of a pair that had any."""
    raw = in_folders(read_doses(spark, raw_root), states, years)
    stored = _stored_pairs(spark, store_path, states, years)
    missing = raw.where(~_pairs_predicate(stored)) if stored else raw
    if len(stored) < len(set(states)) * len(set(years)):
        write_prepared(prepare_doses(missing, state_dim, keep=STORE_KEYS), store_path)
    return read_prepared(spark, store_path, states, years)


def cohort_from_store(
    spark: SparkSession,
    store_path: str,
    raw_root: str,
    state_dim: DataFrame,
    states: Sequence[str],
    years: Sequence[object],
) -> DataFrame:
    """Prepared rows (with folder keys) of the chosen states and years.

    Pairs already in the store are read from it; only the missing
    ``(ano, uf)`` pairs are prepared from raw, so no pair is counted twice.
    The list of stored pairs is a few partition keys, read once per call to
    build a static partition filter for the raw scan.  No states or years give
    a typed empty table.
    """
    states = [str(s) for s in states]
    years = [str(y) for y in years]
    if not states or not years:
        return spark.createDataFrame([], schemas.PREPARED_STORE)
    pairs = _stored_pairs(spark, store_path, states, years)
    parts = [read_prepared(spark, store_path, states, years)] if pairs else []
    raw = in_folders(read_doses(spark, raw_root), states, years)
    if pairs:
        raw = raw.where(~_pairs_predicate(pairs))
    if len(pairs) < len(states) * len(years):
        parts.append(prepare_doses(raw, state_dim, keep=STORE_KEYS))
    if not parts:
        return spark.createDataFrame([], schemas.PREPARED_STORE)
    return reduce(DataFrame.unionByName, parts).select(*schemas.PREPARED_STORE.fieldNames())
