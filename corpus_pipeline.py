"""Clean and mix a text corpus for training.

Five stages, each reading what the one before has written:

1. ``quality_rules`` drops documents that a quality rule rejects.
2. ``near_duplicates`` keeps one document of each group of near copies, the
   one with the smallest id; of rows with the same id, one.
3. ``repeated_text`` cuts byte strings that still occur more than once, and
   drops documents of which nothing is left.
4. ``benchmark_leaks`` drops documents that contain benchmark passages.
5. ``source_mix`` repeats or leaves out documents, so that each source gets
   its share of words.

A stage takes ``(spark, docs, tables_dir)`` and returns documents with the
columns it was given, unchanged but for ``text`` and ``n_chars`` in stage 3.  Ids may repeat or be null: stages 2 and 4 tell rows
apart by a key of their own.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark.llm import byte_repeats, decontamination, mixing, quality_rules, simhash
from vaxspark.llm.queries import SOURCE_WEIGHTS
from vaxspark.llm.tables import read, restored, saved, set_aside, small_side, stored

#: Column that tells rows apart within a stage.
KEY = "_row_key"


def _columns(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(*(F.col(f"`{name}`") for name in like.columns))


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row, written so that it stays
    the same however often the rows are read."""
    return stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def _without(keyed: DataFrame, keys: DataFrame, like: DataFrame) -> DataFrame:
    return _columns(keyed.join(small_side(saved(keys)), KEY, "left_anti"), like)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return restored(quality_rules.apply_rules(set_aside(docs, "text")).where("kept"), docs, "text")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    keyed = _with_keys(docs)
    found = simhash.near_duplicates(keyed, words_each=4, max_bits=4, doc_id=KEY)
    groups = saved(found.select(F.col("doc_id").alias(KEY), "component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", KEY))
    kept = groups.join(keyed.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(first.alias("first"))
    return _without(keyed, groups.select(KEY).join(kept.select(f"first.{KEY}"), KEY, "left_anti"), docs)


def without_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    used = ("text", *({"n_chars"} & set(docs.columns)))
    cut = byte_repeats.without_repeats(set_aside(docs, *used)).where("n_removed = 0 or n_removed < n_bytes")
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    changed = cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))
    if "n_chars" in used:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return restored(changed, docs, *used)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    keyed = _with_keys(docs)
    found = decontamination.find_passages(keyed, read(spark, tables_dir, "benchmark"), doc_id=KEY)
    return _without(keyed, found.where("n_hit > 0").select(F.col("doc_id").alias(KEY)), docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_corpus(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_text", without_repeated_text),
    ("benchmark_leaks", without_benchmark),
    ("source_mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus made from the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
