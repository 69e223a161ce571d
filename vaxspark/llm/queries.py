"""The corpus operators applied to the landed tables.

Every function takes the session and the folder of the tables and returns
one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark.llm import (
    byte_repeats,
    decontamination,
    language,
    mixing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    toxicity,
    whitening,
    word_repeats,
)
from vaxspark.llm.labelled import held_out
from vaxspark.llm.tables import read

#: Relative shares of the sources, repeated over them in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether it stays."""
    judged = quality_rules.apply_rules(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words do so."""
    found = decontamination.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near_items",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix(read(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    taken = F.col("copies") * F.col("size")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    groups = simhash.near_duplicates(read(spark, tables_dir, "documents"), words_each=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without byte strings that occur elsewhere too."""
    cut = byte_repeats.without_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without word passages that occur elsewhere too."""
    cut = word_repeats.without_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learned from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    unseen = held_out(F.col("doc_id"), parts=3, part=1)
    labels = read(spark, tables_dir, "labels").where(~unseen).select("doc_id", F.col("quality").alias("label"))
    score = quality_classifier.score(F.col("text"), quality_classifier.fit(docs, labels))
    scored = docs.select("doc_id", unseen.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document, learned from four fifths of the labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    unseen = held_out(F.col("doc_id"), parts=5, part=0)
    labels = read(spark, tables_dir, "labels").where(~unseen).select("doc_id", F.col("toxic").alias("label"))
    score = toxicity.score(F.col("text"), toxicity.fit(docs, labels))
    scored = docs.select("doc_id", unseen.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    unseen = held_out(F.col("doc_id"), parts=4, part=2)
    said = language.identify(F.col("text"), language.fit(docs.where(~unseen)))
    return docs.select("doc_id", unseen.alias("held_out"), said.alias("said")).select(
        "doc_id", "held_out", F.col("said.language").alias("lang_pred"), "said.score"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    found = read(spark, tables_dir, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERNS),
        F.sha2(listed(of(*secrets.PATTERNS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the eight components in which all of them vary most."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"))
