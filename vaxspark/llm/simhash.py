"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents with equal fingerprints collapse first.  The distances of each
fingerprint to a set of reference fingerprints (pivots) are tabulated.  By
the triangle inequality, two fingerprints within ``max_bits`` of each other
differ by at most ``max_bits`` in every coordinate, so other pairs are
discarded before the exact test.  Pairs are only formed between fingerprints
that agree in enough blocks of bits: of ``b`` blocks, ``max_bits`` differing
bits leave at least ``b - max_bits`` equal, so no link is lost.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice
from operator import and_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark.llm.components import smallest_reachable
from vaxspark.llm.tables import saved, small_side

BITS = 64
PIVOTS = 8
#: Fingerprints that may share a key before they are told apart by more bits.
DENSE = 1000
SHINGLES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, words_each: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    if len(words) < words_each:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each))))
    n, ones = max(1, len(words) - words_each + 1), np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        count = min(SHINGLES_AT_ONCE, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, count)), ">u8", count)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprint(text: Column, words_each: int = 4) -> Column:
    """Column form of ``fingerprint_of``."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words_each) for t in texts], dtype="int64")

    return column(F.make_valid_utf8(text))


def _mask(block: int, blocks: int) -> int:
    low, high = block * BITS // blocks, (block + 1) * BITS // blocks
    return _signed((1 << high) - (1 << low))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _parts(mask: int, parts: int) -> list[int]:
    """The bits that ``mask`` leaves out, dealt to that many masks in turn, so
    that no mask gets a run of bits that all fingerprints have in common."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(1 << i for i in free[part::parts])) for part in range(parts)]


def _keyed(table: DataFrame, masks: list[int]) -> DataFrame:
    """A row for each fingerprint and mask, with the bits under the mask."""
    under = [F.struct(F.lit(k).alias("no"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)]
    return table.withColumn("key", F.explode(F.array(*under))).select("*", "key.no", "key.bits").drop("key")


def _split(keyed: DataFrame, parts: list[list[int]]) -> DataFrame:
    """``keyed`` with ``part``, 0.  Of a key that more than ``DENSE``
    fingerprints share, each has a row for every part of its other bits
    instead, which ``bits`` then includes.  Two that differ in fewer bits than
    there are parts still share one."""
    dense = saved(keyed.groupBy("no", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > DENSE)).select("*", F.lit(True).alias("dense"))
    finer = F.array(*(
        F.struct(F.lit(i + 1).alias("part"), F.col("bits").bitwiseOR(F.col("fp").bitwiseAND(_of_key("no", parts, i))).alias("bits"))
        for i in range(len(parts[0]))
    ))
    whole = F.array(F.struct(F.lit(0).alias("part"), "bits"))
    joined = keyed.join(small_side(dense.drop("n")), ["no", "bits"], "left")
    return joined.withColumn("key", F.explode(F.when(F.col("dense"), finer).otherwise(whole))).drop("bits", "dense").select("*", "key.*").drop("key")


def _of_key(no: str, parts: list[list[int]], i: int) -> Column:
    """The mask of part ``i`` of the key with number ``no``."""
    return F.element_at(F.array(*(F.lit(masks[i]) for masks in parts)), F.col(no) + 1)


def _differing(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.col(b))


def _hubs(table: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """``(node, hub)``: the smallest fingerprint near each node among those
    that are the smallest of a key; nodes near none are left out."""
    keyed = _keyed(table.select("node", "fp"), masks)
    smallest = keyed.groupBy("no", "bits").agg(F.min(F.struct("fp", "node")).alias("lead"))
    near = keyed.join(smallest, ["no", "bits"]).where(F.bit_count(_differing("fp", "lead.fp")).between(1, max_bits))
    return near.groupBy("node").agg(F.min("lead").alias("lead")).select("node", F.col("lead.node").alias("hub"))


def links(fingerprints: DataFrame, max_bits: int, all_pairs: bool = False) -> DataFrame:
    """Pairs ``(a, b)`` of the nodes of ``fingerprints(node, fp)``, which are
    distinct, that differ in 1 to ``max_bits`` bits.

    A fingerprint has the same number of keys however many there are; where
    too many share one, it is split by further bits.

    Many fingerprints close to each other would give a pair for any two of
    them.  So each is linked to a hub nearby first, and two with the same hub
    aren't paired.  This leaves the connected components as they are.  With
    ``all_pairs``, every pair is returned once.
    """
    blocks = max_bits + 2
    chosen = list(combinations(range(blocks), blocks - max_bits))
    masks = [reduce(lambda x, b: x | _mask(b, blocks), keys, 0) for keys in chosen]
    pivots = [F.xxhash64(F.lit(i)) for i in range(PIVOTS)]
    distances = [F.bit_count(F.col("fp").bitwiseXOR(p)).cast("byte").alias(f"d{i}") for i, p in enumerate(pivots)]
    table = fingerprints.select("node", "fp", F.col("node").alias("hub"), *distances)
    if not all_pairs:
        hubs = saved(_hubs(table, masks, max_bits))
        table = table.drop("hub").join(hubs, "node", "left").withColumn("hub", F.coalesce("hub", "node"))
    parts = [_parts(m, max_bits + 1) for m in masks]
    keyed = _split(_keyed(table, masks), parts)
    a, b, differing = keyed.alias("a"), keyed.alias("b"), _differing("a.fp", "b.fp")
    near_pivots = reduce(and_, (F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) <= max_bits for i in range(PIVOTS)))
    first_key = F.coalesce(*(F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(k)) for k, m in enumerate(masks)))
    first_part = F.coalesce(*(F.when(differing.bitwiseAND(_of_key("a.no", parts, i)) == 0, F.lit(i + 1)) for i in range(max_bits + 1)))
    pairs = a.join(
        b,
        (F.col("a.no") == F.col("b.no")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fp") < F.col("b.fp"))
        & (F.col("a.hub") != F.col("b.hub")) & near_pivots
        & (F.bit_count(differing) <= max_bits) & (first_key == F.col("a.no"))
        & ((F.col("a.part") == 0) | (first_part == F.col("a.part"))),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return pairs if all_pairs else pairs.union(hubs)


def near_duplicates(
    docs: DataFrame, words_each: int = 4, max_bits: int = 4, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``fp`` (signed fingerprint) and ``component_id`` per row of
    ``docs``: the smallest id that can be reached over links of at most
    ``max_bits`` differing bits.

    Null texts and texts without words have fingerprint 0 and link like any
    other.  Ids should be unique and not null; rows with the same id share
    what is linked to either.  Other columns are ignored.
    """
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words_each).alias("fp")))
    nodes = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("node")))
    groups = smallest_reachable(links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component_id", "node").alias("component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")
