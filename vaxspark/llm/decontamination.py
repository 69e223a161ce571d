"""Find benchmark passages in a corpus with a positional inverted index.

A few changed words can't touch all rare words of a window: of its rarest
ones, two more than may change, at least two stay where they were.  So the
index holds a posting (document, position) for each pair of words, at each
distance, that is among the rarest of a window.  A posting places the passage
in a document at one start, where all words are then compared.

Pairs of rare words have short lists even where documents and benchmark share
a common phrase: a pair that lies in the phrase alone is never looked up.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.tables import saved, small_side, stored

#: Everything ASCII but digits and lower-case letters parts words.
_PARTS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a text that are paired at once.
PIECE = 1024
#: Most numbers of eight bytes in a lookup set that is sent to every executor.
KEYS = 2_000_000


def tokens(text: Column) -> Column:
    """Words of a text with A to Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.coalesce(F.array_remove(F.split(lowered, _PARTS), ""), F.array().cast("array<string>"))


def _pair(first: Column, second: Column, distance: Column | int) -> Column:
    """The name of two hashed words at a distance; 0 stands for a single word."""
    return F.xxhash64(first, second, F.lit(distance) if isinstance(distance, int) else distance)


def passages(benchmark: DataFrame, window: int, text: str, item_id: str) -> DataFrame:
    """``(item, item_id, width, offset, token)`` for each word of each item;
    ``width`` is the window, or the whole item if it is shorter."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), tokens(F.col(text)).alias("words")).distinct()
    numbered = saved(items.where(F.size("words") > 0)).withColumn("item", F.monotonically_increasing_id())
    sized = numbered.select("item", "item_id", F.least(F.size("words"), F.lit(window)).alias("width"), "words")
    return saved(sized.select("item", "item_id", "width", F.posexplode("words").alias("offset", "token")))


def word_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``(token, n)``: how often ``docs(text)`` has each word of ``words``."""
    vocabulary = saved(words.select("token").distinct())
    found = docs.select(F.explode(tokens(F.col("text"))).alias("token")).join(small_side(vocabulary), "token")
    return saved(vocabulary.join(found.groupBy("token").agg(F.count(F.lit(1)).alias("n")), "token", "left").fillna(0, ["n"]))


def seeds(words: DataFrame, counts: DataFrame, near: int) -> DataFrame:
    """``(item, offset, first, key)``: for each window of ``words`` the pairs
    of its rarest ones, of which at least one is whole if ``near`` words are
    in place.  ``offset`` is that of the pair's first word."""
    last = F.max("offset").over(Window.partitionBy("item"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("offset") - F.col("width") + 1), F.least("offset", F.col("last") - F.col("width") + 1))
    in_windows = words.withColumn("last", last).join(counts, "token").withColumn("window", F.explode(starts))
    needed = F.least("width", F.lit(near))
    by_count = F.row_number().over(Window.partitionBy("item", "window").orderBy("n", "offset"))
    rare = (
        in_windows.withColumn("place", by_count)
        .where(F.col("place") <= F.col("width") - needed + F.least(needed, F.lit(2)))
        .select("item", "window", "offset", F.xxhash64("token").alias("h"), (needed < 2).alias("single"))
    )
    second = rare.select("item", "window", F.col("offset").alias("then"), F.col("h").alias("h2"))
    apart = F.col("then") - F.col("offset")
    pairs = rare.join(second, ["item", "window"]).where((apart > 0) & ~F.col("single") | (apart == 0) & F.col("single"))
    return saved(pairs.select("item", "offset", F.col("h").alias("first"), _pair(F.col("h"), F.col("h2"), apart).alias("key")).distinct())


def build_index(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Postings ``(row, at, key)`` of the pairs ``wanted(first, key)`` in
    ``docs(row, text)``, written to the shared checkpoint folder."""
    hashed = docs.select("row", F.transform(tokens(F.col("text")), lambda word: F.xxhash64(word)).alias("h"))
    # Long texts are taken piece by piece; a piece also has the words that its last ones pair with.
    pieces = hashed.where(F.size("h") > 0).select("row", "h", F.explode(F.sequence(F.lit(0), F.size("h") - 1, F.lit(PIECE))).alias("begin"))
    names = [f"h{i}" for i in range(window)]
    moved = [F.slice("h", F.col("begin") + i + 1, F.lit(PIECE)).alias(name) for i, name in enumerate(names)]
    words = pieces.select("row", "begin", *moved).select("row", "begin", F.posexplode(F.arrays_zip(*names)).alias("place", "w"))
    each = words.select("row", (F.col("begin") + F.col("place")).alias("at"), "w")
    first = F.col("w.h0")
    begins = each.join(small_side(saved(wanted.select("first").distinct()), KEYS), first == F.col("first"), "left_semi")
    pairs = F.array(*(F.when(F.col(f"w.{name}").isNotNull(), _pair(first, F.col(f"w.{name}"), i)) for i, name in enumerate(names)))
    postings = begins.select("row", "at", F.explode(pairs).alias("key"))
    return stored(postings.join(small_side(saved(wanted.select("key").distinct()), KEYS), "key", "left_semi"), "postings")


def likely_starts(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(row, item, start)``: every place where a window of an item can have
    enough words in place, and few others."""
    placed = index.join(small_side(wanted.select("item", "offset", "key"), KEYS), "key")
    return placed.select("row", "item", (F.col("at") - F.col("offset")).alias("start")).distinct()


def matches(docs: DataFrame, starts: DataFrame, words: DataFrame, near: int) -> DataFrame:
    """``(row, item, item_id, width, start, offset, in_place)``: for each word
    found where its passage puts it, how many words of the window that begins
    with it are in place; only windows with at least ``near`` of them, or all
    if they are fewer."""
    wanted = starts.join(small_side(words), "item").withColumn("at", F.col("start") + F.col("offset"))
    candidates = docs.join(small_side(starts.select("row").distinct(), KEYS), "row", "left_semi")
    placed = candidates.select("row", F.posexplode(tokens(F.col("text"))).alias("at", "token"))
    known = placed.join(small_side(saved(words.select("token").distinct())), "token", "left_semi")
    found = wanted.join(known, ["row", "at", "token"])
    window = Window.partitionBy("row", "item", "start").orderBy("offset").rangeBetween(0, Window.unboundedFollowing)
    offsets = F.collect_list("offset").over(window)
    in_place = F.size(F.filter(offsets, lambda o: o < F.col("offset") + F.col("width")))
    placed_words = found.select("row", "item", "item_id", "width", "start", "offset", in_place.alias("in_place"))
    return placed_words.where(F.col("in_place") >= F.least("width", F.lit(near)))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, near: int = 8, text: str = "text", doc_id: str = "doc_id",
    benchmark_text: str = "text", item_id: str = "item_id",
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of ``window`` consecutive words of an item), ``n_items`` and
    ``item_ids`` (sorted; the items with such windows), and ``n_near_items``
    (items of which at least ``near`` words in a window are in place).

    An item with fewer words than ``window`` is one window; one without words
    has none.  A null text has no words.  Items with the same id count as
    one; an item without an id marks words but isn't counted.  Documents may
    be repeated or have no id: each row is judged by itself.  Other columns
    are ignored.
    """
    given = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    keyed = given.withColumns({"row": F.monotonically_increasing_id(), "n_words": F.size(tokens(F.col("text"))).cast("long")})
    rows = stored(keyed, "numbered")
    words = passages(benchmark, window, benchmark_text, item_id)
    wanted = seeds(words, word_counts(rows, words), near)
    starts = saved(likely_starts(build_index(rows, wanted, window), wanted))
    found = saved(matches(rows, starts, words, near))
    begin = F.col("start") + F.col("offset")
    exact = found.where("in_place = width").select("row", "item_id", begin.alias("begin"), (begin + F.col("width")).alias("end"))
    earlier = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = (
        exact.withColumn("new", F.greatest(F.lit(0), F.col("end") - covered_to))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    near_items = found.groupBy("row").agg(F.count_distinct("item_id").alias("n_near_items"))
    return (
        rows.select("row", "doc_id", "n_words")
        .join(near_items.join(hits, "row", "left"), "row", "left")
        .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size("item_ids").cast("long").alias("n_items"), "item_ids",
            F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
        )
    )
