"""Removal of repeated passages against a count of every window."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.texts import corpus
from vaxspark.llm import byte_repeats, exchange, word_repeats
from vaxspark.llm.hashing import joined


def kept_places(sequences: list, width: int) -> list[list[bool]]:
    """Whether each place stays, by comparing all windows."""
    windows = Counter(bytes_or_words[i : i + width] for bytes_or_words in sequences for i in range(len(bytes_or_words) - width + 1))
    out = []
    for s in sequences:
        stay = [True] * len(s)
        for i in range(len(s) - width + 1):
            if windows[s[i : i + width]] > 1:
                stay[i : i + width] = [False] * width
        out.append(stay)
    return out


def runs_removed(stay: list[bool]) -> int:
    return sum(not now and before for before, now in zip([True, *stay], stay))


@pytest.mark.parametrize("batch_bytes", [300, 1 << 20])
@pytest.mark.parametrize("width", [40, 64, 200])
def test_bytes(spark, width, batch_bytes):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "body").selectExpr("*", "'x' AS kept", "array(1) AS tags")
    found = {r["doc_id"]: r for r in byte_repeats.without_repeats(docs, width, "body", batch_bytes).collect()}
    texts = [(t or "").encode() for _, t in rows]
    assert len(found) == len(rows)
    for (doc_id, _), data, stay in zip(rows, texts, kept_places(texts, width)):
        row = found[doc_id]
        assert bytes(row["kept"]) == bytes(b for b, s in zip(data, stay) if s)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(data), stay.count(False), runs_removed(stay))
        assert row["tags"] == [1]


@pytest.mark.parametrize("batch_bytes", [300, 1 << 20])
@pytest.mark.parametrize("window", [3, 35])
def test_words(spark, window, batch_bytes):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in word_repeats.without_repeats(docs, window, batch_bytes=batch_bytes).collect()}
    words = [tuple(w.decode() for w in (t or "").encode().split()) for _, t in rows]
    for (doc_id, _), data, stay in zip(rows, words, kept_places(words, window)):
        row = found[doc_id]
        assert row["kept"] == " ".join(w for w, s in zip(data, stay) if s)
        assert (row["n_words"], row["n_removed"]) == (len(data), stay.count(False))


@pytest.mark.parametrize("module", [byte_repeats, word_repeats])
def test_one_row_many_times(spark, module, scratch):
    """Equal rows without an id go to many batches and lose all they share."""
    text = "one and the same line of text " * 10
    spark.range(3000).selectExpr("cast(null AS bigint) AS doc_id", f"'{text}' AS text").write.parquet(f"{scratch}/rows")
    found = module.without_repeats(spark.read.parquet(f"{scratch}/rows"), 35, batch_bytes=20_000)
    assert {r["kept"] if module is word_repeats else bytes(r["kept"]).decode() for r in found.collect()} == {""}
    assert found.count() == 3000


@pytest.mark.parametrize("module", [byte_repeats, word_repeats])
def test_empty_table(spark, module):
    assert module.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_cells_that_cross_blocks(spark, monkeypatch):
    """Strings are looked up in blocks of starts; a block's end changes nothing."""
    texts = pa.chunked_array([pa.array([t for _, t in corpus()])])
    whole = byte_repeats._cells(*joined(texts), 64)
    monkeypatch.setattr(byte_repeats, "_STARTS_AT_ONCE", 97)
    for name, column in byte_repeats._cells(*joined(texts), 64).items():
        assert np.array_equal(column, whole[name])


def told(steps: dict, buckets: int) -> dict:
    """What each batch is answered about the hashes it yields."""
    def generator(hashes):
        answer = yield hashes
        yield answer

    asked = pa.concat_tables([exchange._ask(b, None, None, lambda _, h=h: generator(h), buckets) for b, h in steps.items()])
    assert asked.num_rows <= sum(h.shape[1] for h in steps.values())
    used = set(asked["bucket"].to_pylist())
    answered = pa.concat_tables([exchange._answer(asked.filter(pc.equal(asked["bucket"], b))) for b in used])
    mine = {b: answered.filter(pc.equal(answered["batch"], b)) for b in steps}
    return {b: exchange._resume(generator(h), exchange._answers(mine[b]), buckets) for b, h in steps.items()}


@pytest.mark.parametrize("buckets", [1, 7, 12_000_000])
def test_names_in_many_buckets(buckets):
    """Answers return to their strings, and rows follow the names, not the buckets."""
    strings = np.random.default_rng(5).integers(0, 1 << 64, (2, 900), dtype=np.uint64)
    held = {0: np.r_[0:400, 5, 5], 1: np.r_[350:700], 2: np.r_[899:650:-1]}
    answers = told({b: strings[:, at] for b, at in held.items()}, buckets)
    times = Counter(i for at in held.values() for i in at.tolist())
    for b, at in held.items():
        assert answers[b].repeated.tolist() == [times[i] > 1 for i in at.tolist()]
    speakers = Counter(i for b, at in held.items() for i in at[answers[b].speaks].tolist())
    assert speakers == dict.fromkeys(times, 1)


def test_equal_names_of_different_strings():
    """The second hash tells them apart."""
    first, other = (np.array([[77], [second]], dtype=np.uint64) for second in (0, (1 << 64) - 1))
    assert [a.repeated.tolist() for a in told({0: first, 1: other}, 100).values()] == [[False], [False]]
    assert [a.repeated.tolist() for a in told({0: first, 1: first}, 100).values()] == [[True], [True]]
