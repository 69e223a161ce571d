"""Find strings that occur more than once in a corpus, by exchanging names.

Texts are dealt into batches of a few megabytes.  A batch names strings of
its texts by 64-bit hashes and sends each distinct name once, packed by
bucket, to the task that holds that bucket.  This task answers which names
other batches have sent too.  A string that a third of all texts contain thus
costs one name for each batch, not one for each text.

What a batch does is written as a generator over its texts.  It yields two
rows of hashes, a column for each string, and is sent an ``Answer``; the first
row holds the names, the second chooses the buckets.  After its last round it
yields the result.  Each round runs the generator again from its start with
the answers so far, so tasks keep no state and can be repeated anywhere.

Two different strings are taken for one if they agree in name and bucket, or
in name within a batch.  There are as many buckets as batches, so the expected
number of such pairs grows in proportion to the corpus: about one in 100 TB.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20
_ASKED = "bucket long, batch long, round int, names binary"
_ANSWERED = "batch long, round int, bucket long, elsewhere binary, first binary"


class Answer(NamedTuple):
    """Of each name: whether it was given more than once in the corpus, and
    whether this is the one place that speaks for all of them."""

    repeated: np.ndarray
    speaks: np.ndarray


Steps = Generator[np.ndarray | pa.Table, Answer, None]


def _buckets(second: np.ndarray, buckets: int) -> np.ndarray:
    return ((second >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _resume(steps: Steps, answers: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> np.ndarray | pa.Table:
    """What the generator yields after these answers, which are in the order
    of each round's distinct names by bucket and name."""
    said = next(steps)
    for elsewhere, first in answers:
        names, second = said
        _, at, place, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(_buckets(second[at], buckets), kind="stable")
        repeated, leads = count > 1, np.zeros(len(names), dtype=bool)
        repeated[order] |= elsewhere
        leads[at[order]] = first
        said = steps.send(Answer(repeated[place], leads))
    return said


def _answers(rows: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """The answers of each round; each bucket's names fill whole bytes but
    the last, whose length is kept in the first byte."""
    by_round: dict[int, list] = {}
    for row in sorted(rows.to_pylist(), key=lambda r: (r["round"], r["bucket"])):
        by_round.setdefault(row["round"], []).append([_unpacked(row["elsewhere"]), _unpacked(row["first"])])
    return [tuple(np.concatenate(x) for x in zip(*parts)) for _, parts in sorted(by_round.items())]


def _packed(flags: np.ndarray) -> bytes:
    return bytes([-len(flags) % 8]) + np.packbits(flags).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(data, np.uint8, offset=1))
    return bits[: len(bits) - data[0]].astype(bool)


def _ask(
    batch: int, texts: pa.Table, answered: pa.Table | None, steps: Callable[[pa.Table], Steps], buckets: int
) -> pa.Table:
    """The next round's names, a row for each bucket that has any, and the
    answers so far, which pass through the exchange unchanged under a bucket
    of their own."""
    answers = _answers(answered) if answered is not None else []
    names, second = _resume(steps(texts), answers, buckets)
    names, at = np.unique(names, return_index=True)
    bucket = _buckets(second[at], buckets)
    order = np.argsort(bucket, kind="stable")
    used, cuts = np.unique(bucket[order], return_index=True)
    parts = zip(used.tolist(), np.split(names[order], cuts[1:]))
    rows = [(b, batch, len(answers), part.tobytes()) for b, part in parts] or [(0, batch, len(answers), b"")]
    for number, (elsewhere, first) in enumerate(answers):
        rows.append((-1 - batch, batch, number, _packed(elsewhere) + b"|" + _packed(first)))
    return pa.table(dict(zip(("bucket", "batch", "round", "names"), map(list, zip(*rows)))), schema=_ASKED_ARROW)


_ASKED_ARROW = pa.schema(
    {"bucket": pa.int64(), "batch": pa.int64(), "round": pa.int32(), "names": pa.binary()}
)
_ANSWERED_ARROW = pa.schema(
    {"batch": pa.int64(), "round": pa.int32(), "bucket": pa.int64(), "elsewhere": pa.binary(), "first": pa.binary()}
)


def _answer(asked: pa.Table) -> pa.Table:
    """For one bucket: which names several batches sent, and which of these
    batches, the one with the smallest number, speaks for each."""
    asked = asked.sort_by("batch")
    bucket, batches, rounds = asked["bucket"][0].as_py(), asked["batch"].to_pylist(), asked["round"].to_pylist()
    given = asked["names"].to_pylist()
    if bucket < 0:
        halves = [(data[: _length(data)], data[_length(data) + 1 :]) for data in given]
    else:
        names = [np.frombuffer(data, np.uint64) for data in given]
        everything = np.concatenate(names)
        order = np.argsort(everything, kind="stable")
        same = everything[order[1:]] == everything[order[:-1]]
        first, several = np.ones(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
        first[order[1:]] = ~same
        several[order[1:]] = same
        several[order[:-1]] |= same
        cuts = np.cumsum([len(x) for x in names])[:-1]
        halves = [(_packed(a), _packed(b)) for a, b in zip(np.split(several, cuts), np.split(first, cuts))]
    columns = [batches, rounds, [max(bucket, 0)] * len(batches), [a for a, _ in halves], [b for _, b in halves]]
    return pa.table(dict(zip(_ANSWERED_ARROW.names, columns)), schema=_ANSWERED_ARROW)


def _length(data: bytes) -> int:
    """Both packed halves are equally long, with one byte between them."""
    return (len(data) - 1) // 2


def compare(
    docs: DataFrame, steps: Callable[[pa.Table], Steps], rounds: int, results: StructType,
    text: str = "text", batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``steps`` over all batches of ``docs`` for that many rounds.

    ``steps`` gets a table with the columns of ``docs`` and returns it with
    the columns ``results`` after them, which replace columns of the same
    name.  Equal rows are dealt to different batches, by their place in
    ``docs``, which must be the same whenever it is read, as it is for files.
    All rounds read one shuffle of the texts.
    """
    docs = docs.drop(*results.names)
    schema = StructType([*docs.schema, *results])
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = total // batch_bytes + 1
    batches = docs.withColumn("_batch", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(count))).groupBy("_batch")

    def texts_of(table: pa.Table) -> pa.Table:
        return table.drop_columns(["_batch"])

    def begin(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _ask(key[0].as_py(), texts_of(table), None, steps, count)

    def proceed(key: tuple[pa.Scalar, ...], table: pa.Table, answered: pa.Table) -> pa.Table:
        return _ask(key[0].as_py(), texts_of(table), answered, steps, count)

    def finish(key: tuple[pa.Scalar, ...], table: pa.Table, answered: pa.Table) -> pa.Table:
        return _resume(steps(texts_of(table)), _answers(answered), count)

    asked = batches.applyInArrow(begin, _ASKED)
    for _ in range(rounds - 1):
        answered = asked.groupBy("bucket").applyInArrow(_answer, _ANSWERED)
        asked = batches.cogroup(answered.groupBy("batch")).applyInArrow(proceed, _ASKED)
    answered = asked.groupBy("bucket").applyInArrow(_answer, _ANSWERED)
    return batches.cogroup(answered.groupBy("batch")).applyInArrow(finish, schema)
