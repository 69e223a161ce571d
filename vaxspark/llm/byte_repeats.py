"""Remove long byte strings that occur more than once, by sparse prefix doubling.

Prefix doubling ranks the suffixes of a text by ever longer prefixes: those
whose rank is unique drop out, and the others are ranked again at a larger
offset, until they are unique or longer than the threshold.  Ranking every
byte of a corpus would shuffle several times the corpus in each round.  Here
only anchors enter: each string of ``width`` bytes is looked up from the
position of its smallest hash of ``GRAM`` bytes, which two equal strings have
at the same offset.  The strings of one anchor are ranked in cells of
neighbouring starts:

1. A cell is named by the bytes that all its strings share (short), and by
   the bytes that any of them has (long).  Cells whose short name is unique
   drop out; those whose long name is repeated are repeated throughout.
2. One cell for each repeated long name looks whether cells that are still
   open have its short name, so that it must take part in the last round.
3. The strings that are still open are named one by one, at full width.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vaxspark.llm.exchange import BATCH_BYTES, Steps, compare
from vaxspark.llm.hashing import BYTE_VALUES, SECOND_BYTE_VALUES, Substrings, joined, mixed, names
from vaxspark.llm.word_repeats import covered

GRAM = 9
CELLS = 3
_STARTS_AT_ONCE = 1 << 19
_POSITION_BITS = np.uint64(21)


def _minimum(x: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` neighbours, by doubling the reach."""
    reach = 1
    while 2 * reach <= n:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (n - reach)], x[n - reach :]) if reach < n else x


def _cells(data: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """The first and last start of each cell, and its two names."""
    n, cell = len(data), -(-(width - GRAM + 1) // CELLS)
    whole = np.zeros(n + width, dtype=bool)
    for start, end in zip(text_starts, text_ends):
        whole[start : max(start, end - width + 1)] = True
    found = []
    for low in range(0, n - width + 1, _STARTS_AT_ONCE):
        high = min(low + _STARTS_AT_ONCE, n - width + 1)
        if not whole[low:high].any():
            continue
        begin, stop = max(0, low - width), min(n, high + 2 * width)
        strings, second = (Substrings(values[data[begin:stop]]) for values in (BYTE_VALUES, SECOND_BYTE_VALUES))
        grams = strings.all_of_length(GRAM)[low - begin : high - begin + width - GRAM]
        marked = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
        smallest = _minimum(marked, width - GRAM + 1) & np.uint64((1 << int(_POSITION_BITS)) - 1)
        starts = np.arange(low, high)
        anchor = smallest.astype(np.int64) + low
        number = (anchor - starts) // cell
        key = np.where(whole[low:high], anchor * CELLS + number, -1)
        first = np.flatnonzero(np.diff(key, prepend=-2))
        last = np.append(first[1:], len(key)) - 1
        inside = key[first] >= 0
        first, last = first[inside], last[inside]
        anchor, number, key = anchor[first], number[first], key[first]
        text = np.searchsorted(text_ends, anchor)
        leftmost = anchor - (number + 1) * cell + 1
        long_start = np.maximum(leftmost, text_starts[text])
        long_end = np.minimum(anchor - number * cell + width, text_ends[text])
        short = names(s.of(anchor - number * cell - begin, leftmost + width - begin) for s in (strings, second))
        before = mixed(anchor - long_start + 1)
        long = names((s.of(long_start - begin, long_end - begin) + before) ^ np.uint64(1) for s in (strings, second))
        found.append((first + low, last + low, key, short, long))
    if not found:
        places, nothing = np.zeros(0, np.int64), np.zeros((2, 0), np.uint64)
        return {"first": places, "last": places, "short": nothing, "long": nothing}
    first, last, key, short, long = (np.concatenate(parts, axis=-1) for parts in zip(*found))
    new = np.diff(key, prepend=-1) != 0  # a cell may go on in the next block
    return {"first": first[new], "last": last[np.append(new[1:], True)], "short": short[:, new], "long": long[:, new]}


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last``."""
    size = last - first + 1
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _strings_at(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Names of the strings of ``width`` bytes at ascending ``starts``."""
    out = np.empty((2, len(starts)), dtype=np.uint64)
    for low in range(0, len(data), _STARTS_AT_ONCE):
        i, j = np.searchsorted(starts, [low, low + _STARTS_AT_ONCE])
        if i < j:
            part, at = data[low : low + _STARTS_AT_ONCE + width], starts[i:j] - low
            out[:, i:j] = names(Substrings(values[part]).of(at, at + width) for values in (BYTE_VALUES, SECOND_BYTE_VALUES))
    return out


def _steps(docs: pa.Table, width: int, text: str) -> Steps:
    data, text_starts, text_ends = joined(docs[text])
    cells = _cells(data, text_starts, text_ends, width)
    count = len(cells["first"])
    answer = yield np.concatenate([cells["short"], cells["long"]], axis=1)
    settled = answer.repeated[count:]
    is_open = answer.repeated[:count] & ~settled
    speakers = settled & answer.speaks[count:]
    looking = np.flatnonzero(is_open | speakers)
    answer = yield cells["short"][:, looking]
    last_round = looking[is_open[looking] | answer.repeated]
    starts = _ranges(cells["first"][last_round], cells["last"][last_round])
    answer = yield _strings_at(data, starts, width)
    repeated = np.concatenate([starts[answer.repeated], _ranges(cells["first"][settled], cells["last"][settled])])
    yield _without(docs, data, text_starts, text_ends, covered(repeated, width, len(data)))


def _without(docs: pa.Table, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> pa.Table:
    removed = np.concatenate([[0], np.cumsum(gone)])
    runs = np.concatenate([[0], np.cumsum(np.diff(gone, prepend=False) & gone)])
    kept = [data[i:j][~gone[i:j]].tobytes() for i, j in zip(starts, ends)]
    results = {
        "n_bytes": pa.array(ends - starts),
        "n_removed": pa.array(removed[ends] - removed[starts]),
        "n_spans": pa.array(runs[ends] - runs[starts]),
        "kept": pa.array(kept, pa.binary()),
    }
    for name, column in results.items():
        docs = docs.append_column(name, column)
    return docs


def without_repeats(
    docs: DataFrame, width: int = 200, text: str = "text", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (the runs of bytes
    removed) and ``kept``, the bytes that stay.

    A byte of a text's UTF-8 form goes if a string of ``width`` bytes that
    covers it also starts anywhere else, in the same text or another.
    Strings are judged on the input and never cross texts.  A null text is
    empty.  ``kept`` may begin or end inside a character.  Columns of
    ``docs`` named like a result are replaced.
    """
    results = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    return compare(docs, lambda rows: _steps(rows, width, text), 3, results, text, batch_bytes)
