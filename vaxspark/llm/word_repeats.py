"""Remove long word passages that occur more than once.

Every window of a fixed number of words gets a Rabin-Karp hash, and the
hashes are counted over the whole corpus.  The windows that occur more than
once merge into maximal intervals, which are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vaxspark.llm.exchange import BATCH_BYTES, Steps, compare
from vaxspark.llm.hashing import BYTE_VALUES, Substrings, joined, mixed, names, powers

#: ASCII white space separates words.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_WORDS_AT_ONCE = 1 << 17


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in bytes that end with white space."""
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), _WORDS_AT_ONCE):
        first, last = starts[i : i + _WORDS_AT_ONCE], ends[i : i + _WORDS_AT_ONCE]
        low, high = first[0], last[-1]
        since = np.arange(low, high) - np.repeat(first, np.diff(first, append=high))
        within = since < np.repeat(last - first, np.diff(first, append=high))
        values = np.where(within, BYTE_VALUES[data[low:high]] * powers(int(since.max()) + 1)[since], np.uint64(0))
        out[i : i + _WORDS_AT_ONCE] = np.add.reduceat(values, first - low)
    return mixed(out)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Of ``n`` places, those inside a window of ``width`` from one of
    ``starts``, which are distinct."""
    change = np.zeros(n + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0


def _steps(docs: pa.Table, window: int, text: str) -> Steps:
    data, text_starts, text_ends = joined(docs[text])
    starts, ends = words_of(data)
    first = np.searchsorted(starts, text_starts)
    last = np.searchsorted(starts, text_ends)
    words = word_hashes(data, starts, ends)
    windows = max(0, len(words) - window + 1)
    at = np.flatnonzero(np.arange(windows) + window <= np.repeat(last, last - first)[:windows])
    answer = yield names(Substrings(values).all_of_length(window)[at] for values in (words, mixed(~words)))
    gone = covered(at[answer.repeated], window, len(starts))
    kept = []
    for i, j in zip(first, last):
        stay = np.flatnonzero(~gone[i:j]) + i
        kept.append(b" ".join([data[a:b].tobytes() for a, b in zip(starts[stay], ends[stay])]))
    removed = np.concatenate([[0], np.cumsum(gone)])
    results = {"n_words": last - first, "n_removed": removed[last] - removed[first], "kept": [k.decode("utf-8", "replace") for k in kept]}
    for name, column in results.items():
        docs = docs.append_column(name, pa.array(column))
    yield docs


def without_repeats(
    docs: DataFrame, window: int = 35, text: str = "text", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words that
    stay, joined by one space.

    A word goes if a window of ``window`` words that covers it also starts
    anywhere else, in the same text or another.  Windows are judged on the
    input and never cross texts.  A null text has no words and keeps an empty
    text; bytes that aren't valid UTF-8 are replaced.  Columns of ``docs`` named like a result are replaced.
    """
    results = StructType.fromDDL("n_words long, n_removed long, kept string")
    return compare(docs, lambda rows: _steps(rows, window, text), 1, results, text, batch_bytes)
