"""Score text quality by the labels of similar texts.

A text's terms are its words, those that few texts have counting more, the
shapes of its character triples, such as a capital between two spaces, and how
words repeat.  A truncated singular value decomposition of labelled texts
gives the latent space.  Each document is
compared with every labelled vector, and the labels of the nearest vote,
weighted by cosine similarity.
"""

from __future__ import annotations

import string
from collections import Counter
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark.llm.labelled import features_of, sample_ids

#: Most labelled texts to compare with; their vectors are sent to every task.
LABELLED_ROWS = 4000
DIMENSIONS = 32
NEIGHBOURS = 15
_BLOCK = 512

#: Character classes; the rest are other signs.
_CLASSES = (
    string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\n\r", ".,", "!?", "|", "#$%&*<>",
)
_SHAPES = np.full(256, len(_CLASSES), dtype=np.int32)
for _number, _characters in enumerate(_CLASSES):
    _SHAPES[list(_characters.encode())] = _number
_SHAPES[128:] = 0  # bytes of letters with accents or of other scripts
_KINDS = len(_CLASSES) + 1
_REPEATS = 4
_SHAPE_TERMS = _KINDS**3 + _REPEATS
#: Places for words, by their hash.
WORDS = 2048


def terms(text: str | None) -> np.ndarray:
    """Square roots of the shares of shapes, and then of words, each at
    length 1; zeros for an empty text."""
    data = (text or "").encode("utf-8", "replace")
    shapes = _SHAPES[np.frombuffer(data, np.uint8)]
    triples = (shapes[:-2] * _KINDS + shapes[1:-1]) * _KINDS + shapes[2:]
    counts = np.bincount(triples, minlength=_SHAPE_TERMS).astype(np.float64)
    words, said = data.split(), np.zeros(WORDS)
    if words:
        known = Counter(data.lower().split())
        said += np.bincount([crc32(word) % WORDS for word in known], np.sqrt(list(known.values())), WORDS)
        said /= np.linalg.norm(said)
        same = sum(a == b for a, b in zip(words, words[1:]))
        lines = [line for line in data.split(b"\n") if line.strip()]
        repeated = 1 - len(set(lines)) / len(lines)
        variety = len(set(words)) / len(words)
        counts[-_REPEATS:] = np.array([same / len(words), repeated, 1 - variety, 0]) * len(data)
    total = np.sqrt(counts.sum())
    return np.concatenate([np.sqrt(counts) / (total or 1), said])


class Neighbours(NamedTuple):
    """Labelled vectors of length 1 in the latent space."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest of each row of ``x``."""
        if not len(self.labels):
            return np.full(len(x), 0.5)
        near = min(NEIGHBOURS, len(self.labels))
        out = []
        for i in range(0, len(x), _BLOCK):
            cosines = _unit(x[i : i + _BLOCK] @ self.axes) @ self.vectors.T
            best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(cosines, best, axis=1), 0.01) ** 8
            out.append((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Neighbours:
    """Neighbours from ``docs(doc_id, text)`` and ``labels(doc_id, label)``
    with labels 0 and 1; at most ``rows`` labelled texts are used.  Without
    any, every text scores 0.5."""
    x, y = features_of(docs, sample_ids(labels.where("label is not null"), rows), terms)
    rarity = np.ones(x.shape[1], np.float32)
    rarity[_SHAPE_TERMS:] = np.log((len(x) + 1) / ((x[:, _SHAPE_TERMS:] > 0).sum(axis=0) + 1)) / np.log(len(x) + 2)
    weighted = x * rarity
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    axes = (rarity[:, None] * axes[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return Neighbours(axes, _unit(x @ axes), y.astype(np.float32))


def score(text: Column, model: Neighbours) -> Column:
    """From 0 to 1, higher where label 1 is likelier; null and empty texts
    are scored like any other."""

    @F.pandas_udf("double")
    def column(texts: pd.Series) -> pd.Series:
        rows = [terms(t).astype(np.float32) for t in texts]
        return pd.Series(model.scores(np.stack(rows)).astype(float) if rows else np.zeros(0))

    return column(F.make_valid_utf8(text))
