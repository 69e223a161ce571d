"""Bounded labelled samples on which the classifiers are fitted."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: one part of ``parts`` by the
    checksum of its id."""
    return F.crc32(doc_id.cast("string")) % parts == part


def sample_ids(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``labels(doc_id, label)``, the same in every
    run: those whose ids have the smallest hashes."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def features_of(
    docs: DataFrame, labels: DataFrame, features: Callable[[str | None], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """A feature row and the label for each of ``labels(doc_id, label)``, a
    bounded sample, from the texts of ``docs(doc_id, text)``."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float32).tobytes() for t in texts])

    rows = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("doc_id", packed(F.make_valid_utf8("text")).alias("x"), "label")
    found = sorted(map(tuple, rows.collect()))
    if not found:
        return np.zeros((0, len(features(None))), np.float32), np.zeros(0, object)
    return np.stack([np.frombuffer(x, np.float32) for _, x, _ in found]), np.array([y for *_, y in found])
