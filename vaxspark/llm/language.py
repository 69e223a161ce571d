"""Identify the language of a text in two steps.

A linear classifier picks the language family.  Within the family, one
linear support vector machine for each pair of languages votes for one of
the two.  Both read the shares of hashed byte triples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.tables import saved, small_side

#: Most texts of each language to learn from.
ROWS_PER_LANGUAGE = 600
#: Texts that each language of a family gives to tell families apart, at least.
LEAST_EACH = 50
UNKNOWN = "und"
HASHES = 4096

#: Two-letter codes by family; a code that isn't listed is its own family.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nn no nb sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Letters, and a few signs like ½ that aren't.
_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text or ""))


def family(language: str) -> str:
    return _FAMILY_OF.get(re.split("[-_]", language.lower())[0], language)


def triples(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte triples, in lower case."""
    data = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(codes, minlength=HASHES)
    return np.sqrt(counts / max(1, len(codes))).astype(np.float32)


class Machine(NamedTuple):
    """Positive for ``yes``, negative for ``no``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float


def train(x: np.ndarray, positive: np.ndarray, yes: str, no: str, rounds: int = 300, penalty: float = 1e-4) -> Machine:
    """A linear support vector machine: the mean squared hinge loss, with
    both classes weighted alike, is lowered by accelerated gradient steps."""
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    w, ahead, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.25
    for i in range(rounds):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * x.T @ (share * slack * sign))
        ahead, w = new + i / (i + 3) * (new - w), new
    return Machine(yes, no, w[:-1].astype(np.float32), float(w[-1]))


class Model(NamedTuple):
    languages: list[str]
    families: list[Machine]
    pairs: list[Machine]

    def predict(self, x: np.ndarray) -> Iterator[tuple[str, float]]:
        """The language of each row of ``x`` and a score from 0 to 1: the
        certainty of the family times that of the language within it."""
        names = sorted({family(code) for code in self.languages})
        by_family = _votes(self.families, names, x)
        within = {name: [code for code in self.languages if family(code) == name] for name in names}
        by_pair = {name: _votes([m for m in self.pairs if m.yes in codes], codes, x) for name, codes in within.items()}
        for i, best in enumerate(by_family.argmax(axis=1)):
            votes = by_pair[names[best]][i]
            yield within[names[best]][votes.argmax()], float(by_family[i, best] * votes.max())


def _votes(machines: list[Machine], names: list[str], x: np.ndarray) -> np.ndarray:
    """For each row and name, the mean certainty over the pairs it is in."""
    out = np.full((len(x), len(names)), 1.0 if len(names) == 1 else 0.0)
    for m in machines:
        sure = 1 / (1 + np.exp(-np.clip(4 * (x @ m.weights + m.bias), -30, 30)))
        out[:, names.index(m.yes)] += sure / (len(names) - 1)
        out[:, names.index(m.no)] += (1 - sure) / (len(names) - 1)
    return out


def fit(docs: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> Model:
    """Learn from ``docs(doc_id, text, lang)``; rows without a language or a
    letter don't count, and at most ``rows`` texts of each language are used,
    those whose ids have the smallest hashes.

    Each machine is trained in a task of its own, from the texts of its two
    classes; only the machines come to the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    known = saved(known.select("doc_id", F.col("lang").alias("label"), F.xxhash64("doc_id").alias("draw")))
    # About twice the rows needed pass by their hash, so that ranking never gathers a whole language.
    share = small_side(known.groupBy("label").agg((F.lit(2.0 * rows) / F.count(F.lit(1))).alias("share")))
    some = known.join(share, "label").where(F.col("draw") / 2.0**63 < 2 * F.col("share") - 1)
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    chosen = saved(some.withColumn("place", place).where(F.col("place") <= rows).select("doc_id", "label", "place"))
    languages = sorted(r["label"] for r in chosen.select("label").distinct().collect())
    members = {name: [code for code in languages if family(code) == name] for name in sorted(map(family, languages))}
    # With many families, each pair of them gets by with fewer texts.
    share_of = {"family": max(1, len(members) // 4), "language": 1}
    lessons = [
        (kind, yes, no, code, code in positive, rows // max(len(group), share_of[kind]))
        for kind, classes in (("family", members), *(("language", {c: [c] for c in codes}) for codes in members.values()))
        for yes, no in combinations(sorted(classes), 2)
        for positive, group in ((classes[yes], classes[yes]), (classes[yes], classes[no]))
        for code in group
    ]
    if not lessons:
        return Model(languages, [], [])
    plan = docs.sparkSession.createDataFrame(lessons, "kind string, yes string, no string, label string, positive boolean, most int")

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([triples(t).astype(np.float16).tobytes() for t in texts])

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(small_side(chosen), "doc_id")
    features = saved(texts.select("label", "place", "doc_id", packed("text").alias("x")))
    taught = features.join(F.broadcast(plan), "label").where(F.col("place") <= F.greatest("most", F.lit(LEAST_EACH)))
    trained = taught.groupBy("kind", "yes", "no").applyInPandas(_trained, "kind string, yes string, no string, weights binary, bias double")
    machines: dict[str, list[Machine]] = {"family": [], "language": []}
    for kind, yes, no, weights, bias in sorted(map(tuple, trained.collect())):
        machines[kind].append(Machine(yes, no, np.frombuffer(weights, np.float32), bias))
    return Model(languages, machines["family"], machines["language"])


def _trained(key: tuple[str, str, str], rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("doc_id")
    x = np.stack([np.frombuffer(data, np.float16) for data in rows["x"]]).astype(np.float32)
    machine = train(x, rows["positive"].to_numpy(dtype=bool), key[1], key[2])
    return pd.DataFrame([(*key, machine.weights.tobytes(), machine.bias)], columns=["kind", "yes", "no", "weights", "bias"])


def identify(text: Column, model: Model) -> Column:
    """A struct ``(language, score)``; ``und`` with score 0 where the text is
    null or has no letter, or no language was learned."""

    @F.pandas_udf("language string, score double")
    def column(texts: pd.Series) -> pd.DataFrame:
        out = [(UNKNOWN, 0.0)] * len(texts)
        at = [i for i, t in enumerate(texts) if model.languages and has_letter(t)]
        for start in range(0, len(at), 256):
            some = at[start : start + 256]
            for i, said in zip(some, model.predict(np.stack([triples(texts.iloc[j]) for j in some]))):
                out[i] = said
        return pd.DataFrame(out, columns=["language", "score"])

    return column(F.make_valid_utf8(text))
