"""Score toxicity by weak supervision.

Many weak voters look for a word of a lexicon or for a pattern, the beginning
of a word.  Patterns come from labelled texts.  A generative label model
estimates how often each voter speaks up in toxic and in clean texts, and how
far voters repeat each other, from their votes.  A linear classifier is
then trained on the posterior labels of this model and scores all texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.labelled import features_of, sample_ids
from vaxspark.llm.tables import saved, small_side

#: Most labelled texts that voters are chosen and weighed on, half of them
#: toxic if there are so many.  Terms are counted in all labelled texts.
LABELLED_ROWS = 6000
#: Suspicious terms that each of these toxic texts puts forward.
TERMS_EACH = 12
#: Toxic texts must be at least this share of all texts that have a term.
LEAST_SHARE = 0.95
#: Terms that may pass for toxic by chance alone, on average.
CHANCE_TERMS = 1
#: Each toxic text should be seen by so many voters.
VOTERS_EACH = 5

#: Most ids, and most terms, that are sent to every task to look up.
IDS, TERMS = 2_000_000, 500_000
#: Evidence against toxicity where nothing was learned.
NEVER = -20.0

#: Common insults.
LEXICON = (
    "asshole bastard clown disgusting dumb idiot imbecile loser moron pathetic scum stupid trash worthless "
    "abschaum arschloch dumm ekelhaft idiot trottel versager "
    "abruti connard crétin débile imbécile ordure "
    "basura escoria estúpido idiota imbécil inútil"
).split()

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(5, 8)
#: Marks a term that must be the whole word.
_WHOLE = "."


def terms(text: str | None) -> dict[str, str]:
    """All words of a text in lower case and their beginnings, each with the
    word before one of its places."""
    words = _WORD.findall((text or "").lower())
    before = dict(zip(words, ["", *words]))
    beginnings = {w[:n]: b for w, b in before.items() for n in _BEGINNINGS if len(w) > n}
    return beginnings | {w + _WHOLE: b for w, b in before.items()}


class Voters:
    """Votes of a list of terms; picklable, and quick for many texts."""

    def __init__(self, names: Iterable[str]) -> None:
        self.place = {name: i for i, name in enumerate(names)}
        self.lengths = sorted({len(name) for name in self.place if not name.endswith(_WHOLE)})

    def __call__(self, text: str | None) -> np.ndarray:
        votes, place = np.zeros(len(self.place), dtype=np.float32), self.place
        for word in set(_WORD.findall((text or "").lower())):
            if (i := place.get(word + _WHOLE)) is not None:
                votes[i] = 1
            for n in self.lengths:
                if len(word) > n and (i := place.get(word[:n])) is not None:
                    votes[i] = 1
        return votes


class Model(NamedTuple):
    voters: Voters
    weights: np.ndarray
    bias: float


def candidates(docs: DataFrame, labels: DataFrame, sample: DataFrame) -> list[str]:
    """The lexicon, and suspicious terms: in more toxic texts than chance
    explains, and hardly among the words of others.

    Each toxic text of ``sample`` puts forward the most frequent that it has,
    so that a common language doesn't crowd out the others.  Toxic texts in
    which the same word stands before a term count once, so that copies of
    one text don't make all its words suspicious.
    """

    @F.pandas_udf("array<struct<term string, before string>>")
    def all_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"term": t, "before": b} for t, b in terms(text).items()] for text in texts])

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(_WORD.findall((text or "").lower()))) for text in texts])

    share = labels.agg(F.avg("label")).first()[0] or 0.5
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))

    def labelled(label: int) -> DataFrame:
        return texts.join(small_side(labels.where(F.col("label") == label).select("doc_id"), IDS), "doc_id", "left_semi")

    distinct = labelled(1).select(F.explode(all_terms("text")).alias("t")).select("t.*").distinct()
    in_toxic = saved(distinct.groupBy("term").agg(F.count(F.lit(1)).alias("toxic")))
    enough = math.log(CHANCE_TERMS / max(in_toxic.count(), 2)) / math.log(min(max(share, 1e-6), 0.5))
    frequent = saved(in_toxic.where(F.col("toxic") >= enough))
    # Of the other texts, only terms that are frequent in toxic ones are counted.
    of_word = F.array(F.concat("word", F.lit(_WHOLE)), *(F.when(F.length("word") > n, F.left("word", F.lit(n))) for n in _BEGINNINGS))
    each = labelled(0).select(F.explode(words("text")).alias("word"))
    seen = each.select(F.explode(of_word).alias("term")).join(small_side(frequent.select("term"), TERMS), "term", "left_semi")
    in_clean = seen.groupBy("term").agg(F.count(F.lit(1)).alias("clean"))
    rare = F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.coalesce("clean", F.lit(0)))
    suspicious = saved(frequent.join(in_clean, "term", "left").where(rare).select("term", "toxic"))
    own = texts.join(F.broadcast(sample.where("label = 1")), "doc_id").select(
        "doc_id", F.explode(all_terms("text")["term"]).alias("term")
    )
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("toxic"), F.desc(F.length("term")), "term"))
    best = own.join(suspicious, "term").withColumn("place", place).where(F.col("place") <= TERMS_EACH)
    found = {r["term"]: r["texts"] for r in best.groupBy("term").agg(F.count(F.lit(1)).alias("texts")).collect()}
    # A beginning that is in no more of the texts than a longer term says the same.
    by_text = sorted(found)
    extended = {t for t, longer in zip(by_text, by_text[1:]) if longer.startswith(t) and found[longer] == found[t]}
    return sorted({*found.keys() - extended, *(word + _WHOLE for word in LEXICON)})


def chosen(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Indices of voters that together see each toxic text several times.
    Taking the one that adds most keeps a group of copies from filling the
    list with its own words."""
    missing, left, out = np.full(int(toxic.sum()), VOTERS_EACH, dtype=np.float32), votes[toxic].copy(), []
    while True:
        gain = (missing > 0) @ left
        best = int(gain.argmax()) if len(gain) else 0
        if not len(gain) or gain[best] <= 0:
            break
        out.append(best)
        missing -= left[:, best]
        left[:, best] = 0
    return np.array(sorted(out), dtype=int)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _own_evidence(rest: np.ndarray) -> np.ndarray:
    """The share of each voter's evidence that it doesn't have in common with
    others, from what is left of the votes without their expectation."""
    spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
    correlation = (rest.T @ rest) / np.outer(spread, spread)
    return 1 / np.maximum(1, (correlation**2).sum(axis=0))


def label_model(votes: np.ndarray, trust: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The posterior probability that each text is toxic.

    Expectation maximisation over how often each voter speaks up in toxic and
    in clean texts, starting from ``trust``, the share of its votes that is
    expected to be right.  A voter that is silent abstains: most know one
    language only, so their silence says nothing by itself.  Votes that are
    correlated beyond what the class explains are evidence of the same thing,
    so each counts for less.
    """
    silent, own = ~votes.any(axis=1), _own_evidence(votes - votes.mean(axis=0))
    posterior = np.where(silent, 0.02, 1 - np.exp(votes @ (own * np.log(1 - trust))))
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        right, wrong = posterior @ votes + 2 * trust, (1 - posterior) @ votes + 2 * (1 - trust)
        on, off = right / (toxic + 2), wrong / (clean + 2)
        own = _own_evidence(votes - np.outer(posterior, on) - np.outer(1 - posterior, off))
        silence = (posterior[silent].sum() + 0.02) / toxic / (((1 - posterior[silent]).sum() + 0.98) / clean)
        odds = np.log(toxic / clean) + votes @ (own * np.log(on / off)) + silent * np.log(silence)
        posterior = _logistic(odds)
    return posterior


def linear(votes: np.ndarray, posterior: np.ndarray, rounds: int = 25, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps; both classes weigh
    the same."""
    toxic = posterior / max(posterior.sum(), 1e-9) / 2
    clean = (1 - posterior) / max((1 - posterior).sum(), 1e-9) / 2
    x, each = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float64), toxic + clean
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _logistic(x @ w)
        slope = x.T @ (p * each - toxic) + penalty * w
        bend = (x * (each * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w[:-1].astype(np.float32), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Model:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)`` with
    labels 0 and 1; voters are weighed on at most ``rows`` labelled texts.
    Without a toxic one, no text is taken for toxic."""
    known = labels.where("label is not null").select("doc_id", "label")
    sample = saved(sample_ids(known.where("label = 1"), rows // 2).union(sample_ids(known.where("label = 0"), rows - rows // 2)))
    if sample.where("label = 1").isEmpty():
        return Model(Voters(()), np.zeros(0, np.float32), NEVER)
    votes, toxic = features_of(docs, sample, Voters(names := candidates(docs, known, sample)))
    toxic = toxic.astype(bool)
    some = chosen(votes, toxic)
    votes = votes[:, some]
    trust = (votes[toxic].sum(axis=0) + 1) / (votes.sum(axis=0) + 2)
    return Model(Voters(names[i] for i in some), *linear(votes, label_model(votes, trust)))


def score(text: Column, model: Model) -> Column:
    """From 0 to 1, higher where a text is likelier toxic.  A null or empty
    text, like any that no voter speaks up for, has the lowest score."""

    @F.pandas_udf("double")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([float(_logistic(model.voters(t) @ model.weights + model.bias)) for t in texts], dtype=float)

    return column(F.make_valid_utf8(text))
