"""Held-out accuracy of the classifiers on invented texts, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD_TEXTS, prose
from vaxspark.llm import language, quality_classifier, simhash, toxicity, word_repeats
from vaxspark.llm.labelled import held_out, sample_ids


def accuracy(rows: list, column: str) -> float:
    mine = [r for r in rows if r["held_out"]]
    return sum((r["score"] >= 0.5) == r[column] for r in mine) / len(mine)


def labelled_texts(spark, bad):
    """200 texts, of which every fourth is changed by ``bad``; and odd ones."""
    rows = [(i, bad(prose(60, i), i) if i % 4 == 0 else prose(60, i), int(i % 4 == 0)) for i in range(200)]
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, bad int").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))


def test_quality(spark):
    docs = labelled_texts(spark, lambda text, i: " ".join(f"{w}{'#$'[i % 8 // 4]}" for w in text.split()))
    labels = docs.where("not held_out").select("doc_id", (1 - F.col("bad")).alias("label"))
    model = quality_classifier.fit(docs, labels)
    rows = docs.withColumn("score", quality_classifier.score(F.col("text"), model)).collect()
    assert accuracy([r.asDict() | {"good": not r["bad"]} for r in rows if r["bad"] is not None], "good") == 1
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_quality_by_words_alone(spark):
    """Bad texts look like the others but for some of their words, which are made up."""

    def advert(text: str, i: int) -> str:
        words, draw = text.split(), random.Random(i)
        for _ in range(15):
            words[draw.randrange(60)] = draw.choice(["wbuy", "wcheap", "wclick", "wnow", "wfree", "wcasino"])
        return " ".join(words)

    docs = labelled_texts(spark, advert)
    labels = docs.where("not held_out").select("doc_id", (1 - F.col("bad")).alias("label"))
    rows = docs.withColumn("score", quality_classifier.score(F.col("text"), quality_classifier.fit(docs, labels))).collect()
    assert accuracy([r.asDict() | {"good": not r["bad"]} for r in rows if r["bad"] is not None], "good") >= 0.95


def test_neighbours_match_a_plain_search():
    draw = np.random.default_rng(1)
    x, labels = draw.normal(size=(700, 8)).astype(np.float32), draw.integers(0, 2, 90).astype(np.float32)
    vectors = quality_classifier._unit(draw.normal(size=(90, 8)).astype(np.float32))
    got = quality_classifier.Neighbours(np.eye(8, dtype=np.float32), vectors, labels).scores(x)
    for row, score in zip(x[::50], got[::50]):
        cosines = vectors @ row / np.linalg.norm(row)
        best = np.argsort(-cosines)[: quality_classifier.NEIGHBOURS]
        assert score == pytest.approx(np.average(labels[best], weights=np.maximum(cosines[best], 0.01) ** 8), abs=1e-4)


def test_toxicity(spark):
    """The insults are made up: beginnings that clean texts don't have."""

    def insult(text: str, i: int) -> str:
        words, draw = text.split(), random.Random(i)
        for _ in range(2):
            words.insert(draw.randrange(60), draw.choice(["Grmbl", "zzork"]) + draw.choice(["a", "bert", "xo"]))
        return " ".join(words)

    docs = labelled_texts(spark, insult)
    model = toxicity.fit(docs, docs.where("not held_out").select("doc_id", F.col("bad").alias("label")))
    rows = docs.withColumn("score", toxicity.score(F.col("text"), model)).collect()
    assert accuracy([r.asDict() | {"bad": bool(r["bad"])} for r in rows], "bad") == 1


def test_label_model_discounts_voters_that_repeat_each_other():
    draw = np.random.default_rng(2)
    toxic = draw.random(4000) < 0.2
    good = [toxic & (draw.random(4000) < 0.7) | (draw.random(4000) < 0.002) for _ in range(5)]
    noise = draw.random(4000) < 0.03
    votes = np.stack([*good, *[noise] * 4], axis=1).astype(np.float32)
    posterior = toxicity.label_model(votes, np.array([0.9] * 5 + [0.3] * 4))
    assert np.mean((posterior > 0.5) == toxic) > 0.96


def test_language(spark):
    """Four invented languages, with the codes of two families."""
    sounds = {"en": "the of ing wh", "de": "der sch ung ch", "fr": "eau les que oi", "es": "los cion que rr"}
    draw = random.Random(4)
    rows = [(i, " ".join("".join(draw.choices(s.split(), k=3)) for _ in range(25)), code) for i, (code, s) in enumerate(list(sounds.items()) * 40)]
    rows += [(1000 + i, t, "en") for i, t in enumerate(ODD_TEXTS)] + [(2000, "123 456 !", "fr"), (2002, "½ ² ①②", "en"), (2001, "the of ing", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = language.fit(docs.where("not held_out"))
    found = docs.withColumn("said", language.identify(F.col("text"), model)).select("*", "said.*").collect()
    assert all(r["language"] == r["lang"] for r in found if r["held_out"] and r["doc_id"] < 1000)
    for r in found:
        has_letter = any(c.isalpha() for c in r["text"] or "")
        assert (r["language"] == "und") == (not has_letter)
        assert 0 <= r["score"] <= 1


def test_many_languages(spark):
    """Forty invented languages, each with syllables of its own; some share a family."""
    draw = random.Random(6)
    codes = ["en", "de", "nl", "fr", "es", "it", *(f"x{i}" for i in range(34))]
    syllables = {code: ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)] for code in codes}
    rows = [(i, " ".join("".join(draw.choices(syllables[c], k=2)) for _ in range(20)), c) for i, c in enumerate(codes * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("held_out", F.col("doc_id") >= 400)
    model = language.fit(docs.where("not held_out"))
    assert model.languages == sorted(codes) and len(model.pairs) == 6
    found = docs.where("held_out").select("lang", language.identify(F.col("text"), model)["language"].alias("said")).collect()
    assert sum(r["lang"] == r["said"] for r in found) >= 0.95 * len(found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    labels = spark.createDataFrame([], "doc_id long, label int")
    for module in (quality_classifier, toxicity):
        scores = docs.select(module.score(F.col("text"), module.fit(docs, labels)).alias("s")).collect()
        assert all(0 <= r["s"] <= 1 for r in scores)
    assert [r[0]["language"] for r in docs.select(language.identify(F.col("text"), language.fit(docs))).collect()] == ["und", "und"]


def test_invalid_characters(spark):
    """Texts as a crawl may hold them, with a byte that isn't UTF-8."""
    docs = spark.sql("SELECT id AS doc_id, cast(concat(X'FF', cast(' some words' AS binary)) AS string) AS text, 'en' AS lang, id % 2 AS label FROM range(8)")
    labels = docs.select("doc_id", "label")
    for column in (
        quality_classifier.score(F.col("text"), quality_classifier.fit(docs, labels)), toxicity.score(F.col("text"), toxicity.fit(docs, labels)),
        language.identify(F.col("text"), language.fit(docs)),
    ):
        assert docs.select(column).collect()
    assert {r["kept"] for r in word_repeats.without_repeats(docs, 3).collect()} == {""}
    assert simhash.near_duplicates(docs, words_each=4, max_bits=4).count() == 8


def test_samples_are_bounded_and_stable(spark):
    labels = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(1).alias("label"))
    first = {r["doc_id"] for r in sample_ids(labels, 20).collect()}
    assert len(first) == 20
    assert first == {r["doc_id"] for r in sample_ids(labels.repartition(9), 20).collect()}
