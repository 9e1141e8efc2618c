"""Tests for the quality and toxicity classifiers. All spam and toxic content is synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicksieve.llm.attention import AttentionNetwork
from clicksieve.llm.boosting import BoostedTrees, IsotonicCalibrator
from clicksieve.llm.labelled import SampleLimits, is_held_out, sample_labelled_docs
from clicksieve.llm.lexicon import FOLDS, Lexicon
from clicksieve.llm.quality import fit_quality
from clicksieve.llm.toxicity import FEATURES, fit_toxicity, text_features
from tests.builders import create_df, rows_of, to_pandas
from tests.llm.corpus import (
    documents,
    sort_rows,
    build_edge_case_rows,
    generate_text,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
SPAM = "BUY!! NOW!! $$$ CLICK!! " * 12
# Invented insults, so the model can only learn them from the labels.
TOXIC_WORDS = ["grumnak", "vexlorp", "Grumnaks", "zibbort", "v3xl0rp"]


def generate_labeled_corpus(count: int) -> list[tuple[int, str, int, int]]:
    """Generate (doc_id, text, quality, toxic) rows. Each low-quality text has one spam passage."""
    rng, rows = random.Random(0), []
    for doc_id in range(count):
        is_high_quality = rng.random() < 0.75
        is_toxic = rng.random() < 0.25
        parts = [generate_text(rng, 3) for _ in range(rng.randint(2, 20))]
        insertions = [
            f"{word} " for word in rng.choices(TOXIC_WORDS, k=3)
        ] * is_toxic + [SPAM] * (not is_high_quality)
        for insertion in insertions:
            parts.insert(rng.randint(0, len(parts)), insertion)
        rows.append((doc_id, "".join(parts), int(is_high_quality), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    return create_df(
        spark,
        generate_labeled_corpus(500),
        "doc_id long, text string, quality int, toxic int",
    )


@pytest.fixture(scope="module")
def models(corpus):
    labels = corpus.where(~is_held_out())
    return {
        "quality": fit_quality(corpus, labels),
        "toxic": fit_toxicity(corpus, labels),
    }


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_predicts_held_out_labels(corpus, models, label):
    scored = to_pandas(models[label].score(corpus).where(is_held_out()))
    assert set(scored.doc_id) == {
        n for n in range(500) if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert ((scored.score >= 0.5) == scored[label]).mean() >= 0.97
    assert ((scored.score - scored[label]) ** 2).mean() < 0.03


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_edge_case_scores_depend_only_on_text(spark, models, label):
    rows = build_edge_case_rows()
    docs = documents(spark, rows, "score", "attention", "fields")
    scored = models[label].score(docs)
    assert rows_of(scored, "doc_id", "text") == sort_rows(rows)
    assert set(rows_of(scored, F.col("score").between(0, 1), "fields")) == {
        (True, "mine")
    }
    repartitioned_scores = models[label].score(docs.repartition(8))
    columns = "text", F.round("score", 9)
    assert rows_of(scored, *columns) == rows_of(repartitioned_scores, *columns)
    assert models[label].score(documents(spark, [])).collect() == []


def test_attention_detects_spam_at_end_of_long_text(spark, models):
    text = generate_text(random.Random(5), 120)
    scored = models["quality"].score(documents(spark, [(0, text), (1, text + SPAM)]))
    clean_row, spam_row = scored.orderBy("doc_id").collect()
    assert clean_row.score > 0.7 and spam_row.score < 0.3
    assert spam_row.attention[-1] > 5 * max(spam_row.attention[:-1])
    assert sum(spam_row.attention) == pytest.approx(1)


def test_learned_lexicon_detects_obfuscated_terms(spark, models):
    assert {"grumnak", "vexlorp", "zibbort"} <= set(models["toxic"].lexicon.terms)
    text = generate_text(random.Random(5), 10) + "GRUMN4K, z.i.b.b.o.r.t vexloooorp!"
    assert models["toxic"].score(documents(spark, [(0, text)])).first().score > 0.9


def test_detects_toxic_passage_in_long_benign_text(spark, models):
    text = generate_text(random.Random(5), 1500)
    scored = models["toxic"].score(
        documents(spark, [(0, text), (1, text + " ".join(TOXIC_WORDS))])
    )
    assert rows_of(scored, "doc_id", F.col("score") >= 0.5) == [(0, False), (1, True)]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], (1, 0)), ([(3, 0, 1), (4, 0, 1)], (0, 1))]
)
def test_single_class_or_empty_labels_give_constant_scores(spark, labels, expected):
    docs = documents(spark, build_edge_case_rows()[:6])
    labels = create_df(spark, labels, LABEL_SCHEMA)
    for fit, expected_score in zip((fit_quality, fit_toxicity), expected):
        assert np.allclose(
            to_pandas(fit(docs, labels).score(docs)).score, expected_score, atol=0.01
        )


def test_sampling_respects_limits_and_resolves_label_conflicts(spark):
    docs = documents(
        spark, [(0, "hot")] * 50 + [(1, "x" * 999), (2, "a"), (3, "b"), (None, "c")]
    )
    label_rows = [(0, 1), (1, 1), (2, 0), (2, 0), (2, 1), (3, None), (None, 1)]
    labels = create_df(spark, label_rows, "doc_id long, mark int")
    sample = sample_labelled_docs(
        docs, labels, "mark", SampleLimits(10, 100), "doc_id", "text"
    )
    assert rows_of(sample) == [("a", 0)]

    large_df = documents(spark, enumerate(words(random.Random(0), 99))).withColumn(
        "mark", F.lit(1)
    )
    assert (
        sample_labelled_docs(
            large_df, large_df, "mark", SampleLimits(10), "doc_id", "text"
        ).count()
        == 10
    )


def test_dense_features():
    texts = pa.array(["YOU are an id1ot!", "idiot", "", "you"])
    empty_lexicon = Lexicon([], np.zeros((1, FOLDS + 1)))
    actual = [
        dict(zip(FEATURES, row))
        for row in text_features(texts, empty_lexicon, np.zeros(4, int))
    ]
    expected = {
        "insult_density": 1 / 4,
        "second_person_proximity": 1 / 3,
        "capitals_rate": 3 / 17,
        "punctuation_rate": 1 / 17,
        "obfuscation_rate": 1 / 4,
    }
    assert {name: actual[0][name] for name in expected} == pytest.approx(expected)
    assert actual[1]["second_person_proximity"] == 0
    assert not any(actual[2].values())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork.initial(3, rng)
    instances = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 5, 7])
    labels = np.array([1, 0, 1])

    def compute_loss(weights: AttentionNetwork) -> float:
        return -np.log(
            np.abs(weights.forward(instances, offsets).scores - 1 + labels)
        ).mean()

    for name, gradient in (
        network.gradients(instances, offsets, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_trees_learn_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3))
    true_probs = np.where((features[:, 0] > 0.4) & (features[:, 1] < 0.5), 0.9, 0.2)
    labels = (rng.random(8000) < true_probs).astype(int)
    trees = BoostedTrees.fit(
        features[:4000], labels[:4000], np.array([True, False, False])
    )
    margins = 5 * trees.margins(features[4000:])
    calibrator = IsotonicCalibrator.fit(margins, labels[4000:])
    assert np.abs(calibrator.apply(margins) - true_probs[4000:]).mean() < 0.03
    assert (np.diff(calibrator.apply(np.sort(margins))) >= 0).all()
    assert calibrator.apply(margins).mean() == pytest.approx(labels[4000:].mean())
