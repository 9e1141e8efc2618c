"""Toxicity scoring with gradient-boosted trees over a small set of dense text features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.arrays import (
    count_bytes,
    make_list_array,
    sigmoid,
    make_struct_array,
    dictionary_encode_words,
)
from clicksieve.llm.boosting import BoostedTrees, IsotonicCalibrator
from clicksieve.llm.frames import text_of, with_struct_fields
from clicksieve.llm.labelled import SampleLimits, collect_examples, sample_labelled_docs
from clicksieve.llm.lexicon import (
    FOLDS,
    Lexicon,
    assign_fold,
    learn_lexicon,
    normalize_words,
    extract_stems,
)
from clicksieve.llm.workers import text_udf

# Seed list of common English insults, applied regardless of the training labels.
INSULTS = (
    "asshole bastard bitch clown creep cretin disgusting dumb dumbass filth fool freak fuck "
    "fucking garbage idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag "
    "shit slut stupid trash ugly useless vermin whore worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur "
    "dich dir dein deine euch "
    "tu toi ton vous votre "
    "tú tus usted ustedes vosotros"
).split()

#: Features with a monotonic constraint: higher values never lower the toxicity score.
LEXICON_FEATURES = (
    "insult_density",
    "word_density",
    "stem_density",
    "density",
    "strong_density",
    "distinct_density",
    "strongest_hit",
    "densest_stretch",
    "second_person_proximity",
)
STYLE_FEATURES = (
    "second_person_rate",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)
FEATURES = LEXICON_FEATURES + STYLE_FEATURES

# Features computed as a maximum over the text. All others, except the length, are rates.
_PEAK_FEATURES = ("strongest_hit", "densest_stretch", "second_person_proximity")
_WINDOW_WORDS = 50
_CALIBRATION_FOLDS = 4
# Weight of the uncalibrated probability. It breaks ties where the calibration curve is flat.
_UNCALIBRATED_SHARE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that a text is toxic.

        Null and empty texts have all-zero features and score like other non-abusive texts.
        """
        score_udf = text_udf(docs.sparkSession, self._score, "score double")
        return with_struct_fields(docs, score_udf(text_of(text)))

    def _score(self, texts: pa.StringArray) -> pa.StructArray:
        margins = self.trees.margins(
            text_features(texts, self.lexicon, np.full(len(texts), FOLDS))
        )
        calibrated = (1 - _UNCALIBRATED_SHARE) * self.calibration.apply(margins)
        return make_struct_array(
            score=calibrated + _UNCALIBRATED_SHARE * sigmoid(margins)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample of labelled documents, using only text features.

    The calibrator is fitted on out-of-fold margins. If all labels are equal, every text scores
    within 0.01 of that label. If there are no labels, every text scores within 0.01 of 0.
    """
    sample = sample_labelled_docs(docs, labels, label, bound, doc_id, text)
    lexicon = learn_lexicon(sample)

    @F.arrow_udf("array<double>")
    def extract_oof_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = text_features(texts, lexicon, folds.to_numpy())
        return make_list_array(
            features.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    examples = collect_examples(
        sample,
        extract_oof_features("text", assign_fold()).alias("features"),
        assign_fold().alias("fold"),
    )
    features = examples["features"].values.to_numpy().reshape(-1, len(FEATURES))
    targets = examples["label"].to_numpy()
    folds = examples["fold"].to_numpy() % _CALIBRATION_FOLDS
    margins = np.zeros(len(targets))
    for fold in np.unique(folds):
        trees = _fit_trees(features[folds != fold], targets[folds != fold])
        margins[folds == fold] = trees.margins(features[folds == fold])
    calibrator = (
        IsotonicCalibrator.fit(margins, targets)
        if len(targets)
        else IsotonicCalibrator(*np.zeros((2, 1)))
    )
    return ToxicityModel(lexicon, _fit_trees(features, targets), calibrator)


def _fit_trees(features: np.ndarray, targets: np.ndarray) -> BoostedTrees:
    """Fit the trees, augmenting each example with a simulated copy inside a long, non-toxic text.

    The augmentation teaches the model that surrounding text does not dilute an abusive passage.
    """
    is_monotonic = np.isin(FEATURES, LEXICON_FEATURES)
    negatives = features[targets == 0]
    if not len(negatives):
        return BoostedTrees.fit(features, targets, is_monotonic)
    length_idx = FEATURES.index("log_words")
    weights = np.exp(negatives[:, length_idx]) ** 2
    contexts = np.random.default_rng(0).choice(
        negatives, len(features), p=weights / weights.sum()
    )
    length_share = sigmoid(features[:, [length_idx]] - contexts[:, [length_idx]])
    rates = length_share * features + (1 - length_share) * contexts
    augmented = np.where(
        np.isin(FEATURES, _PEAK_FEATURES), np.maximum(features, contexts), rates
    )
    augmented[:, length_idx] = np.logaddexp(
        features[:, length_idx], contexts[:, length_idx]
    )
    return BoostedTrees.fit(
        np.vstack([features, augmented]), np.tile(targets, 2), is_monotonic
    )


def text_features(
    texts: pa.StringArray, lexicon: Lexicon, folds: np.ndarray
) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text, using the lexicon weights for its fold."""
    vocab, word_ids, offsets = dictionary_encode_words(texts)
    normalized, is_obfuscated = normalize_words(vocab)
    is_insult, is_second_person = (
        pc.is_in(normalized, pa.array(word_list)).to_numpy(zero_copy_only=False)
        for word_list in (INSULTS, SECOND_PERSON)
    )
    term_rows = np.array(
        [lexicon.rows_of(terms) for terms in (normalized, *extract_stems(normalized))]
    )

    def get_text_ids(positions: np.ndarray) -> np.ndarray:
        return offsets.searchsorted(positions, "right") - 1

    hits = np.flatnonzero(
        (is_insult | (term_rows < len(lexicon.terms)).any(axis=0))[word_ids]
    )
    pronoun_positions = np.flatnonzero(is_second_person[word_ids])
    hit_text_ids = get_text_ids(hits)
    hit_word_ids = word_ids[hits]
    learned_weights = lexicon.weights[
        term_rows[:, hit_word_ids], folds[hit_text_ids]
    ].astype(float)
    hit_weights = np.maximum(learned_weights.max(axis=0), is_insult[hit_word_ids])
    is_first = np.zeros(len(hits), bool)
    is_first[
        np.unique(hit_text_ids * len(vocab) + hit_word_ids, return_index=True)[1]
    ] = True
    window_ends = hits.searchsorted(
        np.minimum(hits + _WINDOW_WORDS, offsets[hit_text_ids + 1])
    )
    prefix_sums = np.append(0, hit_weights.cumsum())

    n_words = np.maximum(np.diff(offsets), 1)
    n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)

    def rate_by_text(
        text_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / n_words

    def max_by_text(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, hit_text_ids, values)
        return result

    proximity = _inverse_nearest_distance(
        hits, pronoun_positions, offsets[hit_text_ids], offsets[hit_text_ids + 1]
    )
    features = {
        "insult_density": rate_by_text(hit_text_ids, is_insult[hit_word_ids]),
        "word_density": rate_by_text(hit_text_ids, learned_weights[0]),
        "stem_density": rate_by_text(hit_text_ids, learned_weights[1:].max(axis=0)),
        "density": rate_by_text(hit_text_ids, hit_weights),
        "strong_density": rate_by_text(hit_text_ids, hit_weights**3),
        "distinct_density": rate_by_text(hit_text_ids, hit_weights**2 * is_first),
        "strongest_hit": max_by_text(hit_weights),
        "densest_stretch": max_by_text(prefix_sums[window_ends] - prefix_sums[:-1]),
        "second_person_proximity": max_by_text(hit_weights * proximity),
        "second_person_rate": rate_by_text(get_text_ids(pronoun_positions)),
        "capitals_rate": count_bytes(texts, string.ascii_uppercase) / n_bytes,
        "exclamation_rate": count_bytes(texts, "!?") / n_bytes,
        "punctuation_rate": count_bytes(texts, string.punctuation) / n_bytes,
        "obfuscation_rate": rate_by_text(
            get_text_ids(np.flatnonzero(is_obfuscated[word_ids]))
        ),
        "log_words": np.log(n_words),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _inverse_nearest_distance(
    positions: np.ndarray,
    targets: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return 1 / distance from each position to the nearest target in its text, or 0 if none."""
    padded = np.concatenate([[-np.inf], targets, [np.inf]])
    next_idx = padded.searchsorted(positions)
    neighbours = np.array([padded[next_idx - 1], padded[next_idx]])
    in_same_text = (neighbours >= text_starts) & (neighbours < text_ends)
    return (in_same_text / np.maximum(np.abs(neighbours - positions), 1)).max(axis=0)
