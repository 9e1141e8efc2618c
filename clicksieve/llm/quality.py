"""Scores document quality with attention pooling over passages.

Labels are document-level only. Every passage is encoded, gated attention learns a weight for each,
and their weighted mean is scored. A short span of spam can therefore give a long text a low score,
and the attention weights locate it.
"""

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
    lengths_to_offsets,
    expand_run_lengths,
    make_struct_array,
    dictionary_encode_words,
)
from clicksieve.llm.attention import AttentionNetwork
from clicksieve.llm.frames import text_of, with_struct_fields
from clicksieve.llm.labelled import SampleLimits, collect_examples, sample_labelled_docs
from clicksieve.llm.workers import text_udf

PASSAGE_WORDS = 64

# Character classes counted in each word. Symbols are characters not normally found in prose.
_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"
_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, ".", ",;:", "!?", _SYMBOLS)
_MAX_SHORT_WORD_LENGTH = 3
# Standardized features are clipped to this many standard deviations.
_FEATURE_LIMIT = 6


@dataclass(frozen=True)
class QualityModel:
    """A fitted network with the mean and smoothed standard deviation of its training features."""

    network: AttentionNetwork
    mean: np.ndarray
    spread: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1, higher is better) and ``attention``, the weight of each passage.

        A text without words, including a null or empty one, is scored as one blank passage.
        """
        score_udf = text_udf(
            docs.sparkSession, self._score, "score double, attention array<double>"
        )
        return with_struct_fields(docs, score_udf(text_of(text)))

    def _score(self, texts: pa.StringArray) -> pa.StructArray:
        features, offsets = passage_features(texts)
        result = self.network.forward(
            _standardize_with_bias(features, self.mean, self.spread), offsets
        )
        return make_struct_array(
            score=result.scores, attention=make_list_array(result.attention, offsets)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a model on a bounded sample of the labelled documents, using text features only.

    If there is only one class, every text gets that label as its score. Without labels it gets 1.
    """
    n_features = passage_features(pa.array([""]))[0].shape[1]

    def extract_flat_features(texts: pa.StringArray) -> pa.ListArray:
        features, offsets = passage_features(texts)
        return make_list_array(features.ravel(), offsets * n_features)

    sample = sample_labelled_docs(docs, labels, label, bound, doc_id, text)
    features_udf = text_udf(docs.sparkSession, extract_flat_features, "array<float>")
    examples = collect_examples(sample, features_udf(F.col("text")).alias("passages"))
    targets = examples["label"].to_numpy()
    if len(set(targets)) < 2:
        untrained = AttentionNetwork.initial(n_features + 1, np.random.default_rng(0))
        constant_network = untrained._replace(
            bias=np.array([np.inf if targets.all() else -np.inf])
        )
        return QualityModel(constant_network, np.zeros(n_features), np.ones(n_features))
    features = examples["passages"].values.to_numpy().reshape(-1, n_features)
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 0.05
    offsets = examples["passages"].offsets.to_numpy() // n_features
    network = AttentionNetwork.fit(
        _standardize_with_bias(features, mean, std), offsets, targets
    )
    return QualityModel(network, mean, std)


def passage_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets.

    A text is split into the fewest evenly sized passages of at most ``PASSAGE_WORDS`` words.
    The features are language-agnostic and describe word shape and repetition.
    """
    vocabulary, word_ids, word_offsets = dictionary_encode_words(texts)
    text_lengths = np.diff(word_offsets)
    n_passages = np.maximum(-(-text_lengths // PASSAGE_WORDS), 1)
    text_idx, position = expand_run_lengths(n_passages)
    bounds = np.append(
        word_offsets[text_idx]
        + position * text_lengths[text_idx] // n_passages[text_idx],
        len(word_ids),
    )
    passage_lengths = np.diff(bounds)

    def log_mean_by_passage(values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            np.append(values.astype(np.float32), np.float32(0)), bounds[:-1]
        )
        return np.log1p(sums * (passage_lengths > 0) / np.maximum(passage_lengths, 1))

    shape_features = [
        log_mean_by_passage(feature[word_ids]) for feature in _word_features(vocabulary)
    ]
    repeat_features = [
        log_mean_by_passage(flags)
        for flags in _repetition_features(word_ids, text_lengths, passage_lengths)
    ]
    length_feature = np.log1p(passage_lengths) / np.log1p(PASSAGE_WORDS)
    return np.column_stack([*shape_features, *repeat_features, length_feature]).astype(
        np.float32
    ), lengths_to_offsets(n_passages)


def _word_features(words: pa.StringArray) -> list[np.ndarray]:
    length = pc.utf8_length(words).to_numpy()
    flags = pc.utf8_is_upper(words), pc.utf8_is_title(words), pc.utf8_is_alpha(words)
    has_no_letter = count_bytes(words, string.punctuation + string.digits) == length
    return [
        length,
        length <= _MAX_SHORT_WORD_LENGTH,
        has_no_letter,
        *(flag.to_numpy(zero_copy_only=False) for flag in flags),
        *(count_bytes(words, char_class) for char_class in _CHARACTER_CLASSES),
    ]


def _repetition_features(
    word_ids: np.ndarray, text_lengths: np.ndarray, passage_lengths: np.ndarray
) -> list[np.ndarray]:
    """Flag consecutive repeats, words repeated in a passage and bigrams repeated in a text."""
    text_idx, position = expand_run_lengths(text_lengths)
    prev_ids = np.where(position > 0, np.roll(word_ids, 1), -1)
    base = len(word_ids) + 2
    bigram_ids = (
        pa.array((prev_ids + 1).astype(np.int64) * base + word_ids)
        .dictionary_encode()
        .indices
    )
    return [
        word_ids == prev_ids,
        _is_repeat(expand_run_lengths(passage_lengths)[0] * base + word_ids),
        _is_repeat(text_idx * base + bigram_ids.to_numpy()),
    ]


def _is_repeat(values: np.ndarray) -> np.ndarray:
    """Flag values seen earlier. Only a new value raises the running maximum dictionary code."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _standardize_with_bias(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    scaled = np.clip((features - mean) / std, -_FEATURE_LIMIT, _FEATURE_LIMIT)
    return np.column_stack([scaled, np.ones(len(features))])
