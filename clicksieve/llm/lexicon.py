"""A lexicon of abusive terms, learned from labelled documents in any language.

A term is a word or a word stem. A lexicon learned from a classifier's own training rows would leak
their labels, so each *fold* also gets an out-of-fold lexicon, learned from the other folds.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    expand_run_lengths,
    dictionary_encode_words,
)
from clicksieve.llm.workers import text_udf

FOLDS = 8

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_MAX_TERM_LENGTH = 64
_EDGE_PUNCTUATION = "!\"'(),.:;?[]{}<>*#%&_-~|/¡¿«»“”‘’…"
# Maps leetspeak characters back to letters and removes separators.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".*-_")
_REPEATED_LETTER_RE = re.compile(r"([a-z])\1{2,}")
_TRIPLE_LETTER_PATTERN = "|".join(f"{letter}{{3}}" for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"[013457@$][a-z]|[a-z][013457@$]|[a-z][!*.\-_][a-z]|{_TRIPLE_LETTER_PATTERN}"
)

# Minimum occurrences of a term in toxic documents, and the z-score for its Wilson interval.
_MIN_OCCURRENCES = 2
_CONFIDENCE = 2.0


class Lexicon(NamedTuple):
    """Terms and their weights in [0, 1]: one column per fold, plus a final one for unseen texts."""

    terms: list[str]
    weights: np.ndarray

    def rows_of(self, terms: pa.StringArray) -> np.ndarray:
        """Return each term's row index in ``weights``. Unknown terms get the last, all-zero row."""
        indices = pc.index_in(terms, pa.array(self.terms, pa.string()))
        return pc.fill_null(indices, len(self.terms)).to_numpy()


def assign_fold(text: str = "text") -> Column:
    """Assign a fold by text hash, so that duplicate texts cannot leak labels across folds."""
    return (F.crc32(text) % FOLDS).cast("int")


def normalize_words(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate. Return the words and an obfuscation mask."""
    trimmed = pc.utf8_rtrim(pc.utf8_lower(words), f"{_EDGE_PUNCTUATION}$")
    trimmed = pc.utf8_ltrim(trimmed, _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        map(_deobfuscate, trimmed.filter(is_obfuscated).to_pylist()), trimmed.type
    )
    normalized = pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated)
    return normalized, is_obfuscated.to_numpy(zero_copy_only=False)


def extract_stems(words: pa.StringArray) -> list[pa.StringArray]:
    """Return one array of word prefixes per stem length, with null where a word is too short.

    Stems end in a space so that they never collide with whole words.
    """
    lengths = pc.utf8_length(words)

    def extract_prefixes(length: int) -> pa.StringArray:
        longer_words = pc.if_else(pc.greater(lengths, length), words, None)
        return pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(longer_words, 0, length), "", " "
        )

    return list(map(extract_prefixes, _STEM_LENGTHS))


def learn_lexicon(sample: DataFrame, max_terms: int = 20_000) -> Lexicon:
    """Learn the terms that are significantly more frequent in ``text`` where ``label`` is 1.

    A term's weight is the Wilson lower bound on the fraction of its occurrences that are in toxic
    documents, minus the base rate.
    """
    terms_udf = text_udf(sample.sparkSession, _extract_terms, "array<string>")
    terms_df = sample.select(
        "label", assign_fold().alias("fold"), terms_udf(F.col("text")).alias("terms")
    )
    text_bytes = F.octet_length("text")
    base_rate = (
        sample.agg(
            F.try_divide(F.sum(text_bytes * F.col("label")), F.sum(text_bytes))
        ).first()[0]
        or 0.0
    )

    def compute_weight(fold: int) -> Column:
        out_of_fold_label = F.when(F.col("fold") != fold, F.col("label"))
        n_toxic = F.sum(out_of_fold_label)
        n_total = F.count(out_of_fold_label)
        std_error = F.sqrt(
            F.try_divide(n_toxic * (n_total - n_toxic), n_total) + _CONFIDENCE**2 / 4
        )
        lower_bound = (n_toxic + _CONFIDENCE**2 / 2 - _CONFIDENCE * std_error) / (
            n_total + _CONFIDENCE**2
        )
        is_significant = (n_toxic >= _MIN_OCCURRENCES) & (
            lower_bound > min(2 * base_rate, (1 + base_rate) / 2)
        )
        return F.when(is_significant, lower_bound - base_rate).otherwise(0.0)

    top_terms = (
        terms_df.select("label", "fold", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.array(*map(compute_weight, range(FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    weights = [*(row.weights for row in top_terms), [0.0] * (FOLDS + 1)]
    return Lexicon([row.term for row in top_terms], np.array(weights, np.float32))


def _deobfuscate(word: str) -> str:
    return _REPEATED_LETTER_RE.sub(r"\1", word.translate(_LEETSPEAK_TABLE))


def _extract_terms(texts: pa.StringArray) -> pa.ListArray:
    """Return each text's distinct words and their stems. A shared stem appears once per word."""
    vocabulary, indices, offsets = dictionary_encode_words(texts)
    encoded = normalize_words(vocabulary)[0].dictionary_encode()
    normalized = encoded.dictionary
    radix = max(len(encoded.dictionary), 1)
    pairs = np.sort(
        expand_run_lengths(np.diff(offsets))[0] * radix
        + encoded.indices.to_numpy()[indices]
    )
    text_indices, word_indices = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], radix)

    terms = pa.concat_arrays([normalized, *extract_stems(normalized)])
    lengths = pc.fill_null(pc.binary_length(terms), 0).to_numpy()
    term_indices = word_indices[:, None] + len(normalized) * np.arange(
        len(_STEM_LENGTHS) + 1
    )
    is_valid = ((lengths > 0) & (lengths <= _MAX_TERM_LENGTH))[term_indices]
    counts = np.bincount(text_indices, is_valid.sum(axis=1), len(texts))
    return make_list_array(
        terms.take(term_indices[is_valid]), lengths_to_offsets(counts)
    )
