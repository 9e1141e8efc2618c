"""Exact token counting that skips BPE merges for known single-token words."""

from __future__ import annotations

import heapq
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicksieve.llm.arrays import lengths_to_offsets, make_struct_array
from clicksieve.llm.frames import text_of, with_struct_fields
from clicksieve.llm.vocabulary import ChunkCache, Vocabulary
from clicksieve.llm.workers import text_udf

_CHUNK_COUNTS_TYPE = pa.struct({"n_tokens": pa.int32(), "n_whole": pa.int32()})


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole`` (tokens counted without running BPE merges).

    ``tokenizer`` is the content of a tokenizer file. Counts match the ``tokenizers`` library with
    ``add_special_tokens=False``; a special token that appears in the text counts as one token.
    A null or empty text has a count of 0.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast((tokenizer, whole_words(tokenizer)))

    def count_batch(texts: pa.StringArray) -> pa.StructArray:
        chunk_counts, offsets = _build_token_count_cache(*tokenizer_bc.value).look_up(
            texts
        )
        totals = {
            name: np.diff(
                lengths_to_offsets(chunk_counts.field(name).to_numpy())[offsets]
            )
            for name in _CHUNK_COUNTS_TYPE.names
        }
        return make_struct_array(
            n_bytes=pc.binary_length(texts).cast(pa.int64()), **totals
        )

    count_udf = text_udf(
        spark, count_batch, "n_bytes long, n_tokens long, n_whole long"
    )
    return with_struct_fields(docs, count_udf(text_of(text)))


@lru_cache(maxsize=2)
def whole_words(tokenizer: str) -> frozenset[str]:
    """Return the vocabulary words that encode to a single token, verified by running BPE on each.

    Being in the vocabulary is not enough: an earlier merge can cut across a token's two parts.
    """
    vocabulary = Vocabulary(tokenizer)
    suffix = vocabulary.word_end
    words = (
        token.removesuffix(suffix) for token in vocabulary.ids if token.endswith(suffix)
    )
    encodable = (word for word in words if word and vocabulary.ids.keys() >= set(word))
    return frozenset(
        word for word in encodable if count_merged_tokens(vocabulary, word) == 1
    )


def count_merged_tokens(vocabulary: Vocabulary, word: str) -> int:
    """Count the tokens left after applying all BPE merges from a heap, by rank and position."""
    merges = vocabulary.merges
    # The trailing ``None`` is a sentinel neighbour for both the first and the last token.
    tokens = [
        *map(vocabulary.ids.get, (*word[:-1], word[-1] + vocabulary.word_end)),
        None,
    ]
    next_pos = list(range(1, len(tokens) + 1))
    prev_pos = list(range(-1, len(tokens) - 1))
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(merges.get, pairwise(tokens)))
        if merge
    ]
    heapq.heapify(heap)
    n_tokens = len(word)
    while heap:
        merge, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if merges.get((tokens[pos], tokens[right])) is not merge:
            continue
        n_tokens -= 1
        tokens[pos], tokens[right] = merge[1], None
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            if merge := merges.get(
                (tokens[left], tokens[pos if left < pos else next_pos[pos]])
            ):
                heapq.heappush(heap, (merge, left))
    return n_tokens


@lru_cache(maxsize=1)
def _build_token_count_cache(tokenizer: str, whole: frozenset[str]) -> ChunkCache:
    vocabulary = Vocabulary(tokenizer)

    def count_chunk(chunk: str) -> tuple[int, int]:
        n_whole = n_merged = 0
        for word in vocabulary.pre_tokens(chunk):
            if word in whole or isinstance(word, int):
                n_whole += 1
            else:
                n_merged += count_merged_tokens(vocabulary, word)
        return n_whole + n_merged, n_whole

    return ChunkCache(
        vocabulary.special_ids,
        lambda chunks: pa.array(map(count_chunk, chunks), _CHUNK_COUNTS_TYPE),
    )
