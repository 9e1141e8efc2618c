"""BPE encoding by backtracking, and decoding through an offset table.

A token sequence is the BPE encoding of a word if and only if each adjacent pair is the BPE encoding
of its own characters. Merges therefore need not be replayed: the encoder greedily takes the longest
token compatible with the previous one and backtracks at dead ends. Each position is discarded at
most once, so the running time is linear in the word length.
"""

from __future__ import annotations

import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.arrays import strings_to_buffers
from clicksieve.llm.frames import text_of, with_struct_fields
from clicksieve.llm.vocabulary import (
    ChunkCache,
    Vocabulary,
    broadcast_tokenizer,
    encode_texts,
)
from clicksieve.llm.workers import prepare_workers, text_udf

# Shift a word's last character by this many code points so that it only matches at word ends.
_WORD_END_SHIFT = 0x1000
_MAX_CACHED_PAIRS = 300_000
_LETTER_RANK = -1


def encode(df: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column of token ids that exactly match the ``tokenizers`` library's output.

    ``tokenizer`` is the content of a tokenizer file. No special tokens are added, and those already
    in the text keep their ids. Null or empty text produces an empty array.
    """
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer)
    encode_udf = text_udf(
        df.sparkSession,
        lambda texts: encode_texts(_build_token_id_cache(tokenizer_bc.value), texts),
        "array<int>",
    )
    return with_struct_fields(df, F.struct(encode_udf(text_of(text_col)).alias("ids")))


def decode(df: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each id array, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces, as in ``tokenizers``. Null and
    unknown ids are skipped, and a null or empty array produces an empty string.
    """
    prepare_workers(df.sparkSession)
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _build_offset_table(tokenizer_bc.value).decode(id_lists)

    ids_or_empty = F.coalesce(F.col(ids_col).cast("array<int>"), F.array())
    return with_struct_fields(df, F.struct(decode_udf(ids_or_empty).alias("decoded")))


class BacktrackingEncoder:
    """Encodes words with an Aho-Corasick automaton and a cache of token pair compatibility.

    The number of pairs is quadratic in the vocabulary size, so the cache is populated lazily.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._size = vocab_size = max(vocabulary.ids.values()) + 1
        self._rank = [_LETTER_RANK] * vocab_size
        self._parts: list[tuple[int, int] | None] = [None] * vocab_size
        self._compatible: dict[int, bool] = {}
        self._length = [0] * vocab_size
        self._shorter: list[int | None] = [None] * vocab_size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        text_to_id = {
            token_text: token for token, token_text in self._spellings().items()
        }
        for token_text, token in text_to_id.items():
            self._automaton.add_word(token_text, token)
            self._length[token] = len(token_text)
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self._shorter[token] = next(
                (text_to_id[p] for p in prefixes if p in text_to_id), None
            )
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        ids = []
        for word in self._vocabulary.pre_tokens(text):
            ids += self._encode_word(word) if isinstance(word, str) else [word]
        return ids

    def _encode_word(self, word: str) -> list[int]:
        if self._vocabulary.word_end:
            word = _mark_word_end(word)
        lengths = self._length
        next_prefix = self._shorter
        end = len(word)
        # Matches are ordered by end position, so the longest at each start overwrites the others.
        # Dead-end positions are removed during backtracking.
        longest = {
            last + 1 - lengths[token]: token
            for last, token in self._automaton.iter(word)
        }
        ids: list[int] = []
        pos, token = 0, longest[0]
        while True:
            next_pos = pos + lengths[token]
            if (next_pos == end or next_pos in longest) and (
                not ids or self._fits(ids[-1], token)
            ):
                ids.append(token)
                if next_pos == end:
                    return ids
                pos, token = next_pos, longest[next_pos]
            elif next_prefix[token] is not None:
                token = next_prefix[token]
            else:
                del longest[pos]
                token = ids.pop()
                pos -= lengths[token]

    def _fits(self, left: int, right: int) -> bool:
        cache_key = left * self._size + right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_CACHED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(
                left, right, math.inf
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the token boundary.

        Undoes both tokens' merges in reverse order to check every pair that spanned the boundary.
        """
        merges = self._vocabulary.merges
        rank = self._rank
        parts = self._parts
        while True:
            merge = merges.get((left, right))
            if merge and merge[0] < rank_limit:
                return False
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], parts[left][1]
            elif rank[right] == _LETTER_RANK:
                return True
            else:
                # On a rank tie the leftmost merge applies first: the one crossing the boundary.
                rank_limit = rank[right] + 1
                right = parts[right][0]

    def _spellings(self) -> dict[int, str]:
        """Return the text of every reachable token, recording its merge rank and source pair."""
        word_end = self._vocabulary.word_end
        id_to_text = {}
        for name, token in self._vocabulary.ids.items():
            if len(name) == 1:
                id_to_text[token] = name
            elif name[1:] == word_end:
                id_to_text[token] = _mark_word_end(name[0])
        seen = set(id_to_text)
        for pair, (rank, token) in self._vocabulary.merges.items():
            if token in seen or not seen.issuperset(pair):
                raise ValueError(
                    "each token must come from one merge, after those of its parts"
                )
            seen.add(token)
            if all(part in id_to_text for part in pair) and self._stay_apart(
                *pair, rank
            ):
                id_to_text[token] = id_to_text[pair[0]] + id_to_text[pair[1]]
                self._rank[token], self._parts[token] = rank, pair
        return id_to_text


class OffsetTable:
    """Stores the bytes of all tokens in one buffer, with an offset for each token id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        names = {
            token: name
            for name, token in (vocabulary.ids | vocabulary.special_ids).items()
        }
        self._separator = b"" if vocabulary.decodes_bytes else b" "
        to_bytes = _token_to_bytes if vocabulary.decodes_bytes else str.encode
        self._unknown = max(names) + 1
        entries = [
            to_bytes(names[token]) + self._separator if token in names else b""
            for token in range(self._unknown + 1)
        ]
        self._table = pa.array(entries, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = pc.fill_null(id_lists.flatten(), self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, offsets = strings_to_buffers(self._table.take(ids))
        list_offsets = id_lists.offsets.to_numpy()
        text_offsets = offsets[list_offsets - list_offsets[0]]
        texts = [
            data[start:end]
            .tobytes()
            .removesuffix(self._separator)
            .decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.string())


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


@lru_cache(maxsize=1)
def _byte_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own bytes, and U+0100 onwards to the other bytes."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printing = [byte for byte in range(256) if byte not in visible]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printing)}
    return {chr(byte): byte for byte in visible} | remapped


def _token_to_bytes(name: str) -> bytes:
    alphabet = _byte_alphabet()
    return (
        bytes(map(alphabet.get, name))
        if alphabet.keys() >= set(name)
        else name.encode()
    )


@lru_cache(maxsize=1)
def _build_token_id_cache(tokenizer: str) -> ChunkCache:
    vocabulary = Vocabulary(tokenizer)
    encoder = BacktrackingEncoder(vocabulary)
    return ChunkCache(
        vocabulary.special_ids,
        lambda chunks: pa.array(map(encoder.encode, chunks), pa.list_(pa.int32())),
    )


@lru_cache(maxsize=1)
def _build_offset_table(tokenizer: str) -> OffsetTable:
    return OffsetTable(Vocabulary(tokenizer))
