"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

Words repeat often in natural text, so the operators split it into *chunks* at boundaries that no
token can span and process each distinct chunk only once.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clicksieve.llm.arrays import make_byte_mask, strings_to_buffers, buffers_to_strings

# Split pattern for vocabularies with an end-of-word suffix. The only other pattern known to be
# safe for chunking is the one built into the byte-level pre-tokenizer.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CHUNKWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_LETTER_MASK = make_byte_mask(string.ascii_letters.encode())
_ASCII_MASK = make_byte_mask(bytes(range(128)))
# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_START_MASK = make_byte_mask(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")

_REMEMBERED_CHUNKS = 900_000
_MAX_CACHE_BYTES = 32 << 20
_CHUNK_BATCH_SIZE = 2000


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def broadcast_tokenizer(spark: SparkSession, definition: str) -> Broadcast[str]:
    """Validate a tokenizer definition and broadcast it to the workers."""
    _validate_tokenizer_spec(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


class Vocabulary:
    """The tokens, merges and preprocessing steps of a tokenizer definition.

    Raises ``ValueError`` if the operators cannot reproduce the tokenizer's output exactly.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.decodes_bytes = spec["decoder"] is not None
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        #: Maps a pair of token ids to its merge rank and the merged token's id.
        self.merges = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        empty_vocab_spec = spec | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def pre_tokens(self, text: str) -> Iterator[str | int]:
        """Yield pre-tokenized words in the vocabulary's alphabet, and ids for special tokens."""
        for i, part in enumerate(self._specials.split(text)):
            if i % 2:
                yield self.special_ids[part]
            else:
                for word, _ in self._split(self._normalize(part)):
                    yield word


class ChunkCache:
    """A bounded cache that computes one value per distinct chunk.

    When full, it evicts the newer half of its entries, since frequent chunks tend to appear first.
    """

    def __init__(
        self, special_tokens: Iterable[str], compute: Callable[[list[str]], pa.Array]
    ) -> None:
        special_tokens = [token.encode() for token in special_tokens]
        self._ends_word = (
            _ASCII_MASK & ~_LETTER_MASK & ~make_byte_mask(b"".join(special_tokens))
        )
        self._begins_word = ~_WHITESPACE_START_MASK & ~make_byte_mask(
            bytes(token[0] for token in special_tokens)
        )
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._values = compute([])

    def look_up(self, texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
        """Return the values of all chunks in text order, and each text's offset into them."""
        chunks, offsets = self._cut(texts)
        encoded = chunks.dictionary_encode()
        # Probe cached chunks against the batch's small dictionary, so the cache needs no index.
        matches = pc.index_in(self._chunks, encoded.dictionary)
        rows = np.full(len(encoded.dictionary), -1, np.int32)
        rows[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = encoded.dictionary.filter(rows < 0)
        rows[rows < 0] = len(self._chunks) + np.arange(len(misses))
        computed = [
            self._compute(misses[start : start + _CHUNK_BATCH_SIZE].to_pylist())
            for start in range(0, len(misses), _CHUNK_BATCH_SIZE)
        ]
        values = pa.concat_arrays([self._values, *computed])
        self._remember(pa.concat_arrays([self._chunks, misses]), values)
        return values.take(rows[encoded.indices.to_numpy()]), offsets

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split at unambiguous boundaries: after a letter run or before a word's leading space."""
        data, offsets = strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _LETTER_MASK[data[:-1]] & self._ends_word[data[1:]]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & self._begins_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return buffers_to_strings(data, boundaries), boundaries.searchsorted(offsets)

    def _remember(self, chunks: pa.StringArray, values: pa.Array) -> None:
        while (
            len(chunks) > _REMEMBERED_CHUNKS
            or chunks.nbytes + values.nbytes > _MAX_CACHE_BYTES
        ):
            chunks, values = chunks[: len(chunks) // 2], values[: len(chunks) // 2]
        self._chunks, self._values = chunks, values


def encode_texts(cache: ChunkCache, texts: pa.StringArray) -> pa.ListArray:
    """Encode each text as token ids, using a cache of token ids per chunk."""
    ids_by_chunk, offsets = cache.look_up(texts)
    return pa.ListArray.from_arrays(
        ids_by_chunk.offsets.take(offsets), ids_by_chunk.values
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    steps = _get_pipeline_steps(spec["normalizer"], "normalizers")
    steps += _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
    types = [step["type"] for step in steps]
    splits_words = "Split" in types or (
        types == ["ByteLevel"] and steps[0].get("use_regex", True)
    )
    special_tokens_are_literal = not any(
        " " in token["content"] or any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
        for token in spec["added_tokens"]
    )
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)),
        "byte-level words": types[-1:] == ["ByteLevel"] and splits_words,
        "text preparation that stays within words": all(
            any(allowed.items() <= step.items() for allowed in _CHUNKWISE_STEPS)
            for step in steps
        ),
        "special tokens that match literally": special_tokens_are_literal,
        "a byte-level decoder or none": decoder is None
        or decoder["type"] == "ByteLevel",
    }
    if unmet := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"the tokenizer must have {' and '.join(unmet)}")


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else list(step.get(sequence_key, [step]))
