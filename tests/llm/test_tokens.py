"""Test encoding, decoding and token counting against the ``tokenizers`` library."""

from __future__ import annotations

import json
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicksieve.llm import bpe, vocabulary, workers
from clicksieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from clicksieve.llm.token_counts import count_tokens, count_merged_tokens, whole_words
from clicksieve.llm.vocabulary import (
    ChunkCache,
    Vocabulary,
    read_tokenizer,
    encode_texts,
)
from tests.builders import create_df, rows_of
from tests.llm.corpus import documents, sort_rows, build_edge_case_rows, generate_text

FRAGMENTS = [*"ab sT'\n\t.|<>9é́  \x1f", "  ", "'ll", "<|endoftext|>", "the"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request) -> str:
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_str(tokenizer)


@pytest.fixture(scope="module")
def table(tokenizer) -> ChunkCache:
    vocab = Vocabulary(tokenizer)
    encode = bpe.BacktrackingEncoder(vocab).encode
    return ChunkCache(
        vocab.special_ids,
        lambda chunks: pa.array(map(encode, chunks), pa.list_(pa.int32())),
    )


def encode_token_ids(reference_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def build_tokenizer_json(merges: list[tuple[str, str]]) -> str:
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER)) | {"added_tokens": []}
    tokens = [*"abc", *map("".join, merges)]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    return json.dumps(spec)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(table, library, texts):
    actual = encode_texts(table, pa.array(texts, pa.string())).to_pylist()
    assert actual == [encode_token_ids(library, text) for text in texts]


def test_cache_eviction_does_not_change_results(table, library, monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_CHUNKS", 50)
    monkeypatch.setattr(workers, "SLICE_BYTES", 1000)
    texts = pa.array(generate_text(random.Random(seed), 8) for seed in range(20))
    batches = [
        encode_texts(table, texts[text_slice])
        for text_slice in workers.iter_text_slices(texts)
    ]
    assert len(batches) > 5
    assert pa.concat_arrays(batches).to_pylist() == [
        encode_token_ids(library, t) for t in texts.to_pylist()
    ]


@pytest.mark.parametrize("letters", ["a", "=", "abcdefgh"])
def test_encodes_very_long_word(table, library, letters):
    word = "".join(random.Random(0).choices(letters, k=100_001))
    assert encode_texts(table, pa.array([word])).to_pylist() == [
        encode_token_ids(library, word)
    ]


@pytest.mark.parametrize("seed", range(4))
def test_all_short_words_match_reference_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = [*"abc"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if len(token := "".join(pair)) <= 5 and token not in tokens:
            tokens.append(token)
            merges.append(pair)
    tokenizer_json = build_tokenizer_json(merges)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    vocab = Vocabulary(tokenizer_json)
    encoder = bpe.BacktrackingEncoder(vocab)
    for word in (
        "".join(letters) for n in range(1, 8) for letters in product("abc", repeat=n)
    ):
        expected = encode_token_ids(reference_tokenizer, word)
        assert encoder.encode(word) == expected
        assert count_merged_tokens(vocab, word) == len(expected)
        assert (word in whole_words(tokenizer_json)) == (len(expected) == 1)


def test_token_unreachable_by_merges_is_not_counted_as_whole_word(spark):
    tokenizer_json = build_tokenizer_json([("a", "b"), ("b", "c"), ("a", "bc")])
    counts_df = count_tokens(documents(spark, [(0, "abc"), (1, "bc")]), tokenizer_json)
    assert rows_of(counts_df, "doc_id", "n_tokens", "n_whole") == [(0, 2, 0), (1, 1, 1)]


def test_encodes_decodes_and_counts_edge_case_rows(spark, tokenizer, library):
    rows = build_edge_case_rows()
    docs_df = documents(spark, rows, "ids", "decoded", "N_TOKENS", "fields")
    result_df = count_tokens(
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer), tokenizer
    )
    expected = [
        (
            doc_id,
            ids,
            library.decode(ids, False),
            len((text or "").encode()),
            len(ids),
            "mine",
        )
        for doc_id, text in rows
        for ids in [encode_token_ids(library, text)]
    ]
    actual = rows_of(
        result_df, "doc_id", "ids", "decoded", "n_bytes", "n_tokens", "fields"
    )
    assert actual == sort_rows(expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(spark, tokenizer, library):
    rows = [(0, None), (1, []), (2, [300, None, -1, 10**6, 301]), (3, [158, 65])]
    decoded_df = bpe.decode(
        create_df(spark, rows, "row int, ids array<int>"), tokenizer
    )
    expected = ["", "", library.decode([300, 301]), library.decode([158, 65])]
    assert rows_of(decoded_df, "row", "decoded") == list(enumerate(expected))


def test_empty_input_returns_no_rows(spark, tokenizer):
    encoded_df = bpe.encode(documents(spark, []), tokenizer)
    assert count_tokens(bpe.decode(encoded_df, tokenizer), tokenizer).collect() == []


def test_rejects_tokenizer_with_cross_word_normalizer(tokenizer):
    spec = json.loads(tokenizer) | {"normalizer": {"type": "Prepend", "prepend": "_"}}
    with pytest.raises(ValueError, match="within words"):
        Vocabulary(json.dumps(spec))
