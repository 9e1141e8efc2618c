from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicksieve.llm.packing import PackingConfig, Piece, pack, plan_windows
from clicksieve.llm.queries import BYTE_TOKENIZER
from clicksieve.llm.vocabulary import read_tokenizer
from tests.builders import rows_of, to_pandas
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer(BYTE_TOKENIZER)


@given(
    st.lists(st.integers(1, 100), max_size=60),
    st.sampled_from([(4, 8, 32), (5, 7), (16,)]),
)
def test_windows_are_full_and_contain_each_token_once(lengths, tiers):
    windows = plan_windows(lengths, tiers)
    sizes = [sum(piece.length for piece in window) for window in windows]
    assert set(sizes[:-1]) <= set(tiers) and max(sizes, default=0) <= tiers[-1]
    positions = [
        (p.doc, p.start + i)
        for window in windows
        for p in window
        for i in range(p.length)
    ]
    assert sorted(positions) == [
        (doc, i) for doc, size in enumerate(lengths) for i in range(size)
    ]


def test_short_documents_fill_gaps_unsplit_or_stay_in_their_tier():
    assert plan_windows([29, 3, 2, 2], (4, 32)) == [
        [Piece(29, 0, 0), Piece(3, 1, 0)],
        [Piece(2, 3, 0), Piece(2, 2, 0)],
    ]


def test_documents_that_fit_in_one_window_are_rarely_split():
    lengths = np.random.default_rng(0).lognormal(5.8, 1, 5000).astype(int) + 1
    windows = plan_windows(lengths.tolist(), PackingConfig().tiers)
    piece_counts = Counter(piece.doc for window in windows for piece in window)
    assert (
        np.mean([piece_counts[doc] > 1 for doc in np.flatnonzero(lengths <= 1024)])
        < 0.1
    )


def test_packed_sequences_round_trip_and_steps_are_balanced(spark, tokenizer):
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000),
        *(generate_text(rng, rng.randint(1, 50)) for _ in range(300)),
    ]
    texts += ["short"] * 6000
    config = PackingConfig(ranks=2, pool_tokens=50_000)
    packed = pack(
        documents(spark, enumerate(texts), "ids", "start", "cost"), tokenizer, config
    )
    sequences = to_pandas(packed.sequences()).set_index("sequence_id")
    token_ids = {
        key: np.frombuffer(value, "<u4").tolist()
        for key, value in sequences.ids.items()
    }

    unpacked = [[] for _ in texts]
    pieces = to_pandas(packed.pieces).sort_values(["doc_id", "start"])
    for piece in pieces.itertuples():
        assert len(unpacked[piece.doc_id]) == piece.start
        unpacked[piece.doc_id] += token_ids[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert unpacked == [
        [*reference_tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    assert list(pieces.groupby("doc_id").doc_tokens.max()) == list(map(len, unpacked))

    assert list(map(len, token_ids.values())) == list(sequences.context)
    assert pieces.length.sum() > 0.995 * sequences.context.sum()
    assert sequences.context.nunique() > 1
    assert set(sequences.groupby("step").context.nunique()) == {1}
    rank_batches = sequences[sequences.context == 1024].groupby(["step", "rank"])
    assert rank_batches.size().max() - rank_batches.size().min() <= 1
    assert rank_batches.context.sum().max() <= config.rank_tokens
    assert rank_batches.cost.sum().max() < 1.1 * rank_batches.cost.sum().mean()


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer):
    rows = [(1, "the"), (1, "the"), (None, "the"), (2, None)]
    pieces = pack(documents(spark, rows), tokenizer).pieces
    assert rows_of(pieces, "doc_id", "length") == [(1, 2), (1, 2), (2, 1), (None, 2)]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack(documents(spark, []), tokenizer).sequences().collect() == []
