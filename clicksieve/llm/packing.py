"""Packs documents into training sequences of several context sizes.

A document is routed to the smallest *tier* it fits in; a longer one first fills whole windows of
the largest tier. From largest to smallest, each tier is bin-packed with its own documents, and the
gaps are filled from the smaller tiers. Finally, sequences are assigned to load-balanced steps.

Each task packs the documents it tokenizes, in *pools* of bounded size, so no tokens are shuffled.
Only the last sequence of a pool can be partial. Only one small row per sequence is ranked globally.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from clicksieve.functions.times import floor_divide
from clicksieve.llm.frames import materialize, text_of, with_positions
from clicksieve.llm.vocabulary import ChunkCache, broadcast_tokenizer, encode_texts
from clicksieve.llm.workers import prepare_workers, release_memory, iter_text_slices

_PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, context long, "
    "ids binary"
)
# Low bits of a sequence id used for the per-task counter. The high bits hold the partition id.
_SEQUENCE_BITS = 33


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings, including the context sizes and the end-of-document token id.

    A step gives each of ``ranks`` devices up to ``rank_tokens`` tokens, in sequences of one tier.
    """

    tiers: tuple[int, ...] = (64, 256, 1024)
    end_id: int = 0
    ranks: int = 8
    rank_tokens: int = 8192
    pool_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.tiers[0] < 1
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.ranks < 1 or self.rank_tokens < self.tiers[-1]:
            raise ValueError("a step needs a rank with room for the largest tier")


class PackingResult(NamedTuple):
    """The result of :func:`pack`.

    ``pieces`` has one row per document segment: ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, the ``offset`` within that sequence, the sequence's ``context`` size, and token
    ``ids`` as little-endian unsigned 32-bit integers. ``schedule`` maps each ``sequence_id`` to its
    ``step``, its ``rank`` and the attention ``cost`` used for load balancing.
    """

    pieces: DataFrame
    schedule: DataFrame

    def sequences(self) -> DataFrame:
        """Return the schedule with each sequence's zero-padded ``ids`` and piece lengths."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "length", "ids"))
        )
        token_ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        padded = F.call_function(
            "rpad", token_ids, (4 * F.col("context")).cast("int"), F.lit(b"\0")
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(F.first("context").alias("context"), sorted_pieces.alias("pieces"))
            .withColumns({"ids": padded, "lengths": F.col("pieces.length")})
            .drop("pieces")
            .join(self.schedule, "sequence_id")
        )


class Piece(NamedTuple):
    length: int
    doc: int
    start: int


def pack(
    docs: DataFrame,
    tokenizer: str,
    config: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> PackingResult:
    """Tokenize and pack all rows. Every token belongs to exactly one piece.

    ``tokenizer`` is the content of a tokenizer file. A null or empty text yields only ``end_id``.
    Duplicate rows are each packed, null document ids are preserved, and other columns are dropped.
    Ties between documents of equal length are broken by read order.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in _iter_token_pools(
            batches, _build_token_id_cache(tokenizer_bc.value), config.pool_tokens
        ):
            lengths = np.diff(pool["ids"].offsets.to_numpy()) + 1
            windows = plan_windows(lengths.tolist(), config.tiers)
            yield _build_piece_batch(pool, windows, next_id, config)
            next_id += len(windows)
        release_memory()

    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    pieces = materialize(texts.mapInArrow(pack_partition, schema))
    return PackingResult(pieces, _assign_balanced_steps(pieces, config))


def plan_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[list[Piece]]:
    """Plan sequences for the given document lengths. All but the last fill a tier exactly."""
    windows, pending = [], []
    for doc, length in enumerate(lengths):
        tail = length % tiers[-1]
        windows += (
            [Piece(tiers[-1], doc, start)]
            for start in range(0, length - tail, tiers[-1])
        )
        if tail:
            pending.append(Piece(tail, doc, length - tail))
    pending.sort()
    while pending:
        tier = bisect_left(tiers, pending[-1].length)
        n_shorter = _count_fitting_pieces(pending, tiers[tier - 1]) if tier else 0
        tier_pieces = pending[n_shorter:]
        pending = pending[:n_shorter]
        windows += _fill_gaps(
            _pack_tier(tier_pieces, tiers[tier]), pending, tiers[tier]
        )
    return windows


def _count_fitting_pieces(pieces: list[Piece], capacity: int) -> int:
    """Count the pieces no longer than ``capacity``. ``pieces`` must be sorted."""
    return bisect_right(pieces, capacity, key=lambda piece: piece.length)


def _window_length(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def _pack_tier(pieces: list[Piece], context_size: int) -> list[list[Piece]]:
    """Greedily fill each window with the longest whole piece that still fits."""
    windows = []
    while pieces:
        window, capacity = [], context_size
        while n_fitting := _count_fitting_pieces(pieces, capacity):
            window.append(pieces.pop(n_fitting - 1))
            capacity -= window[-1].length
        windows.append(window)
    return windows


def _fill_gaps(
    windows: list[list[Piece]], pending: list[Piece], context_size: int
) -> Iterator[list[Piece]]:
    """Fill gaps with pieces removed from ``pending``, splitting a piece only when none fits.

    When ``pending`` is exhausted, the least full window is unpacked to fill the others.
    """
    fullest_first = deque(sorted(windows, key=_window_length, reverse=True))
    while fullest_first:
        window = fullest_first.popleft()
        capacity = context_size - _window_length(window)
        while capacity and (pending or fullest_first):
            if not pending:
                pending += sorted(fullest_first.pop())
            length, doc, start = pending.pop(
                max(_count_fitting_pieces(pending, capacity) - 1, 0)
            )
            if length > capacity:
                insort(pending, Piece(length - capacity, doc, start + capacity))
            window.append(Piece(min(length, capacity), doc, start))
            capacity -= window[-1].length
        yield window


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], cache: ChunkCache, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``doc_id`` and ``ids`` in batches of about ``pool_tokens`` tokens."""
    pool, n_tokens = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids = encode_texts(cache, batch["text"][row_slice])
            pool.append(
                pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})
            )
            n_tokens += len(ids.values) + len(ids)
            if n_tokens >= pool_tokens:
                yield pa.concat_batches(pool)
                pool, n_tokens = [], 0
    if n_tokens:
        yield pa.concat_batches(pool)


def _build_piece_batch(
    pool: pa.RecordBatch,
    windows: list[list[Piece]],
    first_id: int,
    config: PackingConfig,
) -> pa.RecordBatch:
    bounds = pool["ids"].offsets.to_numpy()
    ids = np.insert(pool["ids"].values.to_numpy(), bounds[1:], config.end_id).astype(
        "<u4"
    )
    bounds = bounds + np.arange(len(bounds))
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        context_size = config.tiers[bisect_left(config.tiers, _window_length(window))]
        offset = 0
        for length, doc, start in window:
            rows.append((doc, start, length, sequence_id, offset, context_size))
            offset += length
    doc, start, length, sequence_id, offset, context_size = np.array(rows).T
    spans = zip(bounds[doc] + start, length)
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc),
            "start": start,
            "length": length,
            "doc_tokens": np.diff(bounds)[doc],
            "sequence_id": sequence_id,
            "offset": offset,
            "context": context_size,
            "ids": pa.array(
                (ids[pos : pos + size].tobytes() for pos, size in spans), pa.binary()
            ),
        }
    )


def _assign_balanced_steps(pieces: DataFrame, config: PackingConfig) -> DataFrame:
    """Assign each tier's sequences to steps and ranks in zigzag order, by descending cost.

    Attention stays within a piece, so a sequence costs the sum of its pieces' squared lengths.
    """
    cost = F.sum(F.col("length") * F.col("length")).alias("cost")
    sequences = pieces.groupBy("sequence_id", "context").agg(cost)
    sequences = sequences.withColumn("saving", -F.col("cost"))
    ranked = with_positions(sequences, ["context", "saving", "sequence_id"], "place")
    counts = dict(ranked.groupBy("context").count().collect())

    slot = F.lit(None).cast("long")
    position_offset = slot_offset = 0
    for context_size, count in sorted(counts.items()):
        n_steps = -(-count // (config.rank_tokens // context_size * config.ranks))
        n_slots = n_steps * config.ranks
        cycle_position = (F.col("place") - position_offset) % (2 * n_slots)
        assigned_slot = slot_offset + F.least(
            cycle_position, 2 * n_slots - 1 - cycle_position
        )
        slot = F.when(F.col("context") == context_size, assigned_slot).otherwise(slot)
        position_offset = position_offset + count
        slot_offset = slot_offset + n_slots
    step = floor_divide(slot, config.ranks)
    rank = slot % config.ranks
    return ranked.select("sequence_id", step.alias("step"), rank.alias("rank"), "cost")


@lru_cache(maxsize=1)
def _build_token_id_cache(tokenizer: str) -> ChunkCache:
    # Each task has one core, and extra threads would each allocate their own heap and cache.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    hf_tokenizer.no_padding()
    hf_tokenizer.no_truncation()

    def encode(chunks: list[str]) -> pa.ListArray:
        encodings = hf_tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    special_tokens = [
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    return ChunkCache(special_tokens, encode)
