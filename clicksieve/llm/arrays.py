"""NumPy and Arrow helpers for vectorised text processing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, along with their offsets."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. Inverse of :func:`strings_to_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int32, copy=False)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split flat values into lists at the given offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32, copy=False), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


def count_bytes(texts: pa.StringArray, chars: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    data, offsets = strings_to_buffers(texts)
    match_positions = np.flatnonzero(make_byte_mask(chars.encode())[data])
    return np.bincount(
        offsets.searchsorted(match_positions, "right") - 1, minlength=len(texts)
    )


def dictionary_encode_words(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word dictionary, indices and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty word.
    blanks = np.flatnonzero(
        (pc.binary_length(encoded.dictionary).to_numpy() == 0)[indices]
    )
    offsets = word_lists.offsets.to_numpy()
    return (
        encoded.dictionary,
        np.delete(indices, blanks),
        offsets - blanks.searchsorted(offsets),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
