"""NumPy views of Arrow columns, for processing text without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**21

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def bytes_isin(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in `byte_set`. `translate` is much faster than array indexing."""
    table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum along the last axis between consecutive offsets. Empty segments sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((*values.shape[:-1], len(non_empty)), values.dtype)
    sums[..., non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 values with full avalanche."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def extend_hashes(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one item to each sequence."""
    return mix64(prefix_hashes * _GOLDEN_GAMMA + items)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about `max_bytes`, with nulls as empty strings.

    Texts are never split, so memory use scales with the larger of `max_bytes` and the longest text.
    """
    texts = texts.cast(pa.string()).fill_null("")
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // max_bytes)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets into that buffer."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without validating UTF-8. Inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts, split on ASCII whitespace and stored as spans of `data`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        # Pad each text with eight spaces to end its last word and keep 64-bit reads in `hashes`
        # within bounds.
        data, text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(texts, "", " " * 8)
        )
        starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return mix64(
                blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )

        hashes = hash_blocks(self.starts, lengths) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += segment_sums(
            extend_hashes(tail_hashes, byte_offsets.astype(np.uint64)),
            lengths_to_offsets(tail_counts),
        )
        return hashes
