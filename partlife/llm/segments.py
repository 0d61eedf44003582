"""Cached tokenization that encodes each distinct word once rather than once per occurrence."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from partlife.llm.arrays import (
    to_binary_array,
    iter_chunks,
    bytes_isin,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)

_CHUNK_BYTES = 2**23
_MEMORY_BYTES = 2**25

_LETTERS = string.ascii_letters.encode()
# Whitespace and punctuation, excluding characters used in special tokens such as <|endoftext|>.
_AFTER_WORD = b' \t\r\n.,;:!?"()*#$%&'
# The leading byte of every whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"


def split_into_segments(texts: pa.Array) -> pa.ListArray:
    """Split texts into segments that any word-splitting tokenizer can encode independently.

    Boundaries fall before the last space preceding a word, between a word and the whitespace or
    punctuation following it, and after a single newline between a period and a word.
    """
    data, offsets = to_utf8_buffers(texts)
    is_letter = bytes_isin(data, _LETTERS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~bytes_isin(
        data[1:], _WHITESPACE_LEAD_BYTES
    )
    is_boundary[1:-1] |= is_letter[:-1] & bytes_isin(data[1:], _AFTER_WORD)
    is_boundary[2:-1] |= (
        (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(bounds, offsets),
        to_binary_array(data, bounds).view(pa.string()),
    )


class SegmentEncoder:
    """Encodes texts by tokenizing their distinct segments and caching the results.

    The cache is bounded and never evicts: the segments seen first tend to be the most frequent.
    """

    def __init__(
        self, encode_segments: Callable[[list[str]], pa.ListArray], bytes_per_call: int
    ):
        self._encode_segments = encode_segments
        self._step = bytes_per_call
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Null text yields an empty list."""
        ids = pa.concat_arrays(
            [self._encode(chunk) for chunk in iter_chunks(texts, _CHUNK_BYTES)]
        )
        # Release hash table memory, since the worker is reused for other jobs.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        # Split and expand in small chunks that fit in the CPU cache.
        chunks = [
            split_into_segments(chunk)
            for chunk in iter_chunks(texts, _CHUNK_BYTES // 32)
        ]
        dict_array = pa.concat_arrays(
            [chunk.flatten() for chunk in chunks]
        ).dictionary_encode()
        ids_by_segment = self._ids_of(dict_array.dictionary)
        ids = ids_by_segment.flatten().to_numpy()
        offsets = list_offsets(ids_by_segment)
        chunk_ends = np.cumsum([len(chunk.values) for chunk in chunks])
        encoded = []
        for chunk, codes in zip(
            chunks, np.split(dict_array.indices.to_numpy(), chunk_ends)
        ):
            starts = offsets.take(codes)
            lengths = offsets[1:].take(codes) - starts
            text_offsets = lengths_to_offsets(lengths)[list_offsets(chunk)]
            encoded.append(
                to_list_array(text_offsets, ids.take(concat_ranges(starts, lengths)))
            )
        return pa.concat_arrays(encoded)

    def _ids_of(self, distinct_segments: pa.Array) -> pa.ListArray:
        hit_indices = (
            pc.index_in(self._known, distinct_segments).fill_null(-1).to_numpy()
        )
        rows = np.full(len(distinct_segments), -1)
        rows[hit_indices[hit_indices >= 0]] = np.flatnonzero(hit_indices >= 0)
        misses = distinct_segments.filter(rows < 0)
        rows[rows < 0] = len(self._known) + np.arange(len(misses))
        new_ids = [
            self._encode_segments(chunk.to_pylist())
            for chunk in iter_chunks(misses, self._step)
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if ids.nbytes + self._known.nbytes + misses.nbytes <= _MEMORY_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(rows)
