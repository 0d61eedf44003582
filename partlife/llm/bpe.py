"""Byte-level BPE encoding and decoding using an index of pair occurrences.

Each task collects its distinct uncached words and stores their bytes as linked lists. An index
maps the rank of each mergeable pair to all of its positions. Merges are applied in ascending rank
order, each at all of its positions at once, and only adjacent pairs are reindexed. Words are never
rescanned, so the cost per byte does not grow with word length.
"""

import heapq
import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from partlife.llm.arrays import (
    to_binary_array,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from partlife.llm.frames import make_arrow_udf, with_struct_fields
from partlife.llm.segments import SegmentEncoder

_NO_SYMBOL = -1
_FIRST_ADDED_CHARACTER = 0x200
_DECODE_BATCH_SIZE = 256


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an `ids` column with the token ids of each full `text`, without a shuffle.

    `tokenizer_file` is a byte-level BPE in the `tokenizers` JSON format, and the ids match that
    library's output. Special tokens are not inserted, but any in the text map to their own ids.
    Null or empty text yields an empty list. Duplicate rows are preserved, and an existing `ids`
    column is overwritten.
    """
    definition = _read_definition(tokenizer_file)
    encode_udf = make_arrow_udf(
        documents.sparkSession,
        lambda texts: _get_codec(definition).encode(texts),
        "array<int>",
    )
    return documents.withColumn("ids", encode_udf("text"))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8
    becomes U+FFFD. Duplicate rows are preserved, and an existing `decoded` column is overwritten.
    """
    definition = _read_definition(tokenizer_file)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: _get_codec(definition).decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in a single UDF to avoid serializing the ids back to Python."""
    definition = _read_definition(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_codec(definition).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_codec(definition).decode(ids)], ["ids", "decoded"]
        )

    round_trip_udf = make_arrow_udf(
        documents.sparkSession, encode_and_decode, "ids array<int>, decoded string"
    )
    return with_struct_fields(documents, round_trip_udf("text"), "ids", "decoded")


def _read_definition(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        *(model.get(option) for option in options),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
    return definition


class MergeTable:
    """Lookup table of BPE merge rules, where `rules[rank]` is (left id, right id, merged id)."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        pairs = np.append(
            self.rules[:, 0] << 32 | self.rules[:, 1], np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the ranks of those pairs."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        mergeable = self._pairs[indices] == pairs
        return mergeable, self._ranks[indices[mergeable]]


class PairIndex:
    """Index of mergeable pair positions in non-empty words stored as linked lists of symbols."""

    def __init__(
        self, merges: MergeTable, symbols: np.ndarray, word_offsets: np.ndarray
    ):
        # A shared sentinel node with no symbol terminates both ends of every word.
        sentinel = len(symbols)
        self._merges = merges
        self._symbols = np.append(symbols, _NO_SYMBOL)
        self._next = np.minimum(np.arange(sentinel + 1) + 1, sentinel)
        self._next[word_offsets[1:] - 1] = sentinel
        self._previous = np.arange(sentinel + 1) - 1
        self._previous[word_offsets[:-1]] = sentinel
        self._positions: dict[int, array] = {}
        self._active_ranks: list[int] = []
        self._index(np.arange(sentinel))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbol at each position, negative if merged leftward."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols[:-1]

    def _index(self, positions: np.ndarray) -> None:
        mergeable, ranks = self._merges.find(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        ranks = ranks.tolist()
        positions_by_rank = self._positions
        for rank in set(ranks).difference(positions_by_rank):
            positions_by_rank[rank] = array("q")
            heapq.heappush(self._active_ranks, rank)
        for rank, position in zip(ranks, positions[mergeable].tolist()):
            positions_by_rank[rank].append(position)

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank]
        positions = np.frombuffer(self._positions.pop(rank), np.int64)
        # Drop stale positions: another merge may have consumed either symbol since indexing.
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._every_other_in_runs(np.unique(positions))
        right_positions = self._next[positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _NO_SYMBOL
        self._next[positions] = self._next[right_positions]
        self._previous[self._next[positions]] = positions
        self._index(np.concatenate([self._previous[positions], positions]))

    def _every_other_in_runs(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs (first, third, etc.) in each run of a repeated symbol."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._next[positions[:-1]] == positions[1:])
        run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_start) % 2 == 0]


def _char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Visible Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = [byte for byte in range(0x100) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(remapped)
    }


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays, using a single vocabulary."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _char_to_byte_map()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )

        # Represent each added token as a one-character placeholder outside the byte alphabet.
        self._added = {
            token: chr(_FIRST_ADDED_CHARACTER + n)
            for n, token in enumerate(added_tokens)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._id_of_character = np.zeros(
            _FIRST_ADDED_CHARACTER + len(added_tokens), np.int64
        )
        self._id_of_character[[ord(c) for c in char_to_byte]] = [
            vocabulary[c] for c in char_to_byte
        ]
        self._id_of_character[_FIRST_ADDED_CHARACTER:] = list(added_tokens.values())
        self.encode = SegmentEncoder(self._encode_segments, bytes_per_call=2**19).encode

        # All unknown ids map to the last entry, which is empty.
        token_bytes = [b""] * (max((vocabulary | added_tokens).values()) + 2)
        for token, token_id in (vocabulary | added_tokens).items():
            token_bytes[token_id] = (
                token.encode()
                if token in added_tokens
                else bytes(map(char_to_byte.get, token))
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def _words(self, segment: str) -> list[str]:
        words = []
        for part in self._around_added.split(segment):
            if part in self._added:
                words.append(self._added[part])
            else:
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        words, segment_offsets = [], [0]
        for segment in segments:
            words += self._words(segment)
            segment_offsets.append(len(words))
        word_offsets = lengths_to_offsets([len(word) for word in words])
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        index = PairIndex(
            self._merges, self._id_of_character[code_points], word_offsets
        )
        symbols = index.merge_all()
        has_symbol = symbols != _NO_SYMBOL
        offsets = lengths_to_offsets(has_symbol)[word_offsets[segment_offsets]]
        return to_list_array(offsets, symbols[has_symbol].astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        batch_starts = range(0, max(len(ids), 1), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [self._decode(ids.slice(n, _DECODE_BATCH_SIZE)) for n in batch_starts]
        )

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        data, token_offsets = to_utf8_buffers(self._spellings.take(flat_ids))
        texts = to_binary_array(data, token_offsets[list_offsets(ids)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BytePairCodec:
    """Return one cached codec per worker process, so its word cache is reused across tasks."""
    return BytePairCodec(definition)
