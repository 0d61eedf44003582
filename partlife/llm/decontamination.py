"""Detect and remove benchmark contamination in training text.

The benchmark's word n-grams (windows) are stored in a broadcast hash set. Every window of every
document is looked up in it, and matches are verified word by word to rule out hash collisions. The
corpus is not shuffled. A benchmark too large to broadcast is sharded, with one scan per shard.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.llm import arrays
from partlife.llm.arrays import Words
from partlife.llm.frames import make_arrow_udf
from partlife.operators.keyed import lookup
from partlife.operators.ordered import running_sum, with_running_aggregates
from partlife.storage.scratch import discard, materialize, materialize_with_metric

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"
_HITS_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"

# Normalization is byte for byte, so word offsets in the normalized text match the original.
_BYTE_NORMALIZATION_TABLE = bytes(
    value if value > 0x7F else ord(chr(value).lower() if chr(value).isalnum() else " ")
    for value in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_ITEM = 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**24,
) -> DataFrame:
    """Add or replace `n_words`, `n_hit`, `spans` and `item_ids` with the benchmark hits in `text`.

    `benchmark` has `item_id` and `text` columns. An item's windows are its n-grams of `window`
    words, or the whole item if it is shorter. Every word inside a matching window is a hit. `spans`
    lists the runs of hit words as word indices (`first_word`, `end_word`) and code point offsets
    (`start`, `end`), both end-exclusive. `item_ids` are distinct and sorted as strings; items with
    a null id still match but are not listed. Null and empty texts have no words. Duplicate rows and
    other columns are preserved, and an empty benchmark produces no hits.

    A shard holds at most `shard_bytes` of items plus one extra item, and its hash set is about
    eight times that size. A task needs about 20 bytes of memory per byte of its longest text.
    """
    wrapped = documents.select("text", F.struct("*").alias("row"))
    *earlier_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    prior_hits = None
    for shard in earlier_shards:
        scanned = _scan_shard(wrapped.select("text"), shard, window, prior_hits).filter(
            "hits.n_hit > 0"
        )
        merged_hits = materialize(
            scanned.select(_digest(), "hits").dropDuplicates(["digest"])
        )
        if prior_hits is not None:
            discard(prior_hits)
        prior_hits = merged_hits
    scanned = _scan_shard(wrapped, last_shard, window, prior_hits)
    hit_fields = scanned.schema["hits"].dataType.names
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in documents.drop(*hit_fields).columns
    )
    return scanned.select(*passthrough_cols, "hits.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.0
) -> DataFrame:
    """Return the documents whose fraction of contaminated words is at most `max_share`, unchanged."""
    wrapped = documents.select("text", F.struct("*").alias("row"))
    scanned = find_contamination(wrapped, benchmark, window)
    return scanned.filter(F.col("n_hit") <= max_share * F.col("n_words")).select(
        "row.*"
    )


def remove_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove contaminated spans and return one row per remaining segment of `text`.

    `piece` is the 0-based segment index. Segments are not concatenated, as that could create a new
    match. Blank segments are dropped, but a document without hits is kept as is, even if its text
    is null or blank.
    """
    wrapped = documents.select("text", F.struct("*").alias("row"))
    extract_udf = make_arrow_udf(
        documents.sparkSession, _extract_clean_segments, "array<string>"
    )
    segments = find_contamination(wrapped, benchmark, window).select(
        "row", F.posexplode(extract_udf(F.struct("text", "spans")))
    )
    row = F.col("row").withField("text", F.col("col")).withField("piece", F.col("pos"))
    return segments.select(row.alias("row")).select("row.*")


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.filter("text != ''")
        .select(F.col("item_id").cast("string"), "text")
        .distinct()
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM
    sharded = with_running_aggregates(
        items.select("*", _digest()),
        [],
        ["item_id", "digest"],
        {"end": running_sum(item_bytes)},
    )
    sharded = sharded.selectExpr(
        "item_id", "text", f"(end - 1) DIV {shard_bytes} AS shard"
    )
    sharded, max_shard = materialize_with_metric(sharded, F.max("shard"))
    return [
        sharded.filter(F.col("shard") == shard) for shard in range((max_shard or 0) + 1)
    ]


def _scan_shard(
    df: DataFrame, shard: DataFrame, window: int, prior_hits: DataFrame | None
) -> DataFrame:
    """Add each text's `hits` in one shard, merged with its `prior_hits` from earlier shards."""
    spark = df.sparkSession
    broadcast_windows = spark.sparkContext.broadcast(
        WindowSet.of(shard.toArrow(), window)
    )
    if prior_hits is None:
        df = df.withColumn("hits", F.lit(None).cast(_HITS_SCHEMA))
    else:
        df = lookup(df.select("*", _digest()), prior_hits, ["digest"]).drop("digest")

    def scan(batch: pa.StructArray) -> pa.Array:
        results, offset = [], 0
        for texts in arrays.iter_chunks(batch.field("text")):
            chunk_prior_hits = batch.field("hits")[offset : offset + len(texts)]
            results.append(broadcast_windows.value.hits(texts, chunk_prior_hits))
            offset += len(texts)
        return pa.concat_arrays(results)

    return df.withColumn(
        "hits", make_arrow_udf(spark, scan, _HITS_SCHEMA)(F.struct("text", "hits"))
    )


@dataclass(frozen=True)
class _WindowHashTable:
    """Hash table mapping each distinct window of one length to its start index and source items."""

    hashes: np.ndarray
    firsts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    # Bitmap of the hash prefixes present in the table, which resolves most lookups in one probe.
    is_taken: np.ndarray
    shift: np.uint64

    @classmethod
    def of(
        cls, words: Words, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> Self:
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        is_new = np.append(
            True, ~_windows_equal(words, starts[:-1], words, starts[1:], length)
        )
        distinct_starts = starts[is_new]
        prefix_bits = int(is_new.sum()).bit_length() + 3
        prefix_bitmap = np.zeros(2**prefix_bits, bool)
        shift = np.uint64(64 - prefix_bits)
        prefix_bitmap[hashes[distinct_starts] >> shift] = True
        offsets = np.append(np.flatnonzero(is_new), len(starts))
        int32_fields = (
            field.astype(np.int32)
            for field in (distinct_starts, offsets, _text_indices(words, starts))
        )
        return cls(hashes[distinct_starts], *int32_fields, prefix_bitmap, shift)

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into `hashes` and table entries with the same hash."""
        positions = np.flatnonzero(self.is_taken[(hashes >> self.shift).view(np.int64)])
        first_entries = np.searchsorted(self.hashes, hashes[positions])
        counts = (
            np.searchsorted(self.hashes, hashes[positions], "right") - first_entries
        )
        return np.repeat(positions, counts), arrays.concat_ranges(first_entries, counts)

    def items_of(self, entries: np.ndarray) -> np.ndarray:
        starts = self.item_offsets[entries].astype(np.int64)
        return np.unique(
            self.items[
                arrays.concat_ranges(starts, self.item_offsets[entries + 1] - starts)
            ]
        )


@dataclass(frozen=True)
class WindowSet:
    """Hash set of benchmark item windows, with the items' words kept for verifying matches."""

    words: Words
    item_ids: np.ndarray
    tables: dict[int, _WindowHashTable]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Self:
        words = _normalize_words(items["text"].combine_chunks())
        tables = {}
        word_counts = np.diff(words.offsets)
        for length, hashes in _window_hashes(words, window):
            item_indices = np.flatnonzero(np.minimum(word_counts, window) == length)
            if len(item_indices):
                starts = arrays.concat_ranges(
                    words.offsets[item_indices], word_counts[item_indices] - length + 1
                )
                tables[length] = _WindowHashTable.of(words, hashes, starts, length)
        return cls(words, np.array(items["item_id"].to_pylist(), object), tables)

    def hits(self, texts: pa.Array, prior_hits: pa.StructArray) -> pa.StructArray:
        """Return a `_HITS_SCHEMA` struct for each text, merged with its `prior_hits`, if any."""
        words = _normalize_words(texts)
        _, _, prior_spans, prior_ids = prior_hits.flatten()
        base_offsets = np.repeat(
            words.offsets[:-1], np.diff(arrays.list_offsets(prior_spans))
        )
        starts, ends = (
            [base_offsets + field.to_numpy()]
            for field in prior_spans.flatten().flatten()[:2]
        )
        matched_ids = [set(ids or ()) for ids in prior_ids.to_pylist()]
        for length, positions, entries in self._occurrences(words):
            starts.append(positions)
            ends.append(positions + length)
            text_indices, split_points = np.unique(
                _text_indices(words, positions), return_index=True
            )
            for text_index, text_entries in zip(
                text_indices, np.split(entries, split_points[1:])
            ):
                matched_ids[text_index].update(
                    self.item_ids[self.tables[length].items_of(np.unique(text_entries))]
                )
        n_hit, spans = _merge_spans(
            words, texts, np.concatenate(starts), np.concatenate(ends)
        )
        item_ids = pa.array(
            [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        )
        fields = [np.diff(words.offsets), n_hit, spans, item_ids]
        return pa.StructArray.from_arrays(fields, prior_hits.type.names)

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each window length with the sorted start positions and table entries of its matches."""
        for length, hashes in _window_hashes(words, max(self.tables, default=0)):
            if table := self.tables.get(length):
                positions, entries = table.candidates(hashes)
                is_match = _windows_equal(
                    words, positions, self.words, table.firsts[entries], length
                )
                is_match &= (
                    positions + length
                    <= words.offsets[_text_indices(words, positions) + 1]
                )
                yield length, positions[is_match], entries[is_match]


def _normalize_words(texts: pa.Array) -> Words:
    data, offsets = arrays.to_utf8_buffers(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    return Words.of(arrays.to_binary_array(normalized, offsets).view(pa.string()))


def _window_hashes(words: Words, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to `max_length` with the hash of the window starting at each word."""
    word_hashes = words.hashes()
    window_hashes = np.zeros(len(words.starts) + 1, np.uint64)
    for length in range(1, max_length + 1):
        window_hashes = (
            window_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length - 1 :]
        )
        yield length, window_hashes


def _text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, positions, "right") - 1


def _windows_equal(
    words: Words,
    positions: np.ndarray,
    other_words: Words,
    other_positions: np.ndarray,
    length: int,
) -> np.ndarray:
    def gather_words(source: Words, indices: np.ndarray) -> pa.Array:
        sizes = source.ends[indices] - source.starts[indices]
        data = source.data[arrays.concat_ranges(source.starts[indices], sizes)]
        return arrays.to_binary_array(data, arrays.lengths_to_offsets(sizes))

    is_equal = np.ones(len(positions), bool)
    for i in range(length):
        pair = gather_words(words, positions[is_equal] + i), gather_words(
            other_words, other_positions[is_equal] + i
        )
        is_equal[is_equal] = pc.equal(*pair).to_numpy(zero_copy_only=False)
    return is_equal


def _merge_spans(
    words: Words, texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping or adjacent spans and return each text's covered word count and spans."""
    order = np.argsort(starts, kind="stable")
    starts, max_ends = starts[order], np.maximum.accumulate(ends[order])
    text_indices = _text_indices(words, starts)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts, ends, text_indices = (
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
        text_indices[is_new_span],
    )

    # `Words` concatenates the texts, adding the same amount of padding to each.
    padding = (len(words.data) - len(arrays.to_utf8_buffers(texts)[0])) // max(
        len(texts), 1
    )
    text_starts = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy() + padding)[
        text_indices
    ]
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_bounds = words.starts[starts], words.ends[ends - 1]
    fields = [
        *(bound - words.offsets[text_indices] for bound in (starts, ends)),
        *(
            bound - np.searchsorted(continuation_offsets, bound) - text_starts
            for bound in byte_bounds
        ),
    ]
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], _SPAN_FIELDS
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return arrays.segment_sums(ends - starts, offsets), arrays.to_list_array(
        offsets, spans
    )


def _extract_clean_segments(batch: pa.StructArray) -> pa.Array:
    def split_around_spans(text: str | None, spans: list[dict]) -> list[str | None]:
        if not spans:
            return [text]
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        segments = (
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return [segment for segment in segments if segment.strip()]

    return pa.array(
        [split_around_spans(**row) for row in batch.to_pylist()], pa.list_(pa.string())
    )
