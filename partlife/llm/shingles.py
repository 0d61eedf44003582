"""Word shingle sets for distinct texts, each ordered by ascending document frequency.

A corpus has about as many shingles as words, far too many to shuffle as rows. Texts are therefore
hash-partitioned into blocks of bounded size. Each block counts its shingles locally and sends the
packed counts to hash buckets for aggregation. A bucket responds with one byte per shingle, in
request order.

With millions of blocks, each request would contain a single shingle, and a frequent shingle's
bucket would receive a request from every block. Buckets are therefore arranged in enough layers to
limit fan-in and fan-out to a few thousand: one layer up to 32 GB of text, two up to 256 TB.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.arrays import (
    Words,
    to_binary_array,
    extend_hashes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)
from partlife.llm.frames import prepare_python_tasks
from partlife.operators.keyed import first_per_key
from partlife.session import get_shuffle_partitions

_BLOCK_BYTES = 2**22
_BLOCKS_PER_TASK = 32
_MOST_PARTNERS = 2**13
_REQUEST_SCHEMA = "asker long, bucket long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, bucket long, grades binary"


def build_ordered_shingle_sets(
    df: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Build one shingle set per distinct `digest` in `df`. The `text` column must not be null.

    Each row has a `text_id`, the set `size`, and `shared`: the hashes of shingles that may also
    occur in other texts, rarest first. Any two sets that meet the similarity `threshold` have a
    common shingle in their `prefix` (prefix filtering). `shared` is empty if the prefix would
    contain only shingles unique to the text. Texts with the same size and prefix share a `group`.
    """
    prepare_python_tasks(df.sparkSession)
    block_count = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(total_bytes / _BLOCK_BYTES)
    )
    blocks_df = _assign_blocks(df.select("digest", "text"), block_count)
    buckets = _BucketLayout(block_count)

    def build_requests(block: pa.Table) -> pa.Table:
        shingles = _BlockShingles(block, width)
        return buckets.questions(
            block["block"][0].as_py(), shingles.distinct, shingles.counts
        )

    def build_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_block_sets(block, responses, width, threshold)

    responses_df = buckets.answers(
        blocks_df.groupBy("block").applyInArrow(build_requests, _REQUEST_SCHEMA)
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(
            build_sets,
            "digest binary, text_id long, size long, shared array<long>, prefix array<long>,"
            " group binary",
        )
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and source text index of each `width`-word shingle.

    ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle,
    and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padding = np.maximum(width - lengths, 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = extend_hashes(hashes, padded[offset : offset + len(hashes)])
    counts = np.where(lengths, lengths + padding - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    return hashes[starts], np.repeat(np.arange(len(texts)), counts)


def _assign_blocks(df: DataFrame, block_count: int) -> DataFrame:
    """Deduplicate texts and assign each to a `block`.

    Duplicates from different tasks are dropped in a streaming pass after the shuffle.
    """
    block = F.pmod(F.xxhash64("digest"), F.lit(block_count))
    blocks_df = df.mapInArrow(_deduplicate_in_partition, df.schema).withColumn(
        "block", block
    )
    return first_per_key(
        _repartition_by_key(blocks_df, "block", block_count),
        ["block", "digest"],
        "digest",
    )


def _repartition_by_key(df: DataFrame, key: str, key_count: int) -> DataFrame:
    """Repartition by `key`, adding partitions if the session default gives tasks too many keys."""
    partition_count = math.ceil(key_count / _BLOCKS_PER_TASK)
    exceeds_default = partition_count > get_shuffle_partitions(df.sparkSession)
    return (
        df.repartition(partition_count, key) if exceeds_default else df.repartition(key)
    )


def _deduplicate_in_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts by digest within a partition to reduce shuffle volume."""
    seen = set()
    for batch in batches:
        rows = {digest: row for row, digest in enumerate(batch["digest"].to_pylist())}
        yield batch.take(
            pa.array([row for d, row in rows.items() if d not in seen], pa.int64())
        )
        seen.update(rows)


class _BlockShingles:
    """An inverted index of the shingles in one block.

    `distinct` holds the sorted shingle hashes, `counts` their document frequencies in the block,
    and `owners` the indices of the texts containing each shingle.
    """

    def __init__(self, block: pa.Table, width: int):
        self.digests = pc.unique(block["digest"]).sort()
        texts = (
            block["text"]
            .take(pc.index_in(self.digests, block["digest"]))
            .combine_chunks()
        )
        hashes, text_indices = hash_shingles(texts.cast(pa.string()), width)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text_indices = text_indices[order]
        is_new_shingle = np.ones(len(hashes), bool)
        is_new_shingle[1:] = hashes[1:] != hashes[:-1]
        is_new_posting = is_new_shingle | (text_indices != np.roll(text_indices, 1))
        self.distinct = hashes[is_new_shingle]
        self.owners = text_indices[is_new_posting]
        self.counts = np.diff(
            np.flatnonzero(is_new_shingle[is_new_posting]), append=len(self.owners)
        )


class _BucketLayout:
    """Layers of hash buckets that aggregate shingle counts across blocks.

    Block and bucket IDs have one digit per layer. A shingle is routed to the next layer by dropping
    the first digit of the sender's ID and appending a digit from the shingle's hash. It therefore
    reaches the same final bucket regardless of its source block.
    """

    def __init__(self, block_count: int):
        self._layers = next(
            layers for layers in count(1) if _MOST_PARTNERS**layers >= block_count
        )
        self._base = math.ceil(block_count ** (1 / self._layers))

    def questions(
        self, sender_id: int, hashes: np.ndarray, counts: np.ndarray, layer: int = 1
    ) -> pa.Table:
        """Pack ascending `hashes` and their `counts` into requests to the buckets in `layer`."""
        digits = ((hashes >> 32) * self._base**layer >> 32) % self._base
        digits, starts = np.unique(digits.astype(np.int64), return_index=True)
        offsets = np.append(starts, len(hashes))
        keys = hashes.astype(self._key_type(layer))
        counts = np.minimum(counts, np.iinfo(np.uint32).max).astype("<u4")
        return pa.table(
            {
                "asker": np.full(len(digits), sender_id),
                "bucket": sender_id * self._base % self._base**self._layers + digits,
                "keys": to_binary_array(keys, keys.itemsize * offsets),
                "counts": to_binary_array(counts, counts.itemsize * offsets),
            }
        )

    def answers(self, requests_df: DataFrame, layer: int = 1) -> DataFrame:
        """Return a log-scale frequency grade per shingle; 0 means it occurs in only one text."""
        key_type = self._key_type(layer)
        by_bucket = _repartition_by_key(
            requests_df, "bucket", self._base**self._layers
        ).groupBy("bucket")

        def compute_grades(requests: pa.Table) -> pa.Table:
            totals = _BucketCounts(requests, key_type)
            return totals.reply(np.ceil(4 * np.log2(totals.counts)).astype(np.uint8))

        def forward_requests(requests: pa.Table) -> pa.Table:
            totals = _BucketCounts(requests, key_type)
            bucket = requests["bucket"][0].as_py()
            return self.questions(bucket, totals.distinct, totals.counts, layer + 1)

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _BucketCounts(requests, key_type).reply(
                _decode_frequency_grades(responses)
            )

        if layer == self._layers:
            return by_bucket.applyInArrow(compute_grades, _RESPONSE_SCHEMA)
        responses_df = self.answers(
            by_bucket.applyInArrow(forward_requests, _REQUEST_SCHEMA), layer + 1
        )
        return by_bucket.cogroup(responses_df.groupBy("asker")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )

    def _key_type(self, layer: int) -> str:
        """Return the key dtype for `layer`. Within a last-layer bucket, 32 bits are enough.

        A rare hash collision inflates a count, but does so consistently for every block. This only
        changes the shingle order, which does not affect results.
        """
        return "<u4" if layer == self._layers else "<u8"


class _BucketCounts:
    """The sorted `distinct` keys in one bucket's requests and their aggregated `counts`."""

    def __init__(self, requests: pa.Table, key_type: str):
        keys, _ = to_utf8_buffers(requests["keys"].combine_chunks().cast(pa.binary()))
        counts, offsets = to_utf8_buffers(
            requests["counts"].combine_chunks().cast(pa.binary())
        )
        self._packs = requests.select(["asker", "bucket"])
        self._offsets = offsets // 4
        self.distinct, self._places = np.unique(
            keys.view(key_type), return_inverse=True
        )
        self.counts = np.bincount(self._places, counts.view("<u4"))

    def reply(self, grades: np.ndarray) -> pa.Table:
        """Build responses from one grade per distinct key, preserving each request's key order."""
        return self._packs.append_column(
            "grades", to_binary_array(grades[self._places], self._offsets)
        )


def _decode_frequency_grades(responses: pa.Table) -> np.ndarray:
    """Unpack the frequency grades returned to one sender, in the order of its hashes."""
    return np.frombuffer(
        b"".join(responses.sort_by("bucket")["grades"].to_pylist()), np.uint8
    )


def _build_block_sets(
    block: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    shingles = _BlockShingles(block, width)
    text_count = len(shingles.digests)
    grades = np.repeat(_decode_frequency_grades(responses), shingles.counts)
    sizes = np.bincount(shingles.owners, minlength=text_count)
    shared_sizes = np.bincount(shingles.owners[grades > 0], minlength=text_count)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (sizes > 0) & (shared_sizes >= min_overlap)

    indices = np.flatnonzero((grades > 0) & is_candidate[shingles.owners])
    indices = indices[np.lexsort((grades[indices], shingles.owners[indices]))]
    shared = np.repeat(shingles.distinct, shingles.counts)[indices].view(np.int64)
    offsets = lengths_to_offsets(shared_sizes * is_candidate)
    prefix_sizes = (shared_sizes - min_overlap + 1) * is_candidate
    prefixes = [
        shared[start : start + size] for start, size in zip(offsets, prefix_sizes)
    ]
    groups = [
        (
            hashlib.blake2b(np.append(prefix, size), digest_size=16).digest()
            if len(prefix)
            else None
        )
        for prefix, size in zip(prefixes, sizes)
    ]
    return pa.table(
        {
            "digest": shingles.digests,
            "text_id": block["block"][0].as_py() << 32 | np.arange(text_count),
            "size": sizes,
            "shared": to_list_array(offsets, shared),
            "prefix": to_list_array(
                lengths_to_offsets(prefix_sizes), np.concatenate(prefixes)
            ),
            "group": pa.array(groups, pa.binary()),
        }
    )
