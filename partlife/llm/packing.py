"""Pack tokenized documents into training sequences without splitting documents that fit in one.

Pieces are hash-partitioned into shards of a few thousand, so each shard has a representative length
distribution. Each shard is packed by several islands of a grouping genetic algorithm, which run as
separate Spark groups. Between epochs, a shuffle migrates each island's best packing to the next
island.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from partlife.llm.arrays import (
    to_binary_array,
    iter_chunks,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from partlife.llm.frames import prepare_python_tasks
from partlife.llm.genetic import Island
from partlife.llm.segments import SegmentEncoder
from partlife.operators.keyed import flag_duplicates
from partlife.storage.scratch import materialize_with_metric

_CHUNK_BYTES = 2**23
_PROBE_TEXT = "It's a probe.\nTwo  spaces, (brackets) and 12 digits!\n\n The end\t "
_PACKINGS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "packing": pa.list_(pa.int32()),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Per-shard search settings. An island stops early once its packing is proven optimal.

    Each child repacks a fixed fraction of the bins, so the work grows with the shard size. After
    each epoch, an island sends its top `migrants` packings to the next island.
    """

    shard_pieces: int = 16384
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 60
    migrants: int = 1
    seed: int = 0


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Return one row per piece with `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    Each `text` is tokenized in full and followed by `eos_token_id`, so a null or empty text yields
    one token. Only documents longer than `capacity` are split, into full pieces and a remainder.
    `ids` holds little-endian uint32 values. Each input row produces its own pieces, even if its id
    is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    prepare_python_tasks(documents.sparkSession)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _split_into_pieces(
                    doc_ids,
                    _get_cached_encoder(tokenizer_json).encode(texts),
                    capacity,
                    eos_token_id,
                )
                row_offset += len(texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, using as few sequences as the search can find.

    `pieces` must have `doc_id`, `piece` and a `length` between 1 and `capacity`. Existing
    `sequence_id` and `offset` columns are replaced, and other columns pass through. Offsets are
    contiguous from 0. Ties on length are broken by id, so with unique ids the result does not
    depend on partitioning. Duplicate rows are each packed, and empty input yields empty output.

    The search uses only the lengths. Token ids are shuffled once, to join them to their
    assignments, and no task holds the token ids of an entire shard.
    """
    prepare_python_tasks(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.selectExpr(
        "struct(doc_id, piece) AS name",
        "monotonically_increasing_id() AS number",
        "struct(*) AS row",
    )
    has_valid_length = F.col("row.length").between(1, capacity)
    rows, (total_count, valid_count) = materialize_with_metric(
        rows, F.struct(F.count("*"), F.count_if(has_valid_length))
    )
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces are not 1 to {capacity} tokens long"
        )

    num_shards = max(1, math.ceil(total_count / config.shard_pieces))
    # Salt duplicates so that many rows with the same id do not skew a single shard.
    shard_expr = (
        f"pmod(xxhash64(name, IF(is_repeat, number, NULL)), {num_shards}) AS shard"
    )
    items = flag_duplicates(rows, "name", "number").selectExpr(
        shard_expr, "name.*", "row.length", "number"
    )
    best_packings = _find_best_packings(
        items.select("shard", "length"), num_shards, capacity, config
    )
    assignments = (
        items.groupBy("shard")
        .cogroup(
            best_packings.selectExpr("shard AS packed_shard", "packing").groupBy(
                "packed_shard"
            )
        )
        .applyInArrow(
            _assign_sequence_offsets, "number long, sequence_id long, offset long"
        )
    )
    return rows.join(assignments.hint("shuffle_hash"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> SegmentEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_segments(segments: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
        return to_list_array(offsets, np.array(encoding.ids, np.int32))

    encoder = SegmentEncoder(encode_segments, bytes_per_call=2**14)
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected_ids]:
        raise ValueError(
            "The tokenizer must split texts into words before it encodes them"
        )
    return encoder


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets = list_offsets(token_ids)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), offsets[1:], eos_token_id
    ).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(
                tokens, tokens.itemsize * lengths_to_offsets(lengths)
            ),
        }
    )


def _find_best_packings(
    items: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the lowest-cost `packing` for each `shard` across all of its islands."""
    lengths = F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False)
    packings = (
        items.groupBy("shard")
        .agg(lengths.alias("lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        )
    )
    # Islands hold little data but are compute-heavy, so set the partition count explicitly.
    num_partitions = min(
        num_shards * config.islands,
        4 * items.sparkSession.sparkContext.defaultParallelism,
    )
    for epoch in range(config.epochs):
        partitioned = packings.repartition(num_partitions, "shard", "island")
        packings = _run_epoch(partitioned, epoch, capacity, config)
    best_packing = F.min_by("packing", F.struct("cost", "packing"))
    return packings.groupBy("shard").agg(best_packing.alias("packing"))


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def evolve_island(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        shard, island_id = (part.as_py() for part in key)
        lengths = group["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, epoch, shard, island_id])
        island = Island(lengths, capacity, rng)
        if epoch:
            incoming = (packing.values.to_numpy() for packing in group["packing"])
            population = sorted(incoming, key=np.ndarray.tobytes)
        else:
            population = island.founders(config.population)
        population = island.evolve(
            population, config.population, config.children_per_epoch
        )
        assignments = [(island_id, packing) for packing in population]
        next_island_id = (island_id + 1) % config.islands
        assignments += [
            (next_island_id, packing) for packing in population[: config.migrants]
        ]
        rows = [
            (shard, destination, lengths, packing, island.cost(packing))
            for destination, packing in assignments
        ]
        return pa.table([list(column) for column in zip(*rows)], _PACKINGS_SCHEMA)

    return packings.groupBy("shard", "island").applyInArrow(
        evolve_island, from_arrow_schema(_PACKINGS_SCHEMA)
    )


def _assign_sequence_offsets(pieces: pa.Table, best: pa.Table) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in ("doc_id", "piece", "number")),
    ]
    packing = best["packing"][0].values.to_numpy().astype(np.int64)
    sequence_order = np.argsort(packing, kind="stable")
    pieces = pieces.sort_by(sort_keys).take(sequence_order)
    sequence_ids = packing[sequence_order]
    shard_offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    return pa.table(
        {
            "number": pieces["number"],
            "sequence_id": pieces["shard"].to_numpy() << 32 | sequence_ids,
            "offset": shard_offsets
            - shard_offsets[np.searchsorted(sequence_ids, sequence_ids)],
        }
    )
