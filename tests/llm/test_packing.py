"""Tests for sequence packing: exact chunking, valid sequences and gains over best-fit decreasing."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partlife.llm.genetic import Island
from partlife.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from partlife.llm.queries import packed_sequences, packing_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_column

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/word_bpe_49k.json"


def expected_pieces(
    tokenizer_path: str, texts: list[tuple[int, str | None]]
) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in texts]
    )
    pieces = []
    for (doc_id, _), encoding in zip(texts, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    return sorted(pieces)


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_exact_fit_triples(num_bins: int, capacity: int = 1000) -> np.ndarray:
    """Generate triples of lengths that each fill a bin exactly, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (capacity - first) // 2)
    return -np.sort(-np.concatenate([first, second, capacity - first - second]))


def optimal_bin_count(lengths: np.ndarray, capacity: int) -> int:
    """Return the minimum bin count by searching next-fit packings over all item orderings."""

    @cache
    def min_bins_and_last_fill(items: tuple[int, ...]) -> tuple[int, int]:
        candidates = []
        for i, length in enumerate(items):
            num_bins, fill = min_bins_and_last_fill(items[:i] + items[i + 1 :])
            candidates.append(
                (num_bins, fill + length)
                if fill + length <= capacity
                else (num_bins + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return min_bins_and_last_fill(tuple(lengths.tolist()))[0]


def count_packed_sequences(
    spark, lengths: np.ndarray, capacity: int, config: EvolutionConfig
) -> int:
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())]
    packed_rows = pack_pieces(
        spark.createDataFrame(rows, PIECES_SCHEMA), capacity, config
    ).collect()
    assert sorted(row[:3] for row in packed_rows) == rows
    return count_valid_sequences(packed_rows, capacity)


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir, file):
    rows = packed_sequences(spark, sample_dir).collect()
    texts = list(read_sample_column(sample_dir).items())
    assert sorted(row[:5] for row in rows) == expected_pieces(file, texts)
    assert count_valid_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_packs_all_edge_case_rows(odd_documents, no_documents, file):
    rows = packing_plan(odd_documents).collect()
    texts = list(enumerate(EDGE_CASE_TEXTS))
    assert sorted(row[:5] for row in rows) == expected_pieces(file, texts + texts[-1:])
    count_valid_sequences(rows, 2048)
    assert packing_plan(no_documents).collect() == []


def test_assembled_sequences_contain_pieces_at_planned_offsets(odd_documents, file):
    short_docs_df = odd_documents.filter("doc_id < 6").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(3))
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(short_docs_df, file, capacity=16), capacity=16
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_crossover_alone_improves_on_best_fit():
    island = Island(generate_exact_fit_triples(20), 1000, np.random.default_rng(0))
    greedy = island.founders(1)
    population = island.evolve(greedy, size=20, children=1500)
    assert all(island.fills(packing).max() <= 1000 for packing in population)
    assert (
        island.fewest_possible_bins()
        == 20
        <= population[0].max() + 1
        < greedy[0].max() + 1
    )


def test_long_items_raise_the_lower_bound():
    island = Island(np.array([6, 6, 6, 5, 5, 1]), 10, np.random.default_rng(0))
    assert island.fewest_possible_bins() == 4


def test_island_model_beats_best_fit_regardless_of_partitioning(spark):
    lengths = generate_exact_fit_triples(200)
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())]
    pieces_df = spark.createDataFrame(rows, PIECES_SCHEMA)
    first, second = (
        sorted(
            pack_pieces(
                pieces_df.repartition(num_partitions),
                1000,
                EvolutionConfig(shard_pieces=300),
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    [greedy] = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    assert first == second
    assert count_valid_sequences(first, 1000) < 0.95 * (greedy.max() + 1)


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = spark.createDataFrame([(1, 0, 11), (2, 0, None)], PIECES_SCHEMA)
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, capacity=10)


def test_skewed_doc_id_is_distributed_across_shards(spark):
    pieces_df = spark.createDataFrame([(None, 0, 5)] * 1000, PIECES_SCHEMA)
    rows = pack_pieces(
        pieces_df, 10, EvolutionConfig(shard_pieces=100, epochs=1)
    ).collect()
    assert len(rows) == 1000 and count_valid_sequences(rows, 10) <= 505
    assert max(Counter(row.sequence_id >> 32 for row in rows).values()) < 150


def test_crossover_and_migration_each_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(400, 1001, 4000)
    config = EvolutionConfig(epochs=4, children_per_epoch=6)
    full_search_count, no_migration_count, no_crossover_count = (
        count_packed_sequences(spark, lengths, 2048, replace(config, **overrides))
        for overrides in ({}, {"migrants": 0}, {"children_per_epoch": 0})
    )
    assert full_search_count < no_migration_count < no_crossover_count


def test_small_cases_reach_the_exhaustive_optimum(spark):
    cases_needing_evolution = []
    for seed in range(60):
        lengths = -np.sort(-np.random.default_rng(seed).integers(18, 55, 10))
        island, optimum = Island(
            lengths, 100, np.random.default_rng(0)
        ), optimal_bin_count(lengths, 100)
        initial_population = island.founders(4)
        best = island.evolve(initial_population, size=4, children=180)[0]
        assert island.fills(best).max() <= 100 and best.max() + 1 == optimum
        if all(packing.max() + 1 > optimum for packing in initial_population):
            cases_needing_evolution.append((lengths, optimum))
    lengths, optimum = cases_needing_evolution[0]
    assert count_packed_sequences(spark, lengths, 100, EvolutionConfig()) == optimum
