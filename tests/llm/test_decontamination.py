"""Tests for decontamination against brute-force n-gram matching. All texts are synthetic."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from partlife.llm import decontamination
from partlife.llm.arrays import Words
from partlife.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from partlife.llm.queries import benchmark_contamination
from partlife.llm.queries_sql import CONTAMINATION_SQL
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUESTION = "How many teeth has the small ring of a compact road crank?"


def items_of(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in WORD.findall(text or "")]


def reference_hits(text: str | None, items: list[tuple], window_size: int) -> tuple:
    words = split_words(text)
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(len(item_words), window_size)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_indices.update(range(i, i + size))
                matched_ids.add(item_id)
    word_offsets = [match.span() for match in WORD.finditer(text or "")]
    run_starts = sorted(i for i in hit_indices if i - 1 not in hit_indices)
    run_ends = sorted(i for i in hit_indices if i + 1 not in hit_indices)
    spans = [
        (a, b + 1, word_offsets[a][0], word_offsets[b][1])
        for a, b in zip(run_starts, run_ends)
    ]
    return len(words), len(hit_indices), spans, sorted(map(str, matched_ids - {None}))


def random_text(rng: random.Random, max_words: int) -> str:
    vocabulary = ["a", "A", "b", "7", "é", "É", "漢🚲", "overlongword"]
    words = rng.choices(vocabulary, k=rng.randint(0, max_words))
    return "".join(
        word + rng.choice([" ", ", ", "\n", "_", "\0", "-["]) for word in words
    )


def random_case(seed: int) -> tuple[list[str], list[tuple]]:
    rng = random.Random(seed)
    items = [(rng.choice([n, n, 3, None]), random_text(rng, 9)) for n in range(30)]
    return [random_text(rng, 40) for _ in range(200)], items + items[:3]


@pytest.mark.parametrize("shard_bytes", [2**24, 400])
def test_hits_match_brute_force(spark, shard_bytes):
    texts, items = random_case(shard_bytes)
    result_df = find_contamination(
        create_documents_df(spark, texts), items_of(spark, items), 4, shard_bytes
    )
    assert rows_of(result_df, "doc_id", "n_words", "n_hit", "spans", "item_ids") == [
        (doc_id, *reference_hits(text, items, 4)) for doc_id, text in enumerate(texts)
    ]


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    texts, items = random_case(1)
    item_ids, item_texts = zip(*items)
    table = pa.table({"item_id": pa.array(item_ids).cast("string"), "text": item_texts})
    null_hits = pa.nulls(
        len(texts), to_arrow_type(DataType.fromDDL(decontamination._HITS_SCHEMA))
    )
    actual = (
        decontamination.WindowSet.of(table, 3)
        .hits(pa.array(texts), null_hits)
        .to_pylist()
    )
    assert [(row["n_hit"], row["item_ids"]) for row in actual] == [
        reference_hits(text, items, 3)[1::2] for text in texts
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents, no_documents):
    items = [
        (1, None),
        (2, "?!"),
        (3, "X"),
        (4, EDGE_CASE_TEXTS[7][-300:]),
        (10, EDGE_CASE_TEXTS[6]),
    ]
    result_df = find_contamination(odd_documents, items_of(spark, items))
    assert (
        result_df.count() == odd_documents.count()
        and result_df.columns.count("spans") == 1
    )
    for row in result_df.collect():
        assert (row.n_words, row.n_hit, row.spans, row.item_ids) == reference_hits(
            row.text, items, 10
        )
        assert row.digest == row.row == "clash"
    for decontaminate in (drop_contaminated, remove_spans):
        assert decontaminate(no_documents, items_of(spark, items)).count() == 0
        clean_df = decontaminate(odd_documents, items_of(spark, []))
        assert rows_of(clean_df.drop("piece")) == rows_of(odd_documents.drop("piece"))


def test_removes_contaminated_spans_or_documents(spark):
    texts = [
        f"Größe 🚲: {QUESTION.upper()} It has 34.",
        QUESTION[:-1],
        generate_text(200) + " " + QUESTION,
    ]
    documents_df = create_documents_df(spark, [*texts, "How many?"])
    items_df = items_of(spark, [(1, QUESTION)])
    assert rows_of(drop_contaminated(documents_df, items_df), "doc_id") == [(3,)]
    assert rows_of(
        drop_contaminated(documents_df, items_df, max_share=0.1), "doc_id"
    ) == [(2,), (3,)]
    clean_df = remove_spans(documents_df, items_df)
    assert rows_of(clean_df, "doc_id", "piece", "text") == [
        (0, 0, "Größe 🚲: "),
        (0, 1, "? It has 34."),
        (2, 0, generate_text(200) + " "),
        (2, 1, "?"),
        (3, 0, "How many?"),
    ]
    assert find_contamination(clean_df, items_df).where("n_hit > 0").count() == 0


def test_sample_matches_duckdb_without_shuffle(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = sorted(connection.sql(CONTAMINATION_SQL).fetchall())
    result_df = benchmark_contamination(spark, sample_dir)
    assert rows_of(result_df) == expected and any(row[-1] for row in expected)
    assert "Exchange" not in get_physical_plan(result_df)
