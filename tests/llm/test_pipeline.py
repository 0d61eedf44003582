"""Test each stage of the corpus pipeline. The email address and token are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from partlife.llm.packing import assemble_sequences
from partlife.llm.pii import strict_spans
from partlife.llm.queries import read
from partlife.llm.secrets import scan_history
from partlife.storage.scratch import materialize
from tests.comparing import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    generate_text,
    read_sample_column,
)


def test_each_stage_applies_its_transformation(
    spark, sample_dir, tokenizer_dir, tmp_path
):
    texts = read_sample_column(sample_dir)
    labels = read_sample_column(sample_dir, "quality", "labels")
    clean_text = next(
        texts[doc_id]
        for doc_id in labels
        if labels[doc_id] and len(texts[doc_id]) > 2000
    )
    reversed_words = " ".join(clean_text.split()[::-1])
    injected_texts = {
        "quality": "!! ".join(clean_text.upper().split()),
        "language": generate_text(200, letters="абвгдежзик"),
        "near_duplicates": f"{clean_text} and",
        "personal_data": f"{reversed_words} token=made-up-value jo.doe@mail.example and",
    }
    injected_ids = {
        stage: 10**6 + offset for offset, stage in enumerate(injected_texts)
    }
    rows = [
        (injected_ids[stage], text, None, None, None)
        for stage, text in injected_texts.items()
    ]
    documents_df = read(spark, sample_dir, "documents").union(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )

    texts_after = {"nothing": collect_by_doc_id(documents_df, "text")}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = documents_df.dtypes
        documents_df = materialize(stage(spark, documents_df, sample_dir))
        assert documents_df.dtypes == input_dtypes
        texts_after[name] = collect_by_doc_id(documents_df, "text")

    assert injected_ids["quality"] not in texts_after["quality"]
    assert {doc_id for doc_id in labels if labels[doc_id]} <= texts_after[
        "quality"
    ].keys()
    assert (
        injected_ids["language"]
        in texts_after["quality"].keys() - texts_after["language"].keys()
    )
    assert len(texts_after["language"]) > 0.99 * len(texts_after["quality"])
    assert (
        injected_ids["near_duplicates"]
        in texts_after["language"].keys() - texts_after["near_duplicates"].keys()
    )
    assert texts_after["personal_data"].keys() == texts_after["near_duplicates"].keys()
    assert texts_after["personal_data"][injected_ids["personal_data"]].endswith(
        " <SECRET> <EMAIL> and"
    )
    assert (
        scan_history(documents_df, str(tmp_path)).filter("size(findings) > 0").isEmpty()
    )
    assert not any(map(strict_spans, texts_after["personal_data"].values()))
    assert documents_df.filter("lang IS NULL OR n_chars != length(text)").isEmpty()
    packed_df = materialize(
        corpus_pipeline.STAGES[-1][1](spark, documents_df, sample_dir)
    )
    assert (
        collect_by_doc_id(packed_df, "piece").keys()
        == texts_after["personal_data"].keys()
    )
    pieces = (
        packed_df.filter(F.col("doc_id") == injected_ids["personal_data"])
        .orderBy("piece")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    redacted_text = texts_after["personal_data"][injected_ids["personal_data"]]
    assert token_ids == [
        *tokenizer.encode(redacted_text, add_special_tokens=False).ids,
        0,
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_without_labels(
    spark, odd_documents, tmp_path, name, stage
):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    result_df = stage(spark, odd_documents, str(tmp_path))
    input_rows = rows_of(odd_documents.drop("n_chars"))
    if name == "packing":
        assert rows_of(result_df.filter("piece = 0"), "doc_id") == [
            row[:1] for row in input_rows
        ]
    else:
        assert result_df.dtypes == odd_documents.dtypes
        assert rows_of(result_df.drop("n_chars")) == (
            input_rows[:-1] if name == "near_duplicates" else input_rows
        )


@pytest.mark.parametrize("rows, kept", [(99, {3, 5, 6, 7, 8}), (0, set())])
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, odd_documents, tmp_path, rows, kept
):
    documents_df = odd_documents.withColumn("lang", F.lit("xx")).limit(rows)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_by_doc_id(packed_df, "piece").keys() == kept
    assembled_bytes = sum(
        len(row.ids) for row in assemble_sequences(packed_df).collect()
    )
    assert assembled_bytes == 4 * sum(row.length for row in packed_df.collect())
