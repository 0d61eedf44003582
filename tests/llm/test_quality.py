"""Test importance resampling, including its accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from partlife.llm import quality
from partlife.llm.queries import quality_resampling, read
from tests.comparing import rows_of
from tests.llm.corpus import collect_by_doc_id, create_documents_df, read_sample_column

LABELS_SCHEMA = "doc_id long, quality int"


def test_resampling_separates_held_out_documents_by_quality(spark, sample_dir):
    train_labels_df = read(spark, sample_dir, "labels").filter("doc_id % 2 = 0")
    selected = collect_by_doc_id(
        quality.resample(read(spark, sample_dir, "documents"), train_labels_df),
        "selected",
    )
    labels = read_sample_column(sample_dir, "quality", "labels")
    true_positive_rate, false_positive_rate = (
        np.mean(
            [
                selected[doc_id]
                for doc_id, label in labels.items()
                if doc_id % 2 and label == target_label
            ]
        )
        for target_label in (1, 0)
    )
    assert true_positive_rate > 0.99 and false_positive_rate < 0.15


def test_selects_top_k_by_sampling_key(spark, sample_dir):
    rows = (
        quality_resampling(spark, sample_dir).orderBy(F.desc("sampling_key")).collect()
    )
    selected_flags = [row.selected for row in rows]
    assert len(rows) == len(read_sample_column(sample_dir))
    assert (
        selected_flags == sorted(selected_flags, reverse=True)
        and 0.7 < np.mean(selected_flags) < 0.95
    )


@pytest.mark.parametrize("size, kept", [(0, 0), (7, 7), (99, 20)])
def test_returns_requested_sample_size_capped_at_row_count(spark, size, kept):
    documents_df = create_documents_df(spark, ["the same"] * 20)
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert quality.filter_selected(documents_df, labels_df, size).count() == kept


def test_gumbel_keys_sample_in_proportion_to_weights(spark):
    # Each word contributes four n-grams, so one extra word triples the importance weight.
    model = quality.ImportanceModel(np.full(8, np.log(3) / 4))
    sampling_keys = collect_by_doc_id(
        model.weigh(create_documents_df(spark, ["a", "a b"] * 2000)), "sampling_key"
    )
    selection_rate = np.mean(
        [sampling_keys[i + 1] > sampling_keys[i] for i in range(0, 4000, 2)]
    )
    assert selection_rate == pytest.approx(0.75, abs=0.03)


def test_handles_edge_case_rows_and_labels(spark, odd_documents, no_documents):
    labels_df = spark.createDataFrame(
        [(8, 1), (8, 1), (7, None), (None, 0), (99, 0)], LABELS_SCHEMA
    )
    assert rows_of(quality.filter_selected(odd_documents, labels_df)) == rows_of(
        odd_documents
    )
    log_weights = collect_by_doc_id(
        quality.resample(odd_documents, labels_df), "log_weight"
    )
    assert [log_weights[doc_id] for doc_id in range(3)] == [0, 0, 0]
    assert quality.resample(no_documents, labels_df).collect() == []
