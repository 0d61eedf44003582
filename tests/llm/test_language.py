"""Tests for language identification: held-out accuracy, calibration and rejection."""

import zlib
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from partlife.llm.language import identify_languages, train_language_model
from partlife.llm.queries import language_id, read
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_column,
)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_language_model(
        read(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    rows = language_id(spark, sample_dir).collect()
    labels = read_sample_column(sample_dir, "lang")
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        np.mean(
            [row.accepted and row.lang_pred == labels[row.doc_id] for row in held_out]
        )
        > 0.98
    )


def test_single_word_scores_are_calibrated(model, sample_dir):
    texts = read_sample_column(sample_dir)
    labels = read_sample_column(sample_dir, "lang")
    pairs = [
        (word, labels[doc_id])
        for doc_id, text in texts.items()
        if doc_id % 2
        for word in text.split()[20:30]
    ]
    words, languages = zip(*(pair for pair in pairs if pair[0].isalpha()))
    predictions = model.predict(pa.array(words), least_score=0.9)
    correct = np.array(predictions.field("lang_pred").to_pylist()) == languages
    accepted = np.array(predictions.field("accepted"))
    assert np.mean(predictions.field("score")) == pytest.approx(
        correct.mean(), abs=0.04
    )
    assert correct[accepted].mean() > 0.97 and correct[~accepted].mean() < 0.85


def test_unknown_languages_are_rejected(model):
    texts = pa.array(
        [
            generate_text(300, letters="абвгдежзик"),
            generate_text(300, letters="kxyzwvj"),
        ]
    )
    for prediction in model.predict(texts, least_score=0.5).to_pylist():
        assert prediction["lang_pred"] in model.languages and not prediction["accepted"]


def test_predicts_dominant_language_even_when_it_comes_last(model, sample_dir):
    texts = read_sample_column(sample_dir)
    labels = read_sample_column(sample_dir, "lang")
    corpus = {
        lang: " ".join(text for doc_id, text in texts.items() if labels[doc_id] == lang)
        for lang in model.languages
    }
    pairs = list(permutations(corpus, 2))
    mixed_texts = pa.array(
        [
            corpus[minor][:20_000] + corpus[dominant][:50_000]
            for minor, dominant in pairs
        ]
    )
    assert model.predict(mixed_texts, 0.5).field("lang_pred").to_pylist() == [
        dominant for _, dominant in pairs
    ]


def test_handles_edge_case_rows_and_empty_input(model, odd_documents, no_documents):
    rows = rows_of(
        identify_languages(odd_documents, model), "doc_id", "lang_pred", "score"
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score <= 1 for *_, score in rows
    )
    assert [row for row in rows if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 4)
    ]
    assert model.predict(pa.array(["́́ 1́"]), 0.5)[0]["lang_pred"].as_py() == "und"
    assert identify_languages(no_documents, model).collect() == []


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0.0, False)), ("xx", ("xx", 1.0, True))]
)
def test_training_with_zero_or_one_language(spark, lang, expected):
    documents_df = create_documents_df(spark, [generate_text(50), None, ""], lang)
    predictions_df = identify_languages(
        documents_df.filter("doc_id = 0"), train_language_model(documents_df)
    )
    assert rows_of(predictions_df, "lang_pred", "score", "accepted") == [expected]
