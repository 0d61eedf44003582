"""Compare language and quality model scores with per-n-gram reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
import regex

from partlife.llm import language, quality
from partlife.llm.arrays import Words, extend_hashes, mix64
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS[:5],
    "Größe 12 ÜBER alles, alles, 漢字!",
    "so so SO so",
    generate_text(300),
]


def test_language_scores_match_softmax_of_mean_subword_embeddings():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(2**18, 4))
    output_weights = rng.normal(size=(4, 3))
    model = language.LanguageModel(
        ("de", "en", "fr"), embeddings, output_weights, 3.0, 10.0
    )

    def predict_reference(text: str | None) -> tuple[str, float]:
        words = [
            f" {word} ".encode()
            for word in regex.findall(r"\p{L}+", (text or "").lower())
        ]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        if not ngrams:
            return "und", 0
        buckets = [int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 14 for ngram in ngrams]
        exp_logits = np.exp(
            embeddings[buckets].mean(0)
            @ output_weights
            * 3
            * len(ngrams)
            / (len(ngrams) + 10)
        )
        return model.languages[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), 1e-4
        )

    predictions = model.predict(pa.array(TEXTS), 0.5).to_pylist()
    assert [(row["lang_pred"], row["score"]) for row in predictions] == list(
        map(predict_reference, TEXTS)
    )


def reference_buckets(text: str | None, num_buckets: int) -> list[int]:
    buckets, prev_hashes, prev_word = [], np.zeros(2, np.uint64), None
    for word in (text or "").encode().split():
        char_classes = regex.sub(rb"[a-z\x80-\xff]", b"a", word)
        char_classes = regex.sub(
            rb"[0-9]", b"0", regex.sub(rb"[A-Z]", b"A", char_classes)
        )
        word_shape = int.from_bytes(
            [word == prev_word, char_classes[0], char_classes[-2:][0], char_classes[-1]]
        )
        word_hash = Words.of(pa.array([word.decode()])).hashes()
        hashes = np.append(word_hash, mix64(np.array([word_shape], np.uint64)))
        buckets += [
            (int(h) >> 32) * num_buckets >> 32
            for h in (*hashes, *extend_hashes(prev_hashes, hashes))
        ]
        prev_hashes, prev_word = hashes, word
    return buckets


def test_importance_weights_match_summed_log_ratios_of_reference_counts(spark):
    documents_df = spark.createDataFrame(
        list(enumerate(TEXTS)), "doc_id long, text string"
    )
    labels_df = spark.createDataFrame([(5, 0), (7, 1)], "doc_id long, quality int")
    doc_buckets = [reference_buckets(text, 64) for text in TEXTS]
    raw_counts, target_counts = (
        np.bincount(buckets, minlength=64)
        for buckets in (sum(doc_buckets, []), doc_buckets[7])
    )
    log_ratios = np.log(
        (target_counts + 32)
        / (raw_counts * target_counts.sum() / raw_counts.sum() + 32)
    )
    weighted_df = quality.fit_importance_model(documents_df, labels_df, 64).weigh(
        documents_df
    )
    actual = [row.log_weight for row in weighted_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [log_ratios[buckets].sum() for buckets in doc_buckets]
    )
