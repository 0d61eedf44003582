"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partlife.llm import pii, tagger
from partlife.llm.pii_examples import generate_synthetic_examples
from partlife.llm.queries import personal_data_scan, read
from partlife.llm.tagger import Span
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_sample_column,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[Span]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])[::-1]
            luhn_digits = "".join(
                str(int(digit) << i % 2) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append(Span(kind, *match.span()))
    return spans


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> tagger.Tagger:
    return pii.bootstrap_tagger(read(spark, sample_dir, "documents"))


@given(
    st.lists(
        st.sampled_from([*"a@._+- (é", "a@b.c", "1.", "0256.", "0000", "18", "+1"])
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_strict_spans_match_regex_reference(fragments):
    text = "".join(fragments * 2)
    assert pii.strict_spans(text) == reference_spans(text)


def test_long_digit_runs_scan_in_linear_time():
    assert (
        pii.strict_spans("7" * 300_000 + " @ " + "0" * 5000 + "1.2.3.4")[0].kind == "ip"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = tagger.Weights(
        *(param.astype(float) for param in tagger._init_weights(2, rng))
    )
    symbols = rng.integers(90, 100, (7, 3))
    tags = rng.integers(0, 3, (7, 3))
    loss, gradients = tagger.compute_loss_and_gradients(weights, symbols, tags, leak=0)
    for name, param in weights._asdict().items():
        delta = rng.normal(0, 1e-7, param.shape)
        perturbed_loss, _ = tagger.compute_loss_and_gradients(
            weights._replace(**{name: param + delta}), symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            np.sum(getattr(gradients, name) * delta), rel=1e-3
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3))

    def find_best_path(emissions: np.ndarray) -> tuple:
        return max(
            product(range(3), repeat=len(emissions)),
            key=lambda path: emissions[range(len(path)), path].sum()
            + transitions[(0, *path), (*path, 0)].sum(),
        )

    expected = [
        tag
        for emissions in np.split(scores, lengths.cumsum()[:-1])
        for tag in find_best_path(emissions)
    ]
    assert tagger.viterbi_decode(scores, lengths, transitions).tolist() == expected


def test_pruning_non_pii_text_does_not_change_spans(model, sample_dir, monkeypatch):
    texts = [*read_sample_column(sample_dir).values()][:60] + [
        t for t, _ in generate_synthetic_examples([], 200)
    ]
    expected = model.spans(texts)
    original_mask_fn = tagger._in_gainful_stretch
    monkeypatch.setattr(
        tagger, "_in_gainful_stretch", lambda *args: original_mask_fn(*args) | True
    )
    monkeypatch.setattr(tagger, "_WINDOWS_AT_ONCE", 64)
    assert model.spans(texts) == expected


def test_tagger_precision_and_recall_on_held_out_examples(model):
    examples = generate_synthetic_examples([generate_text(2000)], count=500, seed=1)
    predictions = model.spans([text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(predicted))
        for (_, spans), predicted in zip(examples, predictions)
    )
    assert true_positives > 0.95 * sum(len(spans) for _, spans in examples)
    assert true_positives > 0.95 * sum(map(len, predictions))


def test_detects_spans_across_window_boundaries(model):
    filler = generate_text(200)
    phone = "(012) 555-0147"
    starts = range(tagger._CORE - len(phone), tagger._CORE + 1)
    predictions = model.spans(
        [f"{filler[: start - 1]} {phone} {filler}" for start in starts]
    )
    assert predictions == [
        [Span("phone", start, start + len(phone))] for start in starts
    ]


def test_redacts_pii_missed_by_strict_patterns(spark, model):
    texts = [
        "🚲 write to jo.doe@mail.example or call (012) 555-0147 today",
        "pay with 4111 1111 1111 1112 from 192.0.2.7 since version 2.0.",
        "overlapping 192.0.2.7@mail.example here",
        "twice 4111111111111111 4111111111111111 over",
    ]
    assert collect_by_doc_id(
        pii.redact_personal_data(create_documents_df(spark, texts), model), "text"
    ) == {
        0: "🚲 write to <EMAIL> or call <PHONE> today",
        1: "pay with <CARD> from <IP> since version 2.0.",
        2: "overlapping <EMAIL> here",
        3: "twice <CARD> <CARD> over",
    }


def test_learns_new_entity_type_from_labeled_spans(spark):
    def make_example(seed: int) -> tuple[str, list[Span]]:
        prefix = generate_text(seed % 9, seed)
        return f"{prefix} #{seed:05} {seed} ok", [
            Span("badge", len(prefix) + 1, len(prefix) + 7)
        ]

    rows = [*map(make_example, range(200)), (None, None), ("no spans", None)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    text, spans = make_example(4321)
    assert pii.train_tagger(spark.createDataFrame(rows, schema), steps=150).spans(
        [text]
    ) == [spans]


def test_edge_case_rows_are_unchanged(model, odd_documents, no_documents):
    assert collect_by_doc_id(
        pii.redact_personal_data(odd_documents, model), "text"
    ) == dict(enumerate(EDGE_CASE_TEXTS))
    spans = pii.find_personal_data(odd_documents, model).select("spans").collect()
    assert spans == [([],)] * (len(EDGE_CASE_TEXTS) + 1)
    empty_corpus_model = pii.bootstrap_tagger(no_documents, steps=2)
    assert pii.find_personal_data(no_documents, empty_corpus_model).collect() == []


def test_sample_report_matches_reference(spark, sample_dir):
    texts = read_sample_column(sample_dir)
    rows = personal_data_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        strict_spans = sorted(
            reference_spans(texts[row.doc_id]), key=lambda span: span.start
        )
        serialized_spans = [":".join(map(str, span)) for span in strict_spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in strict_spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])


def test_learns_100_character_spans(spark):
    def make_example(seed: int) -> tuple[str, list[Span]]:
        prefix = generate_text(seed % 40, seed) + " "
        digits = str(7 ** (200 + seed))[:100]
        return f"{prefix}{digits} {generate_text(20, -seed)}", [
            Span("key", len(prefix), len(prefix) + 100)
        ]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    train_df = spark.createDataFrame(list(map(make_example, range(60))), schema)
    trained_model = pii.train_tagger(train_df, steps=150, context=30)
    texts, expected = zip(*map(make_example, range(100, 110)))
    assert trained_model.spans(texts) == list(expected)


def test_tagger_detects_postal_addresses_without_patterns(
    spark, sample_dir, odd_documents
):
    documents_df = read(spark, sample_dir, "documents")
    model = pii.bootstrap_tagger(documents_df, steps=1200, addresses=True, units=14)
    texts, labels = zip(
        *generate_synthetic_examples(
            [generate_text(2000)], count=500, seed=1, addresses=True
        )
    )
    predictions = collect_by_doc_id(
        pii.find_personal_data(create_documents_df(spark, list(texts)), model), "spans"
    )

    def get_address_spans(spans_by_doc) -> set[tuple]:
        return {
            (doc_id, s.start, s.end)
            for doc_id, spans in spans_by_doc
            for s in spans
            if s[0] == "address"
        }

    expected = get_address_spans(enumerate(labels))
    actual = get_address_spans(predictions.items())
    assert len(expected & actual) > 0.9 * max(len(expected), len(actual), 200)
    assert not any(
        collect_by_doc_id(
            pii.find_personal_data(odd_documents, model), "spans"
        ).values()
    )
