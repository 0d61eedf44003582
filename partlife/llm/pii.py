"""Detect and redact personally identifiable information (PII).

A character-level BiLSTM-CRF tags every text in full. Its spans supplement those of four strict
regex patterns, which miss local phone numbers, mistyped card numbers and obfuscated emails. Any
additional kind it is trained on, such as postal addresses, is detected by the model alone.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.arrays import iter_chunks
from partlife.llm.frames import make_arrow_udf, bounded_sample, excerpt
from partlife.llm.pii_examples import generate_synthetic_examples
from partlife.llm.tagger import Span, Tagger, fit_tagger

KINDS = ("email", "ip", "card", "phone")

# Group 1 is the strict pattern. The alternative after it consumes the rest of a run that failed to
# match, so the pattern is not retried at each of its characters.
_STRICT_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# Loose patterns that predicted spans must match. Over billions of characters the model produces
# occasional false positives, which must not cause clean text to be redacted.
_PLAUSIBLE_PATTERNS = {
    "email": re.compile(
        r"(?i)(?=\S+ ?(?:@|[\[(]at[\])]) ?\w)\w.*(?:\.|[\[(]dot[\])] ?)\w+"
    ),
    "ip": re.compile(
        r"(?i)[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){3,7}"
    ),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]){11,18}"),
    "phone": re.compile(r"(?:[ ()./+-]{0,3}[0-9]){7,15}"),
}
_WORD_PATTERN = re.compile(r"\S+")
_CHUNK_BYTES = 2**20
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "is_strict": pa.bool_(),
}


def train_tagger(
    labelled: DataFrame,
    max_passages: int = 20_000,
    steps: int = 700,
    context: int | None = 150,
) -> Tagger:
    """Train a tagger on `text` and its `spans`, structs of `kind` (any value), `start` and `end`.

    At most `max_passages` passages are sampled, from one around each span plus one more per text.
    A passage has `context` characters on each side, or is the full text if `context` is None, and
    is extended to avoid truncating a span. Null texts are skipped, and null `spans` are treated as
    empty.
    """
    random_offset = "pmod(xxhash64(text), length(text))"
    anchors = f"""array_append(
        coalesce(transform(spans, s -> array(bigint(s.start), bigint(s.end))), array()),
        array({random_offset}, {random_offset})
    )"""
    context_size = "length(text)" if context is None else context
    overlapping_spans = "filter(spans, s -> s.end > first AND s.start < last)"
    passages = (
        labelled.filter("text != ''")
        .selectExpr("text", "spans", f"explode({anchors}) AS anchor")
        .selectExpr(
            "*",
            f"anchor[0] - {context_size} AS first",
            f"anchor[1] + {context_size} AS last",
        )
        .withColumns(
            {
                "first": F.expr(
                    f"int(greatest(least(first, array_min({overlapping_spans}.start)), 0))"
                ),
                "last": F.expr(
                    f"int(greatest(last, array_max({overlapping_spans}.end)))"
                ),
            }
        )
        .filter("last > first")
        .selectExpr(
            "substring(text, first + 1, last - first)", "first", overlapping_spans
        )
        .toDF("passage", "first", "spans")
    )
    sample = bounded_sample(passages, F.xxhash64("passage", "first"), max_passages)
    examples = []
    for passage, offset, spans in sorted(sample.collect(), key=lambda row: row[:2]):
        relative_spans = (
            Span(
                span.kind,
                max(span.start - offset, 0),
                min(span.end - offset, len(passage)),
            )
            for span in spans or ()
        )
        examples.append(
            (
                passage,
                [
                    span
                    for span in relative_spans
                    if span.kind and span.start < span.end
                ],
            )
        )
    return fit_tagger(examples, steps)


def bootstrap_tagger(
    documents: DataFrame,
    max_passages: int = 2000,
    steps: int = 700,
    passage_length: int | None = 300,
    addresses: bool = False,
    units: int = 9,
) -> Tagger:
    """Train on synthetic PII inserted into at most `max_passages` passages of unlabelled `text`.

    A passage has `passage_length` characters, or is the full text if that is None. Postal
    `addresses` need more `steps` and `units`. No pattern validates them, so review detected
    addresses before redacting them.
    """
    sample_key = F.xxhash64("doc_id", "text")
    passage = excerpt(F.col("text"), sample_key, passage_length).alias("passage")
    passages = documents.filter("text != ''").select(sample_key.alias("draw"), passage)
    sample = bounded_sample(passages, F.col("draw"), max_passages)
    texts = [row.passage for row in sorted(sample.collect())]
    return fit_tagger(
        generate_synthetic_examples(texts, addresses=addresses), steps, units=units
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace `spans`: the `kind`, `start`, `end` and `is_strict` of each match in `text`.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by `KINDS`
    order. All strict pattern matches are kept, and predicted spans are added unless strict matches
    cover them. A null or empty text has no spans. Duplicate rows are preserved. No shuffle is
    needed, and a task uses about 70 bytes per character of its longest text.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan_texts(texts, tagger)],
            pa.list_(pa.struct(_SPAN_FIELDS)),
        )

    return_type = (
        "array<struct<kind: string, start: int, end: int, is_strict: boolean>>"
    )
    detect_udf = make_arrow_udf(documents.sparkSession, detect_spans, return_type)
    return documents.withColumn("spans", detect_udf("text"))


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as <EMAIL>.

    Overlapping spans share one placeholder. Null texts and texts without matches are unchanged.
    """
    redact_udf = make_arrow_udf(
        documents.sparkSession, partial(_redact_texts, tagger=tagger), "string"
    )
    return documents.withColumn("text", redact_udf("text"))


def strict_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost non-overlapping matches that pass validation."""
    if not any(char in text for char in "@0123456789"):
        return []
    return [
        Span(kind, *match.span())
        for kind, pattern in _STRICT_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and _is_valid_match(kind, match[1])
    ]


def _is_valid_match(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    match kind:
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def _is_plausible(text: str, span: Span) -> bool:
    if span.kind not in _PLAUSIBLE_PATTERNS:
        return True
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    splits_word = any(char.isascii() and char.isalnum() for char in adjacent_chars)
    return not splits_word and bool(
        _PLAUSIBLE_PATTERNS[span.kind].fullmatch(text, span.start, span.end)
    )


def _extract_plausible_spans(text: str, span: Span) -> list[Span]:
    """Return the span if it is plausible, otherwise the plausible words within it.

    The model may merge adjacent values into a single span.
    """
    if _is_plausible(text, span):
        return [span]
    words = (
        Span(span.kind, *match.span())
        for match in _WORD_PATTERN.finditer(text, span.start, span.end)
    )
    return [word for word in words if _is_plausible(text, word)]


def _scan_texts(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each text with its spans, as tuples in `_SPAN_FIELDS` order."""
    kind_order = {
        kind: index for index, kind in enumerate(dict.fromkeys(KINDS + tagger.kinds))
    }
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        values = chunk.to_pylist()
        for text, predicted_spans in zip(values, tagger.spans(values)):
            spans, is_uncovered = [], bytearray(b"\1") * len(text)
            for span in strict_spans(text):
                spans.append((*span, True))
                is_uncovered[span.start : span.end] = bytes(span.end - span.start)
            candidates = (
                candidate
                for span in predicted_spans
                for candidate in _extract_plausible_spans(text, span)
            )
            spans += [
                (*span, False)
                for span in candidates
                if any(is_uncovered[span.start : span.end])
            ]
            yield text, sorted(
                spans, key=lambda span: (span[1], kind_order[span[0]], span[2])
            )


def _redact_texts(texts: pa.Array, tagger: Tagger) -> pa.Array:
    results = []
    for text, spans in _scan_texts(texts, tagger):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        results.append("".join(parts) + text[cursor:])
    return pa.array(
        results, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
