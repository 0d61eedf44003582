"""Licence detection by sentence rules (German, Manabe and Inoue, 2010), using only SQL functions.

Each text is split into sentences. The span from the first to the last sentence with legal wording
is normalised and mapped to known licence sentence ids, and the id sequence is matched against
ordered rules. Each document is processed within its own row, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions import with_value
from partlife.llm import license_rules as known
from partlife.llm.license_rules import Rule
from partlife.operators.keyed import with_column_once

UNKNOWN = "unknown"
MODIFIED_PREFIX = "LicenseRef-Modified-"

# Licence headers wrap, so a single line break does not end a sentence; a line without words does.
_SENTENCE_END = r"(?<!\bv|\bver|\binc|\bltd)[.!?]\s|\n[^\p{L}\p{N}\n]*\n"
_NUMBERING_ONLY_PATTERN = r"\A\P{L}*+(?:[ivx]++|[a-z])?\P{L}*+\z"
_NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<![0-9])\.|\.(?![0-9])|[^\p{L}0-9.]", " "),
    (r"(?<=gpl)(?=v?[0-9])", " "),
    (r"\b(?:v|ver) *(?=[0-9])", "version "),
    (r" +", " "),
)
_NEGATION_PATTERN = r" (?:not|never|no longer)(?: be)?(?: [a-z]+ed| available)? (?:under|subject to|by) "


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = known.SENTENCE_PATTERNS,
    rules: Sequence[Rule | tuple] = known.RULES,
    legal_stems: Sequence[str] = known.LEGAL_STEMS,
) -> DataFrame:
    """Return each document's `doc_id`, `licenses` in rule order and `sentence_ids` in text order.

    The full `text` is scanned. A sentence that matches no pattern, or negates a grant, is
    `unknown`. Inserting a sentence between the clauses of a short licence stops its rule from
    matching. Changing any word in the terms of a long licence adds `MODIFIED_PREFIX` to its name.
    Short licence clauses are matched by key phrase, so an edit within one is detected only if it
    matches a known restriction. Restrictions elsewhere in a text with a licence are also reported.

    A text that is null, empty or contains none of the `legal_stems` produces empty lists. Every
    input row produces an output row, and other columns are ignored.
    """

    def extract_passage(sentences: Column) -> Column:
        stems = (*legal_stems, *known.RESTRICTING_STEMS)
        positions = F.transform(
            sentences, lambda s, i: F.when(_contains_any(s, stems), i + 1)
        )
        return with_value(
            positions,
            lambda pos: _slice_inclusive(sentences, F.array_min(pos), F.array_max(pos)),
        )

    lowercased = with_column_once(
        documents.select("doc_id", "text"), "text", F.lower("text")
    )
    sentences = F.filter(
        F.split("text", _SENTENCE_END), lambda s: ~s.rlike(_NUMBERING_ONLY_PATTERN)
    )
    passage = F.when(
        _contains_any(F.col("text"), legal_stems),
        with_value(sentences, extract_passage),
    )
    normalized = F.transform(F.coalesce(passage, F.array()), _normalize_sentence)
    matches = F.flatten(
        F.transform(normalized, lambda s: _match_sentence(s, sentence_patterns))
    )
    return with_column_once(lowercased, "found", matches).select(
        "doc_id",
        _apply_rules(F.col("found"), [Rule(*rule) for rule in rules]).alias("licenses"),
        F.col("found.id").alias("sentence_ids"),
    )


def _contains_any(text: Column, stems: Sequence[str]) -> Column:
    return reduce(lambda acc, condition: acc | condition, map(text.contains, stems))


def _slice_inclusive(items: Column, first: Column, last: Column) -> Column:
    return F.slice(items, first, last - first + 1)


def _normalize_sentence(sentence: Column) -> Column:
    """Normalise a sentence into words separated and surrounded by single spaces."""
    sentence = F.concat(F.lit(" "), sentence, F.lit(" "))
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return an (`id`, `letters`) struct for each pattern that matches the sentence.

    Only the first struct carries `letters`, the sentence without spaces. Several patterns can match
    when full stops are missing.
    """

    def locate_pattern(sentence_id: str, pattern: str) -> Column:
        position = F.regexp_instr(sentence, F.lit(rf"(?:^|\b)(?:{pattern})\b"))
        return F.struct(position.alias("at"), F.lit(sentence_id).alias("id"))

    def with_letters(sentence_id: Column, index: Column) -> Column:
        letters = F.when(index == 0, F.replace(sentence, F.lit(" "))).otherwise("")
        return F.struct(sentence_id.alias("id"), letters.alias("letters"))

    positions = F.array(*map(locate_pattern, patterns, patterns.values()))
    matched_ids = F.sort_array(F.filter(positions, lambda position: position.at > 0))[
        "id"
    ]
    non_negated = F.array(F.when(~sentence.rlike(_NEGATION_PATTERN), matched_ids))
    ids = F.coalesce(
        F.get(F.filter(non_negated, lambda ids: F.size(ids) > 0), 0), F.lit([UNKNOWN])
    )
    return F.transform(ids, with_letters)


def _rule_pattern(rule: Rule) -> str:
    """Build a rule's regex over `<id>letters` sentences, capturing the text its digest covers."""
    first, *rest = (
        token if token is ... else rf"<\Q{token}\E>[^<]*+" for token in rule.sequence
    )
    for i, token in enumerate(rest):
        if token is ...:
            rest[i] = f"(?:(?!{first}|{rest[i + 1]}|<{known.RESTRICTION}>)<[^<]*+)*+"
    return f"{first}{''.join(rest[:1])}({''.join(rest[1:])})"


def _apply_rules(matches: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order, consuming matched sentences so later rules cannot reuse them."""

    def make_state(remaining: Column, names: Column) -> Column:
        return F.struct(remaining.alias("rest"), names.alias("names"))

    def rule_to_struct(rule: Rule) -> Column:
        fields = {
            "name": rule.name,
            "first": f"<{rule.sequence[0]}>",
            "pattern": _rule_pattern(rule),
            "digest": rule.digest,
        }
        condition = F.lit(rule.after_a_license).cast("boolean").alias("after_a_license")
        return F.struct(
            *(F.lit(value).alias(field) for field, value in fields.items()), condition
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        def resolve_name(terms: Column) -> Column:
            digest = F.sha2(F.regexp_replace(terms, "<[^>]*>", ""), 256)
            modified_name = F.concat(F.lit(MODIFIED_PREFIX), rule["name"])
            return F.when(digest.startswith(rule["digest"]), rule["name"]).otherwise(
                modified_name
            )

        remaining = state["rest"]
        names = state["names"]
        pattern = rule["pattern"]
        new_names = F.array_remove(
            F.transform(F.regexp_extract_all(remaining, pattern), resolve_name), ""
        )
        next_state = make_state(
            F.regexp_replace(remaining, pattern, F.lit("<>")),
            F.array_union(names, new_names),
        )
        should_skip = rule["after_a_license"].eqNullSafe(F.size(names) == 0)
        return F.when(
            remaining.contains(rule["first"]) & ~should_skip, next_state
        ).otherwise(state)

    def drop_superseded(state: Column) -> Column:
        # A modified licence still quotes the original's notice, so drop the original's name.
        names = state["names"]
        return F.filter(
            names,
            lambda name: ~F.array_contains(
                names, F.concat(F.lit(MODIFIED_PREFIX), name)
            ),
        )

    serialized = F.transform(
        matches, lambda m: F.concat(F.lit("<"), m.id, F.lit(">"), m.letters)
    )
    no_licenses = F.array().cast("array<string>")
    initial_state = make_state(F.array_join(serialized, ""), no_licenses)
    licenses = F.aggregate(
        F.array(*map(rule_to_struct, rules)), initial_state, apply_rule, drop_superseded
    )
    return F.when(F.size(matches) > 0, licenses).otherwise(no_licenses)
