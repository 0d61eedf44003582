"""Pure-Python reference implementation of sentence-level license detection."""

import hashlib

import regex

from partlife.llm import license_rules as known
from partlife.llm import licenses

type Sentences = list[tuple[str, str]]


def sentences_of(text: str) -> Sentences:
    """Return (sentence ID, normalized text) pairs for the legal passage of a text."""
    sentences = regex.split(licenses._SENTENCE_END, text.lower())
    sentences = [
        s
        for s in sentences
        if not regex.fullmatch("[ivx]*|[a-z]", "".join(split_words(s)))
    ]
    stems = known.LEGAL_STEMS + known.RESTRICTING_STEMS
    legal_indices = [
        i for i, s in enumerate(sentences) if any(stem in s for stem in stems)
    ]
    if not any(stem in text.lower() for stem in known.LEGAL_STEMS):
        return []
    classified = []
    for sentence in sentences[legal_indices[0] : legal_indices[-1] + 1]:
        sentence = f" {sentence} "
        for pattern, replacement in licenses._NORMALIZATION_RULES:
            sentence = regex.sub(pattern, replacement, sentence)
        matches = sorted(
            (match.start(), sentence_id)
            for sentence_id, pattern in known.SENTENCE_PATTERNS.items()
            if (match := regex.search(rf"(?:^|\b)(?:{pattern})\b", sentence))
        )
        if not matches or regex.search(licenses._NEGATION_PATTERN, sentence):
            matches = [(0, licenses.UNKNOWN)]
        normalized = sentence.replace(" ", "")
        classified += [
            (sentence_id, "" if i else normalized)
            for i, (_, sentence_id) in enumerate(matches)
        ]
    return classified


def split_words(sentence: str) -> list[str]:
    return regex.findall(r"\p{L}+", sentence)


def find_sequence_positions(
    sequence: list, sentence_ids: list[str], start: int
) -> list[int] | None:
    positions, pos = [], start
    for expected_id, previous_id in zip(sequence, [None, *sequence]):
        if expected_id is not ...:
            stop_ids = (expected_id, sequence[0], known.RESTRICTION)
            while (
                previous_id is ...
                and pos < len(sentence_ids)
                and sentence_ids[pos] not in stop_ids
            ):
                pos += 1
            if sentence_ids[pos : pos + 1] != [expected_id]:
                return None
            positions.append(pos)
            pos += 1
    return positions


def hash_sentences(sentences: Sentences) -> str:
    return hashlib.sha256(
        "".join(normalized for _, normalized in sentences).encode()
    ).hexdigest()


def find_license_names(sentences: Sentences) -> list[str]:
    remaining, names = list(sentences), []
    for rule in known.RULES:
        if rule.after_a_license in (None, bool(names)):
            for start in range(len(remaining)):
                if positions := find_sequence_positions(
                    rule.sequence, [sentence_id for sentence_id, _ in remaining], start
                ):
                    terms = remaining[positions[:2][-1] : positions[-1] + 1]
                    prefix = (
                        ""
                        if hash_sentences(terms).startswith(rule.digest)
                        else licenses.MODIFIED_PREFIX
                    )
                    names += [prefix + rule.name] * bool(rule.name)
                    remaining[start : positions[-1] + 1] = [("", "")]
    return [
        name
        for name in dict.fromkeys(names)
        if licenses.MODIFIED_PREFIX + name not in names
    ]
