"""Sentence patterns and the sequence rules that identify each licence.

Patterns are Java regular expressions over normalised sentences: lowercased, with punctuation
replaced by single spaces (except dots in version numbers), "licence" by "license", and "v2" by
"version 2".
"""

from collections.abc import Sequence
from types import EllipsisType
from typing import NamedTuple


class Rule(NamedTuple):
    """A sequence of consecutive sentence ids that identifies a licence.

    `...` is a wildcard for any sentences except a restriction. `digest` is a prefix of the SHA-256
    of the normalised text, without spaces, from the second named sentence to the last. A rule with
    an empty name consumes its sentences without reporting a licence. `after_a_license` limits the
    rule to texts where a licence has (True) or has not (False) already been found.
    """

    name: str
    sequence: Sequence[str | EllipsisType]
    digest: str = ""
    after_a_license: bool | None = None


RESTRICTION = "restriction"

# Word stems that indicate legal wording, and stems that indicate a restriction in such texts.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "unencumbered",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "bsd",
    "apache",
    "conditions",
)
RESTRICTING_STEMS = (
    "prohibited",
    "forbidden",
    "permitted",
    "allowed",
    "commercial",
    "only",
    "used",
    "sold",
    "sell",
)

_OR_LATER_PATTERN = r"(?: of the license)? or (?:at your option )?(?:any )?later"
_GNU_NAMES = {
    "AGPL": "(?:gnu )?affero general public license|(?:gnu )?agpl",
    "LGPL": "(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl",
    "GPL": "gnu general public license|(?:gnu )?gpl",
}
_GNU_VERSIONS = {"AGPL": ("3.0",), "LGPL": ("3.0", "2.1", "2.0"), "GPL": ("3.0", "2.0")}
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv[a-z]*)",
    "SA": "(?:sa|share ?alike)",
}
_CC_LICENSES = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_VERSIONS = ("4.0", "3.0", "2.0")


def _version_pattern(version: str) -> str:
    """Build a pattern matching `version` within the next few words, with an optional ".0"."""
    number_pattern = version.replace(".0", "(?:.0)?").replace(".", r"\.")
    return rf"(?:(?: [a-z]+){{0,10}} version)? {number_pattern}(?![.0-9])"


def _grant_pattern(name_pattern: str) -> str:
    """Build a pattern matching a licence name after a grant phrase, ignoring other mentions."""
    prefix = "under|subject to|governed by|covered by|license identifier|^ license|licensed as"
    return rf"(?:{prefix})(?: [a-z0-9.]+){{0,8}}? (?:{name_pattern})"


# Licence name patterns, keyed by SPDX identifier.
_LICENSE_NAME_PATTERNS = {
    "Apache-2.0": "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    "MPL-2.0": "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
    "EPL-2.0": "(?:eclipse public license|epl)" + _version_pattern("2.0"),
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
    "MIT": "mit(?= license| or | and | $)",
    "ISC": "isc(?= license| or | and | $)",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0|creative commons zero",
    **{
        f"{family}-{version}-{scope}": f"(?:{_GNU_NAMES[family]}){_version_pattern(version)}{suffix}"
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for scope, suffix in (
            ("or-later", _OR_LATER_PATTERN),
            ("only", f"(?!{_OR_LATER_PATTERN})"),
        )
    },
    **{
        f"CC-{terms}-{version}": " ".join(
            ["(?:cc|creative commons)", *map(_CC_TERMS.get, terms.split("-"))]
        )
        + rf"(?: license)?(?: version)? {version[0]}\.0"
        for terms in _CC_LICENSES
        for version in _CC_VERSIONS
    },
}

# Patterns for usage restrictions.
_RESTRICTED_USE_PATTERN = "(?:non ?commercial|personal|academic|educational|research|evaluation) (?:use|purposes)"
_RESTRICTION_PATTERNS = (
    "(?:uses?|usage|sale|resale|selling|(?:re)?distribution|modifications?|copying)(?: [a-z]+){0,8}"
    " (?:is|are)(?: [a-z]+ly)? (?:prohibited|forbidden|not permitted|not allowed)",
    f"{_RESTRICTED_USE_PATTERN} only|(?:only|solely) for {_RESTRICTED_USE_PATTERN}",
    "(?:no|not for) commercial|for non ?commercial (?:use|purposes)",
    "(?:may|must|shall) not (?:sell|be sold|be used (?:for|in|by|commercially))",
    "shall be used for good",
)

# Long licences: the title pattern, the required sentence ids in order, and the digest of the
# published terms.
_GNU_TERMS = ("gnu-terms", "gnu-no-warranty", "end-of-terms")
_GFDL_TERMS = ("gfdl-purpose", "gfdl-addendum")
_FULL_TEXT_LICENSES = {
    "GPL-1.0-only": (
        "general public license version 1 february 1989",
        _GNU_TERMS,
        "10a328c9641f",
    ),
    "GPL-2.0-only": (
        "gnu general public license version 2 june 1991",
        _GNU_TERMS,
        "663b196d3a66",
    ),
    "GPL-3.0-only": (
        "gnu general public license version 3 29 june",
        _GNU_TERMS,
        "f468e339aaf0",
    ),
    "LGPL-2.0-only": (
        "library general public license version 2 june",
        _GNU_TERMS,
        "7aa99fb322e1",
    ),
    "LGPL-2.1-only": (
        "public license version 2.1 february 1999",
        _GNU_TERMS,
        "d3a18e8ecc93",
    ),
    "LGPL-3.0-only": (
        "lesser general public license version 3 29 june",
        ("lgpl-basis", "lgpl-proxy"),
        "d02b2744fe9c",
    ),
    "GFDL-1.2-only": (
        "documentation license version 1.2 november",
        _GFDL_TERMS,
        "5051df399324",
    ),
    "GFDL-1.3-only": (
        "documentation license version 1.3 3 november",
        _GFDL_TERMS,
        "2700f3068554",
    ),
    "MPL-1.1": (
        "^ mozilla public license version 1.1",
        ("definitions", "contributor-grant", "mpl-multiple"),
        "f26586f3274f",
    ),
    "MPL-2.0": (
        "^ mozilla public license version 2.0",
        ("definitions", "contributor-grant", "mpl-exhibit"),
        "2f93f5dae0f2",
    ),
    "Apache-2.0": (
        "apache license version 2.0 january 2004",
        ("definitions", "contributor-grant", "end-of-terms"),
        "69cb0f993ee9",
    ),
    "Artistic-1.0-Perl": (
        "^ the artistic license",
        ("artistic-intent", "artistic-as-is"),
        "a33d024f8b61",
    ),
    "CC0-1.0": ("^ cc0 1.0 universal", ("cc0-purpose", "cc0-no-party"), "740b5e3b0a28"),
}

# Patterns keyed by sentence id: grants that name a licence, then clauses from the licence texts.
SENTENCE_PATTERNS = {
    **{
        f"grant:{spdx}": _grant_pattern(pattern)
        for spdx, pattern in _LICENSE_NAME_PATTERNS.items()
    },
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice(?: [a-z]+){0,5} shall be included",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-endorsement": "to endorse or promote products derived from this software without",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-acknowledgement": "^ this product includes software developed",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "unencumbered": "free and unencumbered software released into the public domain",
    "as-is": "as is(?: [a-z]+){0,6} warrant(?:y|ies)",
    "all-rights-reserved": "all rights reserved",
    "copyright": "copyright(?: c)? [0-9]{4}",
    RESTRICTION: "|".join(_RESTRICTION_PATTERNS),
    **{f"title:{spdx}": title for spdx, (title, *_) in _FULL_TEXT_LICENSES.items()},
    "definitions": "^ definitions(?= $)",
    "end-of-terms": "end of terms and conditions",
    "gnu-terms": "precise terms and conditions for copying distribution and modification follow",
    "gnu-no-warranty": "there is no warranty for the (?:program|library) to the extent permitted",
    "gnu-appendix": "how to apply these terms to your new",
    "gnu-contact": "also add information on how to contact you",
    "lgpl-basis": "incorporates the terms and conditions of version 3 of the gnu general public",
    "lgpl-proxy": "permanent authorization for you to choose that version for the library",
    "gfdl-purpose": "the purpose of this license is to make a manual textbook",
    "gfdl-addendum": "how to use this license for your documents",
    "contributor-grant": "each contributor hereby grants (?:to )?you a",
    "mpl-multiple": "multiple licensed means that the initial developer permits you",
    "mpl-exhibit": "exhibit b of this license must be attached",
    "artistic-intent": "to state the conditions under which a package may be copied",
    "artistic-as-is": "this package is provided as is",
    "cc0-purpose": "statement of purpose",
    "cc0-no-party": "creative commons is not a party to this document",
}

_BSD = ("bsd-permission", "bsd-source", "bsd-binary")

# Rules consume the sentences they match, so a longer licence must precede any licence it contains.
RULES = (
    *(
        Rule(
            spdx,
            (f"title:{spdx}", *(token for term in terms for token in (..., term))),
            digest,
        )
        for spdx, (_, terms, digest) in _FULL_TEXT_LICENSES.items()
    ),
    Rule("", ("gnu-appendix", ..., "gnu-contact"), after_a_license=True),
    Rule("BSD-4-Clause", (*_BSD, "bsd-advertising", "bsd-endorsement")),
    Rule(
        "BSD-4-Clause",
        (*_BSD, "bsd-advertising", "bsd-acknowledgement", "bsd-endorsement"),
    ),
    Rule("BSD-3-Clause", (*_BSD, "bsd-endorsement", "as-is")),
    Rule("BSD-2-Clause", (*_BSD, "as-is")),
    Rule("LicenseRef-Modified-BSD", (*_BSD, ..., "as-is")),
    Rule("BSD-3-Clause", (*_BSD, "bsd-endorsement")),
    Rule("LicenseRef-Modified-BSD", (*_BSD, ..., "bsd-endorsement")),
    Rule("BSD-2-Clause", _BSD),
    Rule("MIT", ("mit-permission", "mit-notice", "as-is")),
    Rule("MIT-0", ("mit-permission", "as-is")),
    Rule("ISC", ("isc-permission", "as-is")),
    Rule("Unlicense", ("unencumbered",)),
    *(Rule(spdx, (f"grant:{spdx}",)) for spdx in _LICENSE_NAME_PATTERNS),
    Rule("LicenseRef-Added-Restriction", (RESTRICTION,), after_a_license=True),
    Rule(
        "LicenseRef-All-Rights-Reserved",
        ("all-rights-reserved",),
        after_a_license=False,
    ),
)
