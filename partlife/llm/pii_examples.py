"""Generate labelled examples by inserting synthetic PII into text from an unlabelled corpus."""

import string
from collections.abc import Sequence
from random import Random

from partlife.llm.tagger import Span

# Value templates. 9 is a digit, N a number up to 255, H a hexadecimal digit, W a random word and
# T a top-level domain. All other characters are literals.
_PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.N@W9.W.T",
        "W_W99@W-W.T",
        "W+W@W.W.T",
        "W9999@W.T",
        "W.99@W.W.T",
        "W[at]W[dot]T",
        "W [at] W [dot] T",
        "W(at)W.T",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N.N.9.9",
        "N.9.N.N",
        "HHHH:HHH:HHHH::HH:H",
        "HHHH:HHHH:H:HH:HHHH:H:HHH:HHHH",
    ),
    "card": (
        "9999999999999999",
        "9999999999999999",
        "999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+9-999-999-9999",
        "+99 99 9999 9999",
        "+99999999999",
        "+99 999 9999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "999 999 9999",
        "99 99 99 99 99",
    ),
}
# Hard negatives: dates, times, versions, amounts, hashes, URLs and other non-PII values.
_NON_PII_FORMATS = (
    "9999-99-99",
    "99.99.9999",
    "99/99/9999",
    "99:99",
    "99:99:99",
    "9999",
    "9999-9999",
    "9",
    "N",
    "999999",
    "9.9",
    "9.9.",
    "9.99.9",
    "v9.9",
    "$9,999.99",
    "999,999,999",
    "99%",
    "(9999)",
    "+99",
    "9.99999999",
    "H" * 18,
    "H" * 32,
    'W = "' + "H" * 40 + '"',
    "W=" + "H" * 18,
    "W9W99W9W",
    "@W",
    "www.W.T",
    "https://W.T/W",
    "W.W",
    "W_W",
    "W-W",
    "(W)",
    "[W]",
    "W @ W",
    "N N",
    "9999 9999",
)
# Postal addresses, followed by hard negatives with similar numbers or words.
_ADDRESS_FORMATS = (
    "N W Street, W 99999",
    "99 W W Street, W 99999",
    "9 W Road, W 99999",
    "N W Road, W 99999",
    "9999 W Avenue, W 99999",
    "N W St., W 99999",
    "99 rue W, 99999 W",
)
_NON_ADDRESS_FORMATS = (
    "N W W, W",
    "9999 W W.",
    "99 W W, 9999",
    "W 99999",
    "W street, W",
    "W road W",
    "W avenue W",
)
_LEFT_DELIMITERS = (" ",) * 8 + ("\n", ". ", ": ", ", ", " (", " <", ' "', "=")
_RIGHT_DELIMITERS = (" ",) * 12 + (
    "\n",
    ". ",
    ".\n",
    *(f"{char} " for char in ',;:)>"!?*#$%&|'),
)
_GAP_WORD_COUNTS = (0, 1, 1, 2, 2, 3, 4, 14)
_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "io",
    "de",
    "fr",
    "es",
    "info",
    "co.uk",
)


def generate_synthetic_examples(
    passages: Sequence[str], count: int = 6000, seed: int = 0, addresses: bool = False
) -> list[tuple[str, list[Span]]]:
    """Interleave runs of words from `passages` with synthetic PII and hard negatives.

    Words containing a digit or an @ are dropped to keep real PII from appearing unlabelled.
    Postal addresses are mostly ordinary words, so with `addresses` enabled, some runs repeat a
    single word to teach the model that words alone never form an address.
    """
    rng = Random(seed)
    formats = _PII_FORMATS
    negative_formats = _NON_PII_FORMATS
    if addresses:
        formats = formats | {"address": _ADDRESS_FORMATS}
        negative_formats = negative_formats + _NON_ADDRESS_FORMATS
    words = [
        w
        for text in passages
        for w in text.split(" ")
        if not set(w) & set(string.digits + "@")
    ]
    words += [_fill_template("W", rng) for _ in range(500)]
    examples = []
    for _ in range(count):
        text, spans = "", []
        for slot in range(4):
            if slot or rng.random() < 0.8:
                start = rng.randrange(len(words))
                gap_words = words[start : start + rng.choice(_GAP_WORD_COUNTS)]
                text += " ".join(
                    gap_words[:1] * len(gap_words)
                    if addresses and rng.random() < 0.2
                    else gap_words
                )
                text = text.removesuffix(" ") + rng.choice(_LEFT_DELIMITERS)
            kind = rng.choice([*formats, None, None, None])
            value = _fill_template(rng.choice(formats.get(kind, negative_formats)), rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + (
                rng.choice(_RIGHT_DELIMITERS) if slot < 3 else rng.choice(["", "."])
            )
        examples.append((text, spans))
    return examples


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(16):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 10))),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
