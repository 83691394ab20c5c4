"""Training examples for an unlabelled corpus, built by injecting synthetic PII into its text.

All values are randomly generated. Template placeholders: `#` is a digit, `%` a nonzero digit, `~` a
hex digit, `^` an uppercase letter or digit, `*` any letter or digit, `{w}` a word and `{b}` an
integer from 0 to 255.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from serieslake.llm.pii_candidates import (
    CUES,
    HARMLESS_CUES,
    HINT,
    Span,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, Sequence[Span]]

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[1:],
    "~": string.digits + "abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        *("{w}.{w}@{w}.com", "{w}##@{w}.{w}.org", "{w}é@{w}.fr", "{w} @ {w}.net"),
        *(
            "{w} [at] {w} [dot] com",
            "{w}(at){w}.de",
            "{w}.{w} at {w} dot org",
            "{w}[at]{w}[dot]io",
        ),
    ),
    "ip": (
        *("{b}.{b}.{b}.{b}", "{b}[.]{b}[.]{b}[.]{b}", "{b}.{b}.{b}[.]{b}"),
        *(":".join(["~~~~"] * 8), "2001:db8::~~~~:~~~", "fe80::~~~:~~~~:~~~~:~~"),
    ),
    "card": (
        *(
            "4###############",
            "5###############",
            "37#############",
            "6011############",
        ),
        *(
            "4### #### #### ####",
            "5###-####-####-####",
            "4###.####.####.####",
            "34## ###### #####",
        ),
    ),
    "phone": (
        *(
            "+1 (%##) ###-####",
            "+44 20 #### ####",
            "+33 % ## ## ## ##",
            "+49%#########",
        ),
        *(
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "0% ## ## ## ##",
            "0049 %# #######",
        ),
    ),
    "national_id": ("%##-##-####",),
    "iban": (
        "DE00" + "#" * 18,
        "FR00" + " ####" * 5 + " ###",
        "GB00 BANK #### #### #### ##",
    ),
    "secret": ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
}
# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4###############", "5###############"),
    "phone": ("%#########", "%## ### ####"),
    "national_id": ("%########",),
    "secret": (
        *("~" * length for length in (12, 16, 18, 20, 24, 32, 40, 64)),
        *("*" * 8 + "#", "*" * 13 + "#", "{w}###", "{w}!{w}#"),
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#:3#:0#",
        "20##-0%-1#T1#:2#:0#",
        "19##-20##",
        "19## 19## 20## 20##",
    ),
    *(
        "%.#.##",
        "%###.##",
        "0.############",
        "%.#########",
        "% ### ###",
        "%.#.%##%.###",
    ),
    *(
        "9##.{b}.7##.{b}",
        "17###########",
        "978##########",
        "#" * 16,
        "#" * 16,
        "#" * 14,
        "#" * 18,
    ),
    *(
        "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
        "{w}@%.#.#",
        "{w} at {w}.{w}",
        "{w} @ %.##",
    ),
    *(
        "{w}={w}{w}",
        "{w}: {w}{w}",
        "https://{w}.org/{w}/{w}-{w}-##",
        "{w}_{w}_{w}_{w}#",
    ),
    *("{W}{W}{W}{W}", "{W}{W}{W}", "{W}_{W}_{W}_{W}", "{w}::add", "{w}-{w}-{w}-20##"),
)
# Formats that resemble PII but are negatives when preceded by a non-PII cue word.
_HARD_NEGATIVE_TEMPLATES = (
    "4###############",
    "5### #### #### ####",
    "%##-###-####",
    "%##-##-####",
    "%.#.#.##",
)
_CUE_SEPARATORS = (" ", ": ", " is ", " number ", " no. ", " #", "=", " = ")
_ASSIGNMENT_SEPARATORS = ("=", " = ", ": ", '="', ' = "', "='", '": "', " ")
_FILLER_WORDS = ("the", "report", "and", "summer", "of", "window", "to", "garden")


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int, seed: int
) -> list[Example]:
    """Generate short examples, each with synthetic PII or a look-alike between `texts` snippets."""
    rng = random.Random(seed)
    lines = (
        line for text in texts for line in text.split("\n") if not re.search(HINT, line)
    )
    words = [word for line in lines for word in line.split()] + list(_FILLER_WORDS)
    template_words = [
        word.lower() for word in words if word.isalpha() and 3 <= len(word) <= 12
    ]

    def sample_context() -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.choice((0, 2, 8, 8, 8))])

    def fill_template(template: str) -> str:
        def fill_placeholder(match: re.Match) -> str:
            if match[0] in ("{w}", "{W}"):
                return (
                    rng.choice(template_words).upper()
                    if match[0] == "{W}"
                    else rng.choice(template_words)
                )
            return str(
                rng.choice(range(256) if match[0] == "{b}" else _ALPHABETS[match[0]])
            )

        return re.sub(r"\{[wWb]\}|[#%~^*]", fill_placeholder, template)

    def generate_example() -> Example:
        kind, cue, template = _sample_scenario(rng)
        value = _with_check_digits(kind, fill_template(template), cue, rng)
        separator = rng.choice(
            _ASSIGNMENT_SEPARATORS if kind == "secret" else _CUE_SEPARATORS
        )
        cue = (
            rng.choice((cue, cue, cue.title(), cue.upper())) + separator if cue else ""
        )
        prefix = f"{sample_context()} {cue}".lstrip()
        is_quoted = cue.endswith(("'", '"'))
        suffix = cue[-1] if is_quoted else rng.choice(("", "", "", ".", ",", ")"))
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        return f"{prefix}{value}{suffix} {sample_context()}".rstrip(), spans

    return [generate_example() for _ in range(n_examples)]


def _sample_scenario(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a PII kind (None for a negative example), a possibly empty cue, and a template."""
    random_value = rng.random()
    non_pii_cue = rng.choice(HARMLESS_CUES)
    if random_value < 0.4:
        kind = rng.choice(
            [
                kind
                for kind, templates in _DISTINCTIVE_TEMPLATES.items()
                for _ in templates
            ]
        )
        return (
            kind,
            rng.choice(("", rng.choice(CUES[kind]))),
            rng.choice(_DISTINCTIVE_TEMPLATES[kind]),
        )
    if random_value < 0.7:
        kind = rng.choice(("secret", "secret", *_AMBIGUOUS_TEMPLATES))
        template = rng.choice(_AMBIGUOUS_TEMPLATES[kind])
        if random_value < 0.55:
            return kind, rng.choice(CUES[kind]), template
        return None, rng.choice(("", non_pii_cue)), template
    if random_value < 0.77:
        return None, non_pii_cue, rng.choice(_HARD_NEGATIVE_TEMPLATES)
    return None, rng.choice(("", "", non_pii_cue)), rng.choice(_NON_PII_TEMPLATES)


def _with_check_digits(
    kind: str | None, value: str, cue: str, rng: random.Random
) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    # A mistyped card number still leaks most of the real one. It is identifiable by a cue or its
    # digit grouping; bare digits with an invalid check digit are not treated as PII.
    if kind == "card" and ((value.isdigit() and not cue) or rng.random() < 0.5):
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(re.sub(r"\D", "", number))
        )
    return value
