"""Pattern-based detection of PII spans and candidates, and features for classifying them.

Offsets are in code points, and ends are exclusive. Spans never cross a newline. Every pattern runs
in time linear in the line length, even on very long words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_BASE = {
    # Also consume runs without an @domain, so the search does not restart at each character.
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_LABEL = r"[\w-]{1,63}"
# Prefilter: any line containing a base or candidate span also matches this pattern.
HINT = rf"[\d@:=]|[\[(]at[\])]| at {_LABEL}{_DOT}|[A-Z][A-Z]"
# RE2's digit and word classes are ASCII-only, so its prefilter must also pass non-ASCII text.
RE2_HINT = rf"{HINT}|[^\x00-\x7f]"
_GENERATORS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.%+-])([\w.%+-]{{1,64}}{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,8}})",
        ),
        ("ip", r"(?<!\d)(\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3})(?!\d)"),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!\w)"),
        ("card", r"(?<!\d)(\d{12,19})(?!\d)"),
        (
            "card",
            r"(?<!\d)(?=(\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\d))",
        ),
        (
            "phone",
            r"((?:\+|(?<!\d)00)\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\d)",
        ),
        (
            "phone",
            r"(?<!\d)(?=((?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)\d{3,4}[ .-]?\d{4})(?!\d))",
        ),
        ("phone", r"(?<!\d)(0\d(?:[ .]\d\d){4})(?!\d)"),
        ("national_id", r"(?<!\d)(\d{3}[ -]?\d{2}[ -]?\d{4})(?!\d)"),
        ("iban", r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b"),
        ("secret", r"(?<![\w/+-])(?=[\w/+-]*?(?:\d|[A-Z]{2}))([\w/+-]{16,})"),
        ("secret", r"""[=:] ?["']?(\w[\w!@#$%^&*/+.-]{4,}\w)"""),
    )
]
# Context keywords that typically precede each kind of PII, or a non-PII look-alike.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "client", "adresse"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "key",
        "bearer",
        "passwort",
    ),
}
HARMLESS_CUES = (
    *(
        "order",
        "invoice",
        "serial",
        "tracking",
        "ticket",
        "isbn",
        "sku",
        "part",
        "item",
    ),
    *(
        "version",
        "build",
        "release",
        "commit",
        "checksum",
        "sha",
        "md5",
        "uuid",
        "timestamp",
    ),
)

_HINT = re.compile(HINT)
_CONTEXT = 32
_COUNTED = [
    re.compile(pattern)
    for pattern in (r"\d", "[A-Z]", "[a-z]", "[G-Zg-z]", r"\d+", r"[a-z][A-Z]")
]
_CUE_PATTERNS = {
    kind: re.compile(rf"(?<![a-z])(?:{'|'.join(words)})(?![a-z])")
    for kind, words in {**CUES, "harmless": HARMLESS_CUES}.items()
}


class Span(NamedTuple):
    """A PII kind and its start and end offsets in a text."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass its format validation."""
    return [
        Span(kind, *match.span())
        for start, end in _hinted_lines(text)
        for kind, pattern in _BASE.items()
        if kind != "email" or text.find("@", start, end) >= 0
        for match in pattern.finditer(text, start, end)
        if _is_well_formed(kind, match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans matched by the candidate patterns. They may overlap or be malformed."""
    candidates = {
        Span(kind, *match.span(1))
        for start, end in _hinted_lines(text)
        for kind, pattern in _GENERATORS
        for match in pattern.finditer(text, start, end)
    }
    return sorted(candidates)


def features(text: str, span: Span) -> list[float]:
    """Extract numeric features for the span's kind, format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT) : span.start].lower()
    right_context = text[span.end : span.end + 2]
    digits = re.sub(r"[^0-9]", "", value)
    char_freqs = [count / len(value) for count in Counter(value).values()]

    def cue_distance(kind: str) -> int:
        ends = (cue.end() for cue in _CUE_PATTERNS[kind].finditer(left_context))
        return min((len(left_context) - end for end in ends), default=2 * _CONTEXT)

    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits) / len(value),
        *(len(pattern.findall(value)) for pattern in _COUNTED),
        *(
            value.count(token)
            for token in (" ", ".", "-", ":", "_", "/", "(", "[", "+", "@", "dot")
        ),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        _is_well_formed(span.kind, value),
        int(digits[:1] or -1),
        value[-1].isalpha(),
        cue_distance(span.kind),
        cue_distance("harmless"),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        bool(re.search(r"(\w|\d[.,:-])$", left_context[-2:])),
        bool(re.match(r"\w|[.,:-]\d", right_context)),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_well_formed(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in re.split(r"\[?\.\]?", value)]
        return all(
            octet.isdecimal() and len(octet) <= 3 and int(octet) <= 255
            for octet in octets
        )
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "phone" and 9 <= len(digits) <= 15


def _hinted_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _HINT.search(text, end):
        start = text.rfind("\n", end, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end
