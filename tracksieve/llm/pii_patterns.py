"""Detect PII in standard formats using regex patterns and checksum validation."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "person", "address", "national_id")


class Span(NamedTuple):
    """An entity of one of the ``KINDS``, with offsets in code points (end exclusive)."""

    kind: str
    start: int
    end: int


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum of the digits, which is a multiple of ten for a valid number."""
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(
        value - 9 * (value > 9) for value in doubled
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of the text."""
    return re.sub("[^0-9]+", "", text)


def has_valid_octets(text: str) -> bool:
    """Return True if no number in the text exceeds 255."""
    numbers = (number.lstrip("0") for number in re.findall("[0-9]+", text))
    return all((len(number), number) <= (3, "255") for number in numbers)


def _is_valid_card(match: re.Match) -> bool:
    digits = extract_digits(match[0])
    return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


# The email and IP patterns consume the leading run of characters even if no valid suffix follows.
# This finds the same matches as retrying at every character of the run, but in linear time.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda match: match[1],
    ),
    "ip": (
        r"[0-9]++((?:\.[0-9]++){3})?",
        lambda match: match[1] and has_valid_octets(match[0]),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match[0])) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass its validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
