"""Detect direct identifiers (PII): email and IP addresses, payment cards and phone numbers.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
discarded entirely. Every search runs in linear time, regardless of the input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """The kind and character offsets of a match in a text."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from ``@``, as trying every start position is quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in _DIGIT.findall(match)]
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT.findall(match)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def find_identifiers(text: str) -> list[Span]:
    """Return the identifier spans in a text, sorted by start offset and then ``KINDS`` order."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def canonical_value(text: str, span: Span) -> str:
    """Normalise an identifier to ``kind:value``, so that formatting variants compare equal."""
    value = text[span.start : span.end]
    if span.kind in ("card", "phone"):
        value = "".join(_DIGIT.findall(value))
    return f"{span.kind}:{value.lower()}"
