"""Regex detection of email addresses, IP addresses, card numbers and international phone numbers.

For each kind, matches are leftmost and non-overlapping. A match that fails validation is dropped,
and its substrings are not rescanned. Every search runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    return list(_find_email_spans(text)) + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain, then scanning backwards for the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(character.isdigit() for character in match) <= 15
