"""PII detection using regular expressions and checksum validation."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_BYTES = f"{string.ascii_letters}{string.digits}._%+-".encode()
_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

# Prefilter: every IP, card or phone match lies within a match of this pattern or starts just before.
_NUMERIC_PATTERN = re.compile(rb"[0-9][ ().0-9-]{6,}")

_DOUBLED_DIGIT_SUMS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A half-open text range labelled with an entity type."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: bytes) -> list[Span]:
    """Find byte spans of the leftmost, non-overlapping, valid matches of each kind in linear time.

    IP octets must be at most 255, cards must have 12 to 19 digits and pass the Luhn check, and
    phone numbers must have 9 to 15 digits. Invalid matches are dropped, not truncated.
    """
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for candidate in _NUMERIC_PATTERN.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(
                text, max(candidate.start() - 1, 0), candidate.end()
            )
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(digits[::-2]) + sum(
        _DOUBLED_DIGIT_SUMS[digit] for digit in digits[-2::-2]
    )


def _find_emails(text: bytes) -> Iterator[Span]:
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_BYTES))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield Span("email", start, cursor)


def _extract_digits(match: bytes) -> list[int]:
    return [byte - ord("0") for byte in match.translate(None, b" ().+-")]


def _is_ip_address(match: bytes) -> bool:
    octets = (octet.lstrip(b"0").zfill(3) for octet in match.split(b"."))
    return all(len(octet) == 3 and octet <= b"255" for octet in octets)


def _is_card(match: bytes) -> bool:
    return (
        12 <= len(digits := _extract_digits(match)) <= 19 and luhn_sum(digits) % 10 == 0
    )


def _is_phone(match: bytes) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15
