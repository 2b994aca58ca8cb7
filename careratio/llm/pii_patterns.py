"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span with code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


_MAILBOX = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# The lookbehind prevents the search from retrying at every character of a long token.
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<!{_MAILBOX}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while text.find("@", end) >= 0 and (
        match := _EMAIL.match(text, end) or _EMAIL_AT_BOUNDARY.search(text, end)
    ):
        yield match
        end = match.end()


def _is_ip(candidate: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split("."))


def _is_card(candidate: str) -> bool:
    """Return whether the number has a valid card length and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15


_NUMERIC_DETECTORS = {
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, _is_phone),
}

PATTERN_KINDS = ("email", *_NUMERIC_DETECTORS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind, dropping any that fail validation."""
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    if _DIGIT.search(text):
        for kind, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
            matches = pattern.finditer(text)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans
