"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, cards and phone numbers.

Each kind is matched independently, leftmost first and without overlaps. A match that fails
validation is dropped, not shortened. Runtime is linear in the length of the text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

KINDS = ["email", "ip", "card", "phone"]

Span = tuple[str, int, int]

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_DIGIT_PATTERN = re.compile("[0-9]")
# Only match from the start of a digit run: a match that fails there also fails from inside it.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` spans in code points, ordered by kind and then by start."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    if _DIGIT_PATTERN.search(text):
        detectors = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each email address by scanning backwards from its domain.

    A regex that started with the local part would rescan long words.
    """
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(match))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(match)) <= 15
