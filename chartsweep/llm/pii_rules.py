"""Rule-based detection of PII identifiable by format alone. These base spans are always reported.

For each kind, the result is equivalent to a leftmost, non-overlapping regex search followed by
dropping the matches that fail validation. The patterns are written to run in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each span, in ``BASE_KINDS`` order and then by start."""
    for start, end in _find_emails(text):
        yield "email", start, end
    for kind, (pattern, is_valid) in _VALIDATED_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def extract_digits(value: str) -> str:
    """Return the ASCII digits in ``value``."""
    return _NOT_DIGITS.sub("", value)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and extending left, never into the previous one."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = start
        if start < domain.start():
            min_start = domain.end()
            yield start, min_start


def _is_ip_address(value: str) -> bool:
    return all(map(_OCTET.fullmatch, value.split(".")))


def is_card(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


_VALIDATED_PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (_IP, _is_ip_address),
    "card": (_CARD, is_card),
    "phone": (_PHONE, _is_phone),
}
