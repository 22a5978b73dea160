"""Rule-based PII detection using regex patterns and validators."""

from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A half-open code point range ``[start, end)``; ``kind`` is an index into ``PII_KINDS``."""

    start: int
    kind: int
    end: int


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# Same order as PII_KINDS. A match that fails at the start of a run fails anywhere in it, so (*SKIP)
# keeps the search linear in the text length without changing the results.
_DETECTION_RULES = (
    (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    (regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"), _is_card),
    (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
)
# Minimal pattern that a value of each kind must match, regardless of formatting.
_REQUIRED_PATTERNS = (
    regex.compile(r"(?i)@|\bat\b"),
    regex.compile(r"\A(?:\D*+\d){4}|::"),
    regex.compile(r"\A(?:\D*+\d){12}"),
    regex.compile(r"\A(?:\D*+\d){7}"),
)


def is_plausible_pii(kind: int, value: str) -> bool:
    """Return whether ``value`` has the separator or minimum digit count required for ``kind``."""
    return bool(_REQUIRED_PATTERNS[kind].search(value))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start and kind."""
    has_digit = any(digit in text for digit in "0123456789")
    may_match = ("@" in text, has_digit, has_digit, has_digit)
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(_DETECTION_RULES)
        if may_match[kind]
        for match in pattern.finditer(text)
        if is_valid(match.group())
    )
