"""Regex rules for PII: format patterns, and context patterns that provide weak training labels."""

from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "secret", "name")


class Span(NamedTuple):
    """A PII span over the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def in_order(spans) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# Maps each kind to (required substring, regex, validator).
# (*SKIP) doesn't affect the matches. It keeps the search linear on long non-matching runs.
_FORMAT_PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (".", r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", _is_ip),
    "card": ("", r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

_SECRET_WORDS = "password|passwd|secret|token|api[_-]?key"
# Arrow-compatible prefilter for texts that may match a secret context pattern.
SECRET_HINT = f"(?i:{_SECRET_WORDS}) ?[=:]|AKIA"

# Common prefixes of secrets and person names. Group 1 captures the entity itself.
_CONTEXT_PATTERNS = (
    ("secret", rf"""(?i)\b(?:{_SECRET_WORDS}) ?[=:] ?["']?([\w+/-]{{8,}})"""),
    ("secret", r"\b(AKIA[0-9A-Z]{16})\b"),
    (
        "name",
        r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra)\.? (\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?)",
    ),
    ("name", r"\b(?:[Mm]y name is|Dear) (\p{Lu}\p{Ll}{2,}+(?: \p{Lu}\p{Ll}+)?)"),
)


def pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and phone numbers.

    Matches are leftmost and don't overlap within a kind. A match that fails validation is dropped
    entirely.
    """
    return in_order(
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _FORMAT_PATTERNS.items()
        if required_substring in text
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    )


def find_context_spans(text: str, kinds=KINDS) -> list[Span]:
    """Find context pattern matches for ``kinds``, plus case-insensitive repeats of their words."""
    spans, kind_by_word = [], {}
    for kind, pattern in _CONTEXT_PATTERNS:
        for match in regex.finditer(pattern, text) if kind in kinds else ():
            spans.append(Span(kind, *match.span(1)))
            kind_by_word |= dict.fromkeys(match[1].lower().split(), kind)
    for pattern in (r"\w+", r"[\w+/-]+") if kind_by_word else ():
        repeats = (
            word
            for word in regex.finditer(pattern, text)
            if word[0].lower() in kind_by_word
        )
        spans += [Span(kind_by_word[word[0].lower()], *word.span()) for word in repeats]
    return in_order(set(spans))


def weak_spans(text: str) -> list[Span]:
    """Generate weak training labels from format matches, context matches and their repeats."""
    return in_order(pattern_spans(text) + find_context_spans(text))
