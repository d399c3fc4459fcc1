"""Rule-based detection of known PII formats and candidate identifiers in a single text.

Every regex runs in time linear in the text length: matches are only attempted at the start of a
run, and never backtrack into a run.
"""

from collections.abc import Iterator

import regex

BASE_KINDS = ("email", "ip", "card", "phone")

# Every seed and candidate contains at least one of these characters.
IDENTIFIER_HINT_PATTERN = "[0-9@]"

_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
_PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# A word with a digit or an at sign, together with any groups of digits that follow it.
_CANDIDATE = regex.compile(
    r"(?<![\w@.+%/-])[[\w.+%/\-]--[0-9]]*+[0-9@][\w@.+%/-]*+(?:(?<=[0-9])\x20[0-9][\w./-]*+)*+",
    regex.V1,
)
_MIN_CANDIDATE_LENGTH = 6
_MIN_CANDIDATE_DIGITS = 4

_ORDINARY = regex.compile(r"[^0-9_@]++|[\x200-9.+%/-]++")
_NOT_DIGITS = regex.compile("[^0-9]+")


def find_spans(text: str) -> list[tuple[str | None, int, int]]:
    """Return seed spans with their kind, then candidates that overlap no seed, with kind None.

    Spans never cross a line boundary.
    """
    seeds = list(find_seed_spans(text))
    covered = bytearray(len(text))
    for _, start, stop in seeds:
        covered[start:stop] = b"\1" * (stop - start)
    return seeds + [
        (None, *span)
        for span in _find_candidate_spans(text)
        if covered.find(1, *span) < 0
    ]


def is_ordinary_token(value: str) -> bool:
    """Return whether the token looks like an ordinary word or number."""
    return bool(_ORDINARY.fullmatch(value))


def find_seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    rules = [
        (_EMAIL, bool),
        (_IP, _is_ip_address),
        (_CARD, _passes_luhn_check),
        (_PHONE, _is_phone),
    ]
    for kind, (pattern, is_valid) in zip(BASE_KINDS, rules):
        if kind != "email" or "@" in text:
            matches = pattern.finditer(text)
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn_check(value: str) -> bool:
    digits = _NOT_DIGITS.sub("", value)
    if not 12 <= len(digits) <= 19:
        return False
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", value)) <= 15


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        value = match[0].rstrip("./-")
        is_id_like = (
            "@" in value or len(_NOT_DIGITS.sub("", value)) >= _MIN_CANDIDATE_DIGITS
        )
        if is_id_like and len(value) >= _MIN_CANDIDATE_LENGTH:
            yield match.start(), match.start() + len(value)
