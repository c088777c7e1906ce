"""Detect and redact PII: regexes find candidate spans, checksums validate them, and context words adjust their score.

Email addresses, IPv4 addresses, card numbers and international phone numbers are distinctive enough to be
reported regardless of score. Other kinds must score at least `min_score`, which the ambiguous ones reach only
near a context keyword. Every pattern runs in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.texts import elementwise_udf, utf8_bytes

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.3

# Words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part serial sku tracking version".split()
)
_MAILBOX_CHARS = ascii_letters + digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_TRIGGERS = (digits + "@").encode()


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


class Detector(NamedTuple):
    """Matching, validation and scoring rules for one kind of PII."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context_words: str


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str, lengths: range) -> bool:
    """Return whether the number's digit count is in `lengths` and its Luhn check digit is valid."""
    reversed_digits = _extract_digits(number)[::-1]
    if len(reversed_digits) not in lengths:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in reversed_digits[1::2])
    return (sum(map(int, reversed_digits[::2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has a plausible length and valid check digits (ISO 13616)."""
    compact = account.replace(" ", "")
    numeric_iban = "".join(
        str(int(character, 36)) for character in compact[4:] + compact[:4]
    )
    return 15 <= len(compact) <= 34 and int(numeric_iban) % 97 == 1


def _is_ip_address(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email address spans. Matching the domain first avoids trying every character as a local-part start."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans. Any group of four may be the last, as the match can include a trailing uppercase word."""
    for match in re.finditer(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", text
    ):
        space_offsets = [
            match.start() + offset
            for offset, character in enumerate(match[0])
            if character == " "
        ]
        yield from (
            (match.start(), end) for end in [match.end(), *reversed(space_offsets)]
        )


BASE_DETECTORS = (
    Detector(
        "email",
        _find_email_addresses,
        bool,
        0.7,
        "contact email mail mailto reply write",
    ),
    Detector(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip_address,
        0.6,
        "address client host ip login server",
    ),
    Detector(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        partial(passes_luhn, lengths=range(14, 20)),
        0.7,
        "amex card carte credit debit karte mastercard payment tarjeta visa",
    ),
    Detector(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda number: 10 <= len(_extract_digits(number)) <= 15,
        0.6,
        "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    ),
)

SCORED_DETECTORS = (
    Detector(
        "iban",
        _find_ibans,
        passes_mod97,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Detector(
        "short_card",
        _make_regex_finder(r"4(?<![\w.-].)[0-9]{12}\b"),
        partial(passes_luhn, lengths=range(13, 14)),
        0.4,
        "card credit debit payment visa",
    ),
    Detector(
        "ssn",
        _make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Detector(
        "local_phone",
        _make_regex_finder(
            r"[(2-9](?<![\w.-].)(?:(?<=\()[2-9][0-9]{2}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        bool,
        0.3,
        "call cell fax mobile phone tel telephone",
    ),
)

BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)


def _find_validated_spans(detector: Detector, text: str) -> Iterator[Span]:
    for start, end in detector.propose(text):
        if detector.confirm(text[start:end]):
            context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
            words = set(_CONTEXT_WORD.findall(context.lower()))
            evidence = bool(words.intersection(detector.context_words.split())) - bool(
                words & _NEGATIVE_CONTEXT_WORDS
            )
            yield Span(
                detector.kind,
                start,
                end,
                round(min(1.0, detector.score + CONTEXT_WEIGHT * evidence), 2),
            )


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return PII spans sorted by start, then detector order. Spans of scored kinds are skipped if fully covered."""
    spans, covered = [], bytearray(len(text))
    for detector in BASE_DETECTORS + SCORED_DETECTORS:
        for span in _find_validated_spans(detector, text):
            if span.kind in BASE_KINDS or (
                span.score >= min_score and 0 in covered[span.start : span.end]
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: span.start)


def _may_contain_pii(data: bytes) -> bool:
    return any(trigger in data for trigger in _TRIGGERS)


def pii_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Apply `find_spans` to a text column, returning an array of structs (empty for null input)."""

    def detect_spans(data: bytes) -> list[Span]:
        return (
            find_spans(data.decode(errors="replace"), min_score)
            if _may_contain_pii(data)
            else []
        )

    return elementwise_udf(
        detect_spans, "array<struct<kind string, start int, end int, score double>>"
    )(utf8_bytes(text))


def find_pii(docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Set the `spans` column to the PII detected in each row's `text`.

    Null and empty texts have no spans. Spans of different kinds may overlap. Rows are processed independently,
    duplicates and other columns are preserved, and empty input produces empty output.
    """
    return docs_df.withColumn("spans", pii_spans(F.col("text"), min_score))


def redact_pii(docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace the `find_pii` spans in `text` with tags such as `[EMAIL]`. Overlapping spans share the first tag."""

    def redact_text(data: bytes | None) -> str | None:
        if data is None:
            return None
        text = data.decode(errors="replace")
        segments = []
        cursor = 0
        for span in find_spans(text, min_score) if _may_contain_pii(data) else []:
            if span.start >= cursor:
                segments += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*segments, text[cursor:]])

    return docs_df.withColumn(
        "text", elementwise_udf(redact_text, "string")(F.col("text").cast("binary"))
    )
