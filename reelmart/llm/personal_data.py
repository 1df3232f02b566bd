"""Detect and redact PII using regex matching, checksum validation and context-based scoring.

Detection is a single column expression over the text and needs no shuffle. Each PII type is matched
independently, using leftmost non-overlapping matches. Matches that fail validation are dropped and
not retried. Spans of different types may overlap. Null text has no spans, and other columns do not
affect detection.

Texts are scanned in full regardless of length. Duplicate rows each get their own spans, and empty
input produces an empty result.
"""

import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from reelmart.llm import arrays
from reelmart.llm.arrays import bind_once
from reelmart.operators.rows import make_struct

# Confidence scores are on a 0-100 scale.
MIN_SCORE = 50
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20
CONTEXT_CHARS = 40

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build invoice isbn order part release serial sku tracking version"
)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one PII type.

    Matches validated by `confirm` get the base `score`, plus a bonus near a `context` word. Every
    match contains at least one character from `signs`, so texts with none of them are skipped.
    """

    kind: str
    pattern: str
    score: int
    context: str
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    signs: str = string.digits


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 7064 checksum of an IBAN made up of uppercase letters and digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_ip_address(match: Column) -> Column:
    return ~match.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return (length(iban) >= 15) & passes_mod_97(iban)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching time
# linear and stack depth constant on long alphanumeric runs. These detectors' base scores are high
# enough that the context penalty cannot filter out their matches.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        90,
        "contact correo courriel email mail",
        signs="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        70,
        "address host ip server",
        _is_ip_address,
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", 80, _CARD_WORDS, _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", 70, _PHONE_WORDS, _is_phone),
)

DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        80,
        "account bank compte cuenta iban konto",
        _is_iban,
    ),
    Detector(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        50,
        "security social ssn taxpayer",
        _is_issued_ssn,
    ),
    Detector(
        "national_phone",
        r"[(0-9](?<![\w+.()-].)(?<![0-9)] .)(?:[ ().-]{0,2}[0-9])++",
        30,
        _PHONE_WORDS,
        lambda match: length(_extract_digits(match)).between(9, 12)
        & ~match.rlike(r"^(\d+\.){3}\d+$"),
    ),
)


def detect_pii_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS, min_score: int = MIN_SCORE
) -> Column:
    """Return an array of PII spans with `kind`, `start`, `end` and `score`.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start
    offset, then by detector order.
    """

    def run_detectors(bound_text: Column, trigger_chars: str) -> Column:
        span_arrays = [
            _find_candidate_spans(bound_text, detector, rank)
            for rank, detector in enumerate(detectors)
            if detector.signs == trigger_chars
        ]
        has_trigger_char = reduce(operator.or_, map(bound_text.contains, trigger_chars))
        return when(has_trigger_char, concat(*span_arrays)).otherwise(array())

    trigger_sets = sorted({detector.signs for detector in detectors})
    candidate_spans = bind_once(
        text,
        lambda bound_text: concat(
            *[
                run_detectors(bound_text, trigger_chars)
                for trigger_chars in trigger_sets
            ]
        ),
    )
    accepted_spans = F.filter(candidate_spans, lambda span: span.score >= min_score)
    return transform(
        sort_array(accepted_spans),
        lambda span: make_struct(
            kind=span.kind, start=span.start, end=span.end, score=span.score
        ),
    )


def redact(
    documents: DataFrame,
    mask: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each merged PII span in `text` with a single `mask`. Null text stays null."""
    text = col("text")

    def apply_mask(spans: Column) -> Column:
        unmasked_chars = arrays.split_around_spans(split(text, ""), spans)
        segments = transform(
            unmasked_chars, lambda characters: array_join(characters, "")
        )
        return when(size(spans) > 0, array_join(segments, mask)).otherwise(text)

    spans = arrays.merge_overlapping_spans(detect_pii_spans(text, detectors, min_score))
    return documents.withColumn("text", bind_once(spans, apply_mask))


def _find_candidate_spans(text: Column, detector: Detector, rank: int) -> Column:
    """Return a span for every regex match, with a null score if the match fails validation.

    Both the offsets and the context words are derived from the gaps between matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            return make_struct(
                start=end - length(matches[i]),
                rank=lit(rank),
                end=end,
                kind=lit(detector.kind),
                score=when(detector.confirm(matches[i]), _score(detector, context)),
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(arrays.prefix_scan(offset_deltas, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = bind_once(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _score(detector: Detector, context: Column) -> Column:
    def contains_any(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(keywords.split())})\b").cast("int")

    bonus = CONTEXT_BONUS * contains_any(detector.context)
    penalty = CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return least(detector.score + bonus - penalty, lit(100))
