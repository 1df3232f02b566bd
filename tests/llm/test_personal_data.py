"""All addresses, account numbers and phone numbers in these tests are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col

from reelmart.llm import queries
from reelmart.llm.personal_data import (
    BASE_DETECTORS,
    DETECTORS,
    detect_pii_spans,
    redact,
)
from reelmart.llm.tables import read_table
from tests.compare import assert_same_rows, get_query_plan, rows
from tests.llm.corpus import documents, append_clashing_values, edge_case_rows

CARD = "4111 1111-1111 1111"
PHONE = "+1 555 010 0199"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, detectors=DETECTORS) -> list[list[tuple]]:
    spans_df = documents(spark, enumerate(texts)).select(
        detect_pii_spans(col("text"), detectors)
    )
    return [[tuple(span.values()) for span in spans] for [spans] in rows(spans_df)]


def test_base_detectors_match_reference_regexes(spark):
    rng = random.Random(5)
    parts = [
        *"a.@+- (_😀\n019",
        "255",
        "256",
        "0007",
        "1.2.",
        ".3.4",
        "@b.c",
        CARD,
        PHONE,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = detect_spans(spark, [None, *texts], BASE_DETECTORS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(brute_force, [None, *texts])
    )
    assert {span[0] for spans in actual for span in spans} == REFERENCE_DETECTORS.keys()


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 80)],
        "GB82 WEST 1234 5698 7654 33": [],
        f"{CARD} ": [("card", 0, 19, 80)],
        f"{CARD} is my Visa": [("card", 0, 19, 100)],
        f"order {CARD}": [("card", 6, 25, 60)],
        CARD.replace("4", "5"): [],
        "(555) 010-0199": [],
        "Call (555) 010-0199": [("national_phone", 5, 19, 60)],
        "call +1 (555) 010-0199": [("phone", 5, 22, 100)],
        "078-05-1120": [("ssn", 0, 11, 50)],
        "part 078-05-1120": [],
        "ssn 000-05-1120": [],
    }
    assert dict(zip(cases, detect_spans(spark, cases))) == cases


def test_handles_long_runs_and_many_matches(spark):
    texts = ["a" * 500_000, "1" * 500_000, "1 " * 250_000, "a@b" + ".c" * 200_000]
    actual = detect_spans(spark, [*texts, "a@b.c " * 30_000])
    assert list(map(len, actual)) == [0, 0, 0, 1, 30_000]
    assert actual[-1][-1][1:3] == (179_994, 179_999)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    input_rows = [(1, "😀 a@10.0.0.1, b@example.com"), *edge_case_rows(2)]
    expected = [(1, "😀 #, #"), *edge_case_rows(2)]
    assert_same_rows(
        redact(documents(spark, input_rows), "#"), append_clashing_values(expected)
    )
    assert redact(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_without_shuffle_or_python_udf(spark, sample_dir):
    expected = []
    for doc_id, text in rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    ):
        spans = brute_force(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert not re.search("Exchange|Python", get_query_plan(result_df))
    assert_same_rows(result_df, expected)
