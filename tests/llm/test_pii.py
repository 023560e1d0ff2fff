"""Test PII detection against a Python regex reference. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from daybook.llm.pii import BASE_RECOGNIZERS, detect_pii
from daybook.llm.queries import personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_columns


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_for_pii(spark, texts, **options):
    return sorted(
        detect_pii(documents(spark, list(enumerate(texts))), **options).collect()
    )


def test_spans_match_reference_on_fuzzed_input(spark):
    rng = random.Random(0)
    fragments = [
        *"@.- +()_\n07é\U0001f334",
        "a@b.c",
        "x",
        "255",
        "256",
        "1.2.3.4",
        "0000009.",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
        "0" * 14,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + [text for _, text in EDGE_CASE_ROWS]
    actual = scan_for_pii(spark, texts, recognizers=BASE_RECOGNIZERS)
    assert [[span[:3] for span in row.spans] for row in actual] == list(
        map(plain_spans, texts)
    )


def test_handles_pathological_input_and_thousands_of_matches_per_document(spark):
    dense_text = "\U0001f334 a@b.example 10.0.0.1 " * 1500
    long_runs = [
        "7" * 500_000,
        "1-" * 250_000,
        "a" * 500_000 + "@",
        "+1" + " " * 500_000,
        "a@" + "b." * 250_000,
    ]
    actual = [
        [span[:3] for span in row.spans]
        for row in scan_for_pii(spark, [dense_text, *long_runs])
    ]
    assert actual == [plain_spans(dense_text), [], [], [], [], [("email", 0, 500_001)]]


def test_additional_recognizers_use_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32, thanks": "pay <iban>, thanks",
        "pay GB83WEST12345698765433": "pay GB83WEST12345698765433",
        "my SSN is 078-05-1120": "my SSN is <ssn>",
        "my SSN is 666-05-1120": "my SSN is 666-05-1120",
        "part 078-05-1120": "part 078-05-1120",
        "Call (555) 010-0199 now": "Call <local_number> now",
        "call about order 555-010-0199": "call about order 555-010-0199",
        "call +1 (555) 010-0199": "call <phone>",
        "10.0.0.1@host.example!": "<email>!",
    }
    assert [row.masked for row in scan_for_pii(spark, expected)] == list(
        expected.values()
    )


def test_context_adjusts_score_without_dropping_base_spans(spark):
    actual = scan_for_pii(
        spark, ["version 1.2.3.4", "see 1.2.3.4", "1.2.3.4 is the server"]
    )
    assert [row.spans[0].score for row in actual] == [0.5, 0.7, 1.0]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_returns_one_row_per_edge_case_row(spark, rows):
    actual = detect_pii(documents(spark, rows)).collect()
    assert sorted(row.masked for row in actual) == sorted(
        text or "" for _, text in rows
    )


def test_sample_corpus_scan_matches_reference_without_python_udfs(spark, sample_dir):
    texts = dict(read_sample_columns(sample_dir, "documents", "doc_id", "text"))
    result_df = personal_data(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = result_df.collect()
    assert len(actual) == len(texts) and all(
        any(row[f"n_{pii_type}"] for row in actual) for pii_type in REFERENCE_PII_RULES
    )
    for row in actual:
        spans = plain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{pii_type}"] for pii_type in REFERENCE_PII_RULES] == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PII_RULES
        ]
        assert row.base_sha256 == sha256(
            ",".join(serialized_spans).encode()
        ).hexdigest() and set(serialized_spans) <= set(row.spans.split(","))
