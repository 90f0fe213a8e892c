"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from connsift.llm.personal_data import CORE_RECOGNIZERS, find_personal_data, redact
from tests.llm.texts import collect_sorted, get_physical_plan, create_documents_df

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def collect_pii_spans(spark, texts, **options):
    rows = collect_sorted(
        find_personal_data(create_documents_df(spark, texts), **options)
    )
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.pii_spans
        ]
        for row in rows
    ]


def test_core_recognizers_match_reference_rules(spark):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        ".",
        "1",
        "25",
        "256",
        "0007",
        "1.2",
        " ",
        "-",
        "+1",
        "(",
        "é😀",
        "\n",
        CARD_NUMBER,
    ]
    fragments += ["+44 20 7946 0000", "10.0.0.1", " order "]
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 12, 40, 900])))
        for _ in range(200)
    ]
    rows = collect_sorted(
        find_personal_data(
            create_documents_df(spark, texts), recognizers=CORE_RECOGNIZERS
        )
    )
    for text, row in zip(texts, rows, strict=True):
        assert [(span.kind, span.start, span.end) for span in row.pii_spans] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    assert {
        span.kind for row in rows for span in row.pii_spans
    } == REFERENCE_RULES.keys()


def test_validates_iban_and_card_checksums(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32",
        "GB83 WEST 1234 5698 7654 32",
        CARD_NUMBER,
        "4111 1111 1111 1112",
    ]
    assert collect_pii_spans(spark, texts) == [
        [("iban", texts[0], 0.8)],
        [],
        [("card", CARD_NUMBER, 0.8)],
        [],
    ]


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "Her SSN is 219-09-9999",
        "part 219-09-9999",
        "call (212) 555-0100",
        "(212) 555-0100",
    ]
    texts += ["client 192.0.2.7", "version 1.2.3.4", "ssn" + " x" * 30 + " 219-09-9999"]
    assert collect_pii_spans(spark, texts) == [
        [("ssn", "219-09-9999", 0.6)],
        [],
        [("local_phone", "(212) 555-0100", 0.6)],
        [],
        [("ip", "192.0.2.7", 1.0)],
        [("ip", "1.2.3.4", 0.5)],
        [],
    ]


def test_redact_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    texts = [
        "😀 a@192.0.2.7.example, é password=abc12345",
        f"{CARD_NUMBER}!",
        "clean",
        "clean",
        "",
        None,
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"n_chars": lit(-1), "_spans": lit(1), "_text": lit("x")}
    )
    rows = collect_sorted(redact(docs_df, length="n_chars"))
    assert [row.text for row in rows] == [
        "😀 [EMAIL], é [CREDENTIAL]",
        "[CARD]!",
        *texts[2:],
    ]
    assert [row.n_chars for row in rows] == [25, 7, -1, -1, -1, -1]
    assert rows[2:] == collect_sorted(docs_df)[2:]


def test_redact_handles_long_repetitive_texts_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.c 12 " * 20_000,
    ]
    rows = collect_sorted(redact(create_documents_df(spark, texts)))
    assert [row.text for row in rows] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] 12 " * 20_000,
    ]


def test_handles_empty_input_and_avoids_python_udfs_and_shuffle(spark):
    result_df = find_personal_data(
        redact(spark.range(0).selectExpr("string(id) AS text", "1 AS pii_spans"))
    )
    assert result_df.collect() == [] and result_df.columns == ["text", "pii_spans"]
    assert not re.search("Exchange|Python", get_physical_plan(result_df))
