"""Test PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

from tallyspark.llm import pii
from tests.llm.conftest import EDGE_CASE_TEXTS


def is_card_number(match, digits):
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(term // 10 + term % 10 for term in terms) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
}


def compute_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark, documents, sample_dir, tmp_path):
    rng = random.Random(1)
    parts = [
        *"a_@@...- +(1",
        "b.c",
        "255",
        "256",
        "007",
        "10.2",
        "4111111111111111",
        "\U0001f600",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=40)) for _ in range(1500)]
    edge_cases = [
        "a@b.c_d@e.f",
        "999.1.2.3.4.5.6.7",
        "0000000000001.2.3.4",
        "+123456789@a.b",
    ]
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *edge_cases, *fuzz_texts, *[doc.text for doc in sample]]
        )
    ]
    documents([*rows, (None, "x@y.z"), rows[11]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = pii.personal_data_report(spark, str(tmp_path)).collect()
    texts_by_id = dict(rows) | {None: "x@y.z"}
    assert len(report) == len(rows) + 2
    for row in report:
        spans = compute_expected_spans(texts_by_id[row.doc_id])
        counts, entries = Counter(span[0] for span in spans), [
            "%s:%d:%d" % span for span in spans
        ]
        assert list(row[1:5]) == [counts[kind] for kind in REFERENCE_PII_RULES]
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert [
            e for e in row.spans.split(",") if e.split(":")[0] in REFERENCE_PII_RULES
        ] == entries


def test_redaction_uses_checksums_and_context(documents):
    key = "9f8b7c6d5e4f3a2b1c0d9e8f7a6b5c4d"
    redactions = {
        "﻿\U0001f600 a@b.example﻿ \xe9": "﻿\U0001f600 [EMAIL]﻿ \xe9",
        "GB82 WEST 1234 5698 7654 32 and DE89370400440532013000.": "[IBAN] and [IBAN].",
        "4111 1111 1111 1111, 4111 1111 1111 1112": "[CARD], 4111 1111 1111 1112",
        "user@192.0.2.1 or 2001:db8::1": "[EMAIL] or [IPV6]",
        "Call (202) 555-0143 or +1 (202) 555-0143": "Call [NATIONAL_PHONE] or [PHONE]",
        "routing 123456780, 123456781": "routing [ROUTING_NUMBER], 123456781",
        "123-45-6789 but 000-45-6789": "[SSN] but 000-45-6789",
        f'api_key = "{key}"': 'api_key = "[SECRET]"',
    }
    unchanged = [
        *[
            *EDGE_CASE_TEXTS,
            "DE88370400440532013000",
            "(202) 555-0143",
            "123456780",
            f"commit {key}",
        ],
        *[
            "order 123-45-6789",
            "at 12:30:45",
            "std::abs",
            "the key internationalization-framework",
        ],
    ]
    expected = [*redactions.values(), *unchanged]
    result = pii.redact_personal_data(documents(enumerate([*redactions, *unchanged])))
    assert [row.text for row in sorted(result.collect())] == expected


def test_context_adjusts_confidence_score(documents):
    texts = ["server 192.0.2.1", "192.0.2.1", "observer 192.0.2.1", "version 192.0.2.1"]
    result = sorted(pii.find_personal_data(documents(enumerate(texts))).collect())
    assert [row.pii_spans[0].score for row in result] == [100, 70, 70, 50]
    strict = sorted(
        pii.find_personal_data(documents(enumerate(texts)), min_score=60).collect()
    )
    assert [len(row.pii_spans) for row in strict] == [1, 1, 1, 0]


def test_handles_long_character_runs_and_many_spans(documents):
    runs = ["a" * 500_000, "1" * 500_000, "1 " * 250_000, "+1" + "(" * 500_000]
    texts = [*runs, "a@b" + ".c" * 100_000, "\xe9 a@b.c " * 20_000]
    redacted = pii.redact_personal_data(documents(enumerate(texts)))
    result = sorted(redacted.drop("pii_spans").collect())
    assert [row.text for row in result] == [*runs, "[EMAIL]", "\xe9 [EMAIL] " * 20_000]


def test_empty_table_and_extra_columns(documents, assert_columns_pass_through):
    assert pii.redact_personal_data(documents([])).collect() == []
    assert_columns_pass_through(
        pii.redact_personal_data, documents([(1, "a@b.c")]), ["pii_spans"]
    )
