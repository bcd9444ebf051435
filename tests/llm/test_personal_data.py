"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    SCHEMA,
    documents,
    filled,
    to_sorted_tuples,
    make_edge_case_rows,
    stored,
)
from tradebook.llm.jobs import report_personal_data
from tradebook.llm.personal_data import find_personal_data, fit_span_model
from tradebook.llm.personal_examples import generate_synthetic_annotations


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


STRICT_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_report(row: dict) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(STRICT_PATTERNS.items())
        for match in re.finditer(pattern, row["text"] or "")
        if is_valid(match[0])
    )
    digest = hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
    return (
        row["doc_id"],
        *(sum(span[1] == rank for span in spans) for rank in range(4)),
        digest,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_annotations(spark))


def test_strict_spans_match_reference_regexes(spark, tiny_data, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a@._ -😀\n",
        "b.c",
        "+1",
        "(0)",
        "255.",
        "256.",
        "007.",
        "4111",
        "1111",
        "0000",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *fuzz_texts,
        *(row["text"] for row in stored(tiny_data)),
    ]
    rows = filled([*texts, *make_edge_case_rows()])
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")
    result = report_personal_data(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(row[:6] for row in result) == to_sorted_tuples(
        map(plain_report, rows)
    )
    assert all(row.spans.count(":") >= 2 * sum(row[1:5]) for row in result)


def test_redacts_based_on_format_and_context(spark, model):
    cases = {
        "Write 😀 jo [at] example [dot] org today": "Write 😀 [EMAIL] today",
        "Try (415) 555-0132 or jo@example.com.": "Try [PHONE] or [EMAIL].",
        "+1 (605) 555-0105 4111111111111111 follow": "[PHONE] [CARD] follow",
        "My phone is 4155550132.": "My phone is [PHONE].",
        "My order no. 4155550132.": "My order no. 4155550132.",
        "SSN: 000-12-3456": "SSN: [SSN]",
        "From 2001:db8:85a3::7334 at 12:30:45": "From [IP] at 12:30:45",
        "It was 4111111111111112 in all": "It was 4111111111111112 in all",
        "": "",
        None: None,
    }
    result = find_personal_data(documents(spark, list(cases)), model).collect()
    assert [row.redacted for row in result] == list(cases.values())


def test_high_recall_and_precision_on_unseen_examples(spark, model):
    examples = generate_synthetic_annotations(spark, 1500, seed=1).collect()
    result = find_personal_data(
        documents(spark, [row.text for row in examples]), model
    ).collect()
    true_spans = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    detected_spans = {
        (row.doc_id, *span[:3]): span.strict for row in result for span in row.spans
    }
    model_spans = {span for span, strict in detected_spans.items() if not strict}
    assert len(true_spans & set(detected_spans)) >= 0.97 * len(true_spans)
    assert len(model_spans & true_spans) >= 0.97 * len(model_spans) > 200


def test_handles_long_runs_and_many_spans(spark, model):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@y" + ".z" * 50_000,
        "jo@example.com " * 5000,
    ]
    result = find_personal_data(documents(spark, texts), model).collect()
    assert [len(row.spans) for row in result] == [0, 0, 1, 5000]
    assert result[3].redacted == "[EMAIL] " * 5000


def test_empty_input_returns_no_rows_and_fit_raises(spark, model):
    assert find_personal_data(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(
            spark.createDataFrame(
                [], "text string, spans array<struct<kind:string,start:int,end:int>>"
            )
        )
