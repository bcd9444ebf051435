import re
from collections import Counter

from tests.llm.corpus import (
    documents,
    filled,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    stored,
    split_words,
)
from tradebook.llm.jobs import check_quality_rules
from tradebook.llm.quality_rules import apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measured(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    metrics = [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    ]
    return (
        row["doc_id"],
        *metrics,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_edge_case_metrics_match_reference_implementation(spark):
    rows = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\n \n \nx\r\ny <&>",
        "a b\tc a\nb c",
        *make_edge_case_rows(),
    ]
    result = apply_quality_rules(documents(spark, rows)).select(
        "document.doc_id", *METRIC_COLUMNS
    )
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(
        map(measured, filled(rows))
    )


def test_removes_only_failing_lines(spark):
    first_line = generate_text(1, 27)
    second_line = generate_text(2, 27)
    failing_lines = [
        "Home | News | Shop",
        "» Read more",
        "© Acme. All rights reserved.",
        "no end here",
        "Wow!!! $$$.",
    ]
    text = "\n".join(
        [
            failing_lines[0],
            first_line,
            "",
            *failing_lines[1:],
            "",
            second_line,
            first_line,
        ]
    )
    row = apply_quality_rules(documents(spark, [text])).first()
    assert row.clean_text == f"{first_line}\n\n\n{second_line}"
    assert row.removed.asDict() == {
        "navigation": 2,
        "boilerplate": 1,
        "punctuation": 2,
        "repeated": 1,
    }
    assert row.lost_share == (len(text) - len(row.clean_text)) / len(text)


def test_rejects_documents_that_fail_base_rules_or_lose_too_much_text(spark):
    body = generate_text(3, 60)
    menu = " | ".join(split_words(generate_text(4, 90)))
    result = apply_quality_rules(
        documents(
            spark,
            [body, f"{body}\nMenu", f"{body}\n{menu}", generate_text(5, 49), None],
        )
    )
    assert [(row.base_failed, row.kept) for row in result.collect()] == [
        (False, True),
        (False, True),
        (False, False),
        (True, False),
        (True, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_job_matches_reference_metrics_and_quality_labels(spark, small_data):
    result = {
        row.doc_id: row for row in check_quality_rules(spark, small_data).collect()
    }
    assert to_sorted_tuples(row[:7] for row in result.values()) == to_sorted_tuples(
        map(measured, stored(small_data))
    )
    labelled_rows = [
        (result[row["doc_id"]], row["quality"]) for row in stored(small_data, "labels")
    ]
    is_correct = [
        row.kept == bool(quality)
        for row, quality in labelled_rows
        if not row.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
