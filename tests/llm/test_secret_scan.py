"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import (
    SCHEMA,
    documents,
    filled,
    to_sorted_tuples,
    make_edge_case_rows,
    stored,
)
from tradebook.llm.jobs import report_secrets
from tradebook.llm.secret_scan import scan_secrets

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def plain_report(row: dict) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(BASE_PATTERNS.items())
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[1]) >= min_length
    )
    digest = hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
    return (
        row["doc_id"],
        *(sum(span[1] == rank for span in spans) for rank in range(3)),
        digest,
    )


def test_base_spans_match_reference_regexes(spark, tiny_data, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "QQQQ7777",
        "0a1b2c3d4e5f",
        "x",
        "😀",
        "\n",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    rows = filled(
        [
            "f" * 300_000,
            *fuzz_texts,
            *(row["text"] for row in stored(tiny_data)),
            *make_edge_case_rows(),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")
    result = report_secrets(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(row[:5] for row in result) == to_sorted_tuples(
        map(plain_report, rows)
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_url = "db://app:Zk4madeUp9Qw@host"
    private_url = "db://app:Vr7madeUp2Lx@host"
    rows = [
        *(
            {
                "source": f"owner{i % 50}",
                "text": f"token = 'Tq8madeUp3Zr' {example_url}",
            }
            for i in range(600)
        ),
        *(
            {
                "doc_id": doc_id,
                "source": None,
                "text": f"secret: Hn5madeUp6Yb {private_url}",
            }
            for doc_id in (700, 701, 701)
        ),
        {"doc_id": 800, "text": "password=your_password_here"},
    ]
    result = scan_secrets(documents(spark, rows)).collect()
    findings_by_doc = {
        row.doc_id: [
            (finding.kind, finding.n_owners, finding.n_repositories, finding.verdict)
            for finding in row.findings
        ]
        for row in result
    }
    assert len(result) == len(rows) and "madeUp" not in repr(result)
    assert findings_by_doc[0] == [("assign", 50, 600, "example")]
    assert findings_by_doc[701] == [("assign", 1, 2, "live"), ("url", 1, 2, "live")]
    assert findings_by_doc[800] == [("assign", 1, 1, "placeholder")]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
