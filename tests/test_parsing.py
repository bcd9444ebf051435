"""Test order feed and archive parsing. All raw input is synthetic, and much of it is deliberately malformed."""

import hashlib
import json
import random

import pytest

from tests.support import DAY, NEXT_DAY, at, table, values, write_tables
from tradebook.operators.audits import audit_manifests, fingerprint_folders
from tradebook.plans.orders.jobs import ingest_order_feed
from tradebook.sources.archive import (
    read_dataset_with_errors,
    read_dataset,
    scan_day_folders,
)
from tradebook.sources.order_feed import parse_order_feed

LINES_BY_STATUS = {
    "OK": [
        "{}",
        ' {"qty":null,"limit_px":null,"ts_created":null}\r',
        '{"qty":-9223372036854775808,"limit_px":7}',
        '{"limit_px":1e-3,"QTY":"x","more":{"qty":"x"}}',
        '{"ts_created":"2024-02-29T23:59:59.123456"}',
        '{"note":1,"note":2,"_seal":[]}',
        json.dumps({"note": '"]é\\' * 20_000}),
    ],
    "BAD_JSON": [
        "",
        " ",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{},1]",
        "{}]",
        "{'a':1}",
        '{"a":1,}',
    ]
    + [
        '{"limit_px":NaN}',
        '{"qty":01}',
        '{"a":"\t"}',
        "{a:1}",
        "{} // note",
        '{}],"items":[{},{}',
    ],
    "BAD_NUMBER": [
        '{"qty":1.0}',
        '{"qty":1e2}',
        '{"qty":"1"}',
        '{"qty":true}',
        '{"qty":[]}',
        '{"qty":""}',
    ]
    + [
        '{"qty":9223372036854775808}',
        '{"limit_px":"NaN"}',
        '{"limit_px":{}}',
        '{"qty":0.5,"ts_created":"x"}',
    ],
    "BAD_TIME": [
        json.dumps({"ts_created": text})
        for text in [
            "",
            5,
            "2025-01-02",
            "2025-01-02 10:00:00",
            "2025-02-29T10:00:00",
            "2025-01-02T24:00:00",
        ]
        + [
            "2025-01-02T10:00:60",
            "2025-01-02T10:00:00Z",
            "2025-01-02T10:00:00.",
            "2025-01-02T10:00:00.1234567",
        ]
        + ["2025-01-02T10:00:00\n"]
    ],
}


def test_status_reports_first_error_per_line(spark):
    cases = [
        (line, status) for status, lines in LINES_BY_STATUS.items() for line in lines
    ]
    parsed = parse_order_feed(
        table(spark, "order_feed", [{"raw_line": line} for line, _ in cases])
    )
    assert (
        list(zip((line for line, _ in cases), values(parsed, "status", by="seq")))
        == cases
    )


def test_json_validation_matches_strict_parser_on_fuzzed_lines(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, lines = random.Random(0), []
    for _ in range(5000):
        characters = list(
            '{"symbol":"A\\u00e9\\"","qty":-10,"limit_px":1.5e1,"side":[true,{}],"note":{"a":["\\n",null,0]}}'
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 2)] = rng.choices(
                '{}[],:"\\ \t01.e-x', k=rng.randint(0, 2)
            )
        lines.append("".join(characters))
    statuses = values(
        parse_order_feed(table(spark, "order_feed", [{"raw_line": x} for x in lines])),
        "status",
        by="seq",
    )
    assert [
        line
        for line, status in zip(lines, statuses)
        if is_json_object(line) == (status == "BAD_JSON")
    ] == []


def test_rejects_invalid_or_malformed_batch_dates(spark):
    invalid_dates = [
        None,
        "",
        "2025-02-29",
        "2025-1-02",
        "20250102",
        " 2025-01-02",
        "2025-01-02\n",
        "0000-01-01",
        "２０２５-01-02",
    ]
    feed = table(
        spark,
        "order_feed",
        [{"raw_line": '{"qty":"x"}', "batch_date": text} for text in invalid_dates],
    )
    assert values(parse_order_feed(feed), "status") == ["BAD_DATE"] * len(invalid_dates)


def test_ingestion_writes_typed_rows_and_quarantines_raw_invalid_lines(spark, tmp_path):
    valid_line = '{"side":" buy","qty":3000000000,"limit_px":0.30000000000000004,"ts_created":"2025-01-02T10:00:00.5"}'
    data_dir = write_tables(
        tmp_path / "data",
        order_feed=[{"raw_line": valid_line}, {"raw_line": valid_line[:-1]}],
    )
    ingest_order_feed(spark, data_dir, f"{tmp_path}/out")
    orders = spark.read.parquet(f"{tmp_path}/out/orders/trade_date={DAY}")
    expected = (" buy", 3_000_000_000, 0.1 + 0.2, at("10:00:00.500"))
    assert values(orders, "side", "qty", "limit_px", "ts_created") == [expected]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert values(quarantine, "seq", "status", "raw_line") == [
        (2, "BAD_JSON", valid_line[:-1])
    ]


@pytest.fixture
def on_disk(tmp_path) -> str:
    def make_manifest(day, n_rows: int) -> str:
        return json.dumps(
            {
                "trade_date": str(day),
                "rows": {"orders": 0, "trades": n_rows, "positions": n_rows, "pnl": 0},
            }
        )

    empty_files = {
        "orders.jsonl": "",
        "trades.jsonl": "",
        "positions.csv": "\n",
        "pnl.csv": "desk_id\n",
    }
    folders = {
        f"book_id=7/run_no=2/{DAY}": {
            **empty_files,
            "trades.jsonl": '{"symbol":"é","qty_exec":5}\r\n\n{"symbol":\n{"symbol":"B","qty_exec":"five"}',
            "positions.csv": "shares,symbol\r\n5,é\r\n1,2,3\r\n5.5,\r\n",
            "meta.json": make_manifest(DAY, 3),
        },
        str(NEXT_DAY): {**empty_files, "meta.json": make_manifest(NEXT_DAY, 0)},
        "old copy+100%": {"trades.jsonl": "{}", "orders.jsonl": ""},
    }
    for folder, contents in folders.items():
        (tmp_path / folder).mkdir(parents=True)
        for name, text in contents.items():
            (tmp_path / folder / name).write_bytes(text.encode())
    return str(tmp_path)


def test_reads_day_folders_as_typed_tables(spark, on_disk):
    trades = read_dataset(on_disk, "trades")
    assert values(
        trades,
        "book_id",
        "run_no",
        "trade_date",
        "line_no",
        "symbol",
        "qty_exec",
        by="line_no",
    ) == [
        (7, 2, DAY, 1, "é", 5),
        (7, 2, DAY, 4, "B", None),
    ]
    positions = read_dataset(on_disk, "positions", end=DAY)
    assert values(positions, "symbol", "shares", "cost_basis", by="line_no") == [
        ("é", 5, None),
        (None, None, None),
    ]
    assert read_dataset(on_disk, "trades", start=NEXT_DAY).isEmpty()
    with pytest.raises(ValueError, match="dataset"):
        read_dataset(on_disk, "fills")


def test_reports_invalid_folder_names_and_malformed_lines(spark, on_disk):
    files = scan_day_folders(spark, on_disk)
    for dataset, malformed_line in (("trades", '{"symbol":'), ("positions", "1,2,3")):
        assert values(
            read_dataset_with_errors(files, dataset)[1],
            "problem",
            "folder_name",
            "line_text",
            by="problem",
        ) == [
            ("BAD_NAME", "old copy+100%", None),
            ("BROKEN_LINE", str(DAY), malformed_line),
        ]


def test_empty_files_are_not_reported_as_missing(spark, on_disk):
    files = scan_day_folders(spark, on_disk)
    assert files.count() == 12
    assert values(audit_manifests(files), "status", by="folder_name") == [
        "OK",
        "OK",
        "BAD_NAME",
    ]


def test_folder_digest_handles_large_file_counts(spark):
    names = [f"{i:05d}" for i in range(12_000)]
    files = table(
        spark,
        "day_files",
        [{"file_name": name, "file_text": "é"} for name in [*names[::-1], "meta.json"]],
    )
    expected = hashlib.sha256(
        "".join(name + "é" for name in names).encode()
    ).hexdigest()
    assert values(fingerprint_folders(files), "n_files", "digest") == [
        (len(names), expected)
    ]
