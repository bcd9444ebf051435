import json

import pytest
from pyspark.sql.functions import col, lit, lpad, raise_error, replace

from tests.support import (
    DAY,
    NEXT_DAY,
    at,
    sum_plan_metric,
    count_written_rows,
    table,
    values,
    write_tables,
)
from tradebook.operators.merges import (
    CURRENT_ORDERS_SCHEMA,
    PNL_HISTORY_SCHEMA,
    merge_orders,
    merge_runs,
)
from tradebook.operators.migration import MigratedArchive
from tradebook.plans.archive.jobs import migrate_archive
from tradebook.plans.books.jobs import book_incrementally
from tradebook.plans.orders.jobs import upsert_orders
from tradebook.sources.day_table import DayTable
from tradebook.sources.keyed_table import KeyedTable
from tradebook.sources.schemas import DATE, ORDERS_SCHEMA, TEXT, record


def test_loads_are_idempotent_and_atomic(spark, tmp_path):
    orders = table(spark, "client_orders", [{}, {"trade_date": NEXT_DAY}])
    target = DayTable(spark, tmp_path, ORDERS_SCHEMA)
    target.append("night/1", orders)
    with pytest.raises(Exception, match="lost"):
        target.replace(
            "night/2", orders.withColumn("qty", raise_error("lost").cast("long"))
        )

    reopened = DayTable(spark, tmp_path, ORDERS_SCHEMA)
    reopened.append("night/1", orders)
    assert reopened.loads == ["night/1"]
    assert values(reopened.read(), "seq", by="seq") == [1, 2]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    target = DayTable(spark, tmp_path, ORDERS_SCHEMA)
    target.append(
        "1",
        table(spark, "client_orders", [{}, {"trade_date": NEXT_DAY, "order_id": "p"}]),
    )
    next_day_files = target.read([NEXT_DAY]).inputFiles()
    target.merge("2", table(spark, "client_orders", [{"qty": 7}]), ["order_id"])
    assert values(target.read(), "qty", by="order_id") == [7, 100]
    assert target.read([NEXT_DAY]).inputFiles() == next_day_files
    assert [folder.rpartition("=")[2] for folder in target.obsolete_folders()] == [
        str(DAY)
    ]


def test_repeated_appends_trigger_partition_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tradebook.sources.day_table.MAX_FOLDERS_PER_DAY", 2)
    target = DayTable(spark, tmp_path, ORDERS_SCHEMA)
    for seq in range(5):
        target.append(str(seq), table(spark, "client_orders", [{"seq": seq}]))
        assert len(target.read().inputFiles()) <= 2
    assert values(target.read(), "seq", by="seq") == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("order", ["ab", "bab"])
def test_merge_keeps_latest_version_regardless_of_load_order(spark, tmp_path, order):
    loads = {
        "a": [{"seq": 1}, {"seq": 2}],
        "b": [{"seq": 5, "qty": None, "trade_date": NEXT_DAY}],
    }
    target = KeyedTable(spark, tmp_path, CURRENT_ORDERS_SCHEMA, ["order_id"])
    for load_id in order:
        merge_orders(target, load_id, table(spark, "client_orders", loads[load_id]))
    assert values(
        target.read(), "seq", "trade_date", "qty", "first_seq", "n_versions"
    ) == [(5, NEXT_DAY, None, 1, 3)]


def test_orders_without_an_id_are_quarantined_once(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", client_orders=[{}, {"order_id": None}])
    for _ in range(2):
        assert values(
            upsert_orders(spark, data_dir, f"{tmp_path}/out"), "n_versions"
        ) == [1]
    assert values(
        DayTable(spark, tmp_path / "out/quarantine", ORDERS_SCHEMA).read(), "seq"
    ) == [2]


def test_incremental_booking_processes_only_new_nightly_loads(spark, tmp_path):
    on_time = [{"seq": 5, "px_exec": 10.0}]
    late = [
        {
            "seq": 1,
            "side": "SELL",
            "qty_exec": 60,
            "px_exec": 12.0,
            "received_at": at("08:00", NEXT_DAY),
        }
    ] * 2
    book_incrementally(
        spark, write_tables(tmp_path / "one", desk_trades=on_time), f"{tmp_path}/out"
    )
    combined_dir = write_tables(tmp_path / "two", desk_trades=on_time + late)
    for _ in range(2):
        positions = book_incrementally(spark, combined_dir, f"{tmp_path}/out")
        assert [tuple(row) for row in positions.collect()] == [
            (DAY, "D", "A", 40, 10.0, 120.0, 2, NEXT_DAY)
        ]


def test_only_newer_completed_run_overwrites_partition(spark, tmp_path):
    history = DayTable(spark, tmp_path, PNL_HISTORY_SCHEMA)

    def merge_and_read(run_no: int, pnl_csv: str, manifest: str = "{}") -> list:
        files = [
            {"file_name": "pnl.csv", "file_text": pnl_csv},
            {"file_name": "meta.json", "file_text": manifest},
        ]
        merge_runs(
            history,
            str(len(history.loads)),
            table(spark, "day_files", [{"run_no": run_no, **f} for f in files]),
        )
        return values(
            history.read().dropna(subset="desk_id"), "desk_id", "cash", by="desk_id"
        )

    assert merge_and_read(1, "desk_id,cash\nX,1\nY,2\nX,3") == [("X", 3.0), ("Y", 2.0)]
    assert merge_and_read(3, "desk_id,cash\nX,4", manifest="{") == [
        ("X", 3.0),
        ("Y", 2.0),
    ]
    assert merge_and_read(4, "desk_id,cash\n") == []
    assert merge_and_read(2, "desk_id,cash\nX,5") == []


def test_keyed_table_compaction_preserves_updates_and_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tradebook.sources.day_table.MAX_FOLDERS_PER_DAY", 2)
    target = KeyedTable(spark, tmp_path, ORDERS_SCHEMA, ["order_id"])
    target.put(
        "0",
        table(spark, "client_orders", [{"order_id": order_id} for order_id in "opq"]),
    )
    target.put(
        "1",
        table(spark, "client_orders", [{"qty": 1}]),
        removed=target.read().filter("order_id < 'q'"),
    )
    target.put("2", table(spark, "client_orders", [{"qty": 2}]))
    assert values(target.read(), "order_id", "qty", by="order_id") == [
        ("o", 2),
        ("q", 100),
    ]
    assert values(
        target.find(target.written("2").select("order_id"), before="2"), "qty"
    ) == [1]


def test_upserting_one_order_writes_one_row(spark, tmp_path):
    target = KeyedTable(spark, tmp_path, CURRENT_ORDERS_SCHEMA, ["order_id"])
    merge_orders(
        target,
        "day",
        table(spark, "client_orders", [{"order_id": f"o{i}"} for i in range(2000)]),
    )
    merge_orders(
        target,
        "resent",
        table(spark, "client_orders", [{"seq": 9000, "order_id": "o7", "qty": 5}]),
    )
    assert count_written_rows(tmp_path) == 2001
    assert values(
        target.read().filter("n_versions > 1"), "order_id", "qty", "first_seq"
    ) == [("o7", 5, 8)]


@pytest.mark.parametrize("n_stored, n_broadcast", [(300, 300), (25_000, 0)])
def test_lookup_does_not_broadcast_large_key_sets(
    spark, tmp_path, n_stored, n_broadcast
):
    def make_padded_ids(start: int, end: int):
        return spark.range(start, end).select(
            lpad(col("id").cast("string"), 400, "x").alias("order_id")
        )

    target = DayTable(
        spark, tmp_path, record(order_id=TEXT, trade_date=DATE), indexed="order_id"
    )
    target.append(
        "1", make_padded_ids(-10, n_stored).withColumn("trade_date", lit(DAY))
    )
    matched = target.find(make_padded_ids(0, 30_000)).select(
        replace("order_id", lit("x")).cast("long")
    )
    assert sum_plan_metric(matched, "BroadcastExchange", "numOutputRows") == n_broadcast
    assert sorted(order_id for (order_id,) in matched.collect()) == list(
        range(n_stored)
    )


def test_migration_loads_latest_valid_run_and_updates_incrementally(spark, tmp_path):
    def make_run_files(run_no: int, orders: str, manifest_count: int = 1) -> list[dict]:
        manifest = {
            "trade_date": str(DAY),
            "rows": {"orders": manifest_count, "trades": 0, "positions": 1, "pnl": 1},
        }
        contents = {
            "orders.jsonl": orders,
            "trades.jsonl": "",
            "meta.json": json.dumps(manifest),
        }
        contents |= {
            "positions.csv": "\r\nshares,symbol\r\n-4,A",
            "pnl.csv": "desk_id,cash\nD,2.5\n",
        }
        return [
            {"run_no": run_no, "file_name": name, "file_text": text}
            for name, text in contents.items()
        ]

    # Synthetic folders: run 3 has a truncated line and run 4 has a row count mismatch.
    files = (
        make_run_files(1, '{"qty":1}')
        + make_run_files(2, '{"qty":2}')
        + make_run_files(3, '{"qty":')
        + make_run_files(4, '{"qty":4}', manifest_count=2)
    )
    root = tmp_path / "out"
    data_dir = write_tables(tmp_path / "data", day_files=files)
    report = migrate_archive(spark, data_dir, str(root))
    assert values(
        report, "outcome", "ordered_qty", "net_shares", "cash", by="run_no"
    ) == [
        ("SUPERSEDED", 0, 0, 0.0),
        ("LOADED", 2, -4, 2.5),
        ("REJECTED", 0, 0, 0.0),
        ("REJECTED", 0, 0, 0.0),
    ]
    archive = MigratedArchive(spark, str(root))
    assert values(archive.quarantine.read(), "reason", by="run_no") == [
        "BROKEN_LINE",
        "COUNT_MISMATCH",
    ]
    archive.update(table(spark, "day_files", files))
    assert count_written_rows(root / "orders") == 1
    archive.update(table(spark, "day_files", files + make_run_files(5, '{"qty":5}')))
    assert values(archive.tables["orders"].read(), "run_no", "qty") == [(5, 5)]


def test_migration_broadcasts_neither_lines_nor_folders(spark, tmp_path, monkeypatch):
    # A synthetic folder with one record per file.
    manifest = {
        "trade_date": str(DAY),
        "rows": {"orders": 1, "trades": 1, "positions": 1, "pnl": 1},
    }
    contents = {
        "orders.jsonl": '{"qty":3}',
        "trades.jsonl": "{}",
        "meta.json": json.dumps(manifest),
    }
    contents |= {"positions.csv": "shares\n4", "pnl.csv": "cash\n5"}
    files = [{"file_name": name, "file_text": text} for name, text in contents.items()]
    broadcast_counts = []
    original_replace = DayTable.replace

    def measure_and_replace(target, load, rows, days=None):
        broadcast_counts.append(
            sum_plan_metric(rows, "BroadcastExchange", "numOutputRows")
        )
        original_replace(target, load, rows, days)

    monkeypatch.setattr(DayTable, "replace", measure_and_replace)
    report = migrate_archive(
        spark, write_tables(tmp_path / "data", day_files=files), f"{tmp_path}/out"
    )
    assert {
        *broadcast_counts,
        sum_plan_metric(report, "BroadcastExchange", "numOutputRows"),
    } == {0}
    assert values(
        report, "outcome", "ordered_qty", "n_trades", "net_shares", "cash"
    ) == [("LOADED", 3, 1, 4, 5.0)]
