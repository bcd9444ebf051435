import json
import shutil
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    DAY,
    NEXT_DAY,
    assert_same_table,
    at,
    with_read_counter,
    sum_plan_metric,
    table,
    values,
    write_tables,
)
from tradebook import __version__
from tradebook.command_line import main
from tradebook.operators.audits import diff_tables, fingerprint_table
from tradebook.operators.editions import audit_store, diff_store_versions
from tradebook.operators.ordered import OrderedGroups
from tradebook.operators.orders import latest_versions
from tradebook.operators.repeats import merge_duplicates, recurring_keys
from tradebook.plans.daily.jobs import (
    audit_days,
    backfill,
    diff_published_days,
    end_of_day,
    overwrite_late_days,
    publish_days,
    repair_published_days,
    verify_rerun,
)
from tradebook.plans.orders.jobs import export_orders, validate_orders
from tradebook.sources.archive import read_dataset
from tradebook.sources.day_store import DayStore
from tradebook.sources.folder import Folder
from tradebook.sources.formats import JSON_LINES
from tradebook.sources.inputs import InputTables
from tradebook.sources.schemas import ORDERS_SCHEMA


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        client_orders=[
            {},
            {"side": "SELL", "qty": 40},
            {"desk_id": "IDLE", "symbol": "é"},
            {"trade_date": NEXT_DAY},
        ],
        mid_quotes=[{}, {"trade_date": NEXT_DAY}],
        desk_trades=[
            {},
            {"trade_date": NEXT_DAY},
            {"side": "SELL", "px_exec": 101.0, "received_at": at("09:00", NEXT_DAY)},
        ],
    )


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def reads(spark, monkeypatch):
    """Return accumulators that count the rows read from each input table."""
    counts = defaultdict(lambda: spark.sparkContext.accumulator(0))
    read_table = InputTables.table
    monkeypatch.setattr(
        InputTables,
        "table",
        lambda inputs, name: with_read_counter(read_table(inputs, name), counts[name]),
    )
    return counts


def read_matching_files(root: Path, path_contains: object = "") -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in root.rglob("*")
        if path.is_file() and str(path_contains) in str(path)
    }


def lines(root: Path, pattern: str) -> list[str]:
    return [
        line
        for path in sorted(root.glob(pattern))
        for line in path.read_text("utf-8").splitlines()
    ]


def test_end_of_day_writes_datasets_and_manifest_and_rejects_overwrite(
    spark, data, root
):
    pnl = end_of_day(spark, data, [str(DAY)], str(root), run_tag=42)
    assert values(pnl, "desk_id", "cash", "num_positions", by="desk_id") == [
        ("D", -6002.0, 1),
        ("IDLE", 0.0, 0),
    ]

    orders = lines(root, f"orders/trade_date={DAY}/*.json")
    assert all(
        '"limit_px":null,"ts_created":"2025-01-02T10:00:00.000000"' in line
        for line in orders
    )
    assert any('"symbol":"é"' in line for line in orders)
    assert lines(root, "positions/*/*.csv") == [
        "desk_id,symbol,shares,cost_basis,realised_pnl",
        "D,A,60,100.0,0.0",
    ]

    (manifest_path,) = root.glob("manifests/*.json")
    manifest = json.loads(manifest_path.read_text())
    assert manifest["rows"] == {"orders": 3, "trades": 2, "positions": 1, "pnl": 2}
    assert (
        manifest["trade_date"],
        manifest["run_tag"],
        manifest["engine_version"],
    ) == (str(DAY), 42, __version__)
    assert datetime.now(timezone.utc) - datetime.fromisoformat(
        manifest["written_at"]
    ) < timedelta(minutes=5)
    assert manifest_path.stat().st_mtime >= max(
        part_file.stat().st_mtime for part_file in root.rglob("part-*")
    )

    files_before = read_matching_files(root)
    with pytest.raises(FileExistsError, match=str(DAY)):
        end_of_day(spark, data, out=str(root))
    assert read_matching_files(root) == files_before

    assert backfill(spark, data, str(root)) == [NEXT_DAY]
    assert backfill(spark, data, str(root)) == []
    assert files_before.items() <= read_matching_files(root).items()


@pytest.mark.parametrize(
    "day", ["2025-02-30", "20250102", "2025-1-2", "2025-01-02 ", ""]
)
def test_rejects_malformed_date_before_writing(spark, data, root, day):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        end_of_day(spark, data, [str(DAY), day], str(root))
    assert not root.exists()


def test_partition_overwrite_is_atomic(spark, root):
    store = DayStore(spark, root)
    orders = table(spark, "client_orders", [{}, {"trade_date": NEXT_DAY}])
    store.publish([DAY, NEXT_DAY], {"orders": orders})
    next_day_files = read_matching_files(root, NEXT_DAY)

    failing = table(spark, "desk_trades", [{}]).withColumn(
        "fee", raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        store.publish(
            [DAY],
            {"orders": orders.withColumn("seq", lit(9)), "trades": failing},
            overwrite=True,
        )
    assert values(store.read("orders"), "seq", by="seq") == [1, 2]

    with pytest.raises(ValueError, match="without its orders"):
        store.publish([DAY], {"trades": failing}, overwrite=True)

    store.publish([DAY], {"orders": orders.limit(0)}, overwrite=True)
    assert values(store.read("orders"), "seq") == [2]
    assert values(store.manifests(), "rows.orders", by="trade_date") == [0, 1]
    assert read_matching_files(root, NEXT_DAY) == next_day_files
    assert [Path(folder).name for folder in store.obsolete_folders()] == [
        f"trade_date={DAY}"
    ] * 2


def test_day_without_manifest_is_treated_as_unpublished(spark, data, root):
    store = DayStore(spark, root)
    store.write_edition([DAY], {"orders": table(spark, "client_orders", [{"seq": 99}])})
    assert store.days() == []
    assert backfill(spark, data, str(root), end=DAY) == [DAY]
    assert values(store.read("orders"), "seq", by="seq") == [1, 2, 3]


def test_failed_backfill_preserves_completed_steps(spark, data, root, monkeypatch):
    original_write_json = Folder.write_json

    def fail_on_second_day(folder, name, content):
        if name.startswith(str(NEXT_DAY)):
            raise OSError("stopped")
        original_write_json(folder, name, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_json", fail_on_second_day)
        backfill(spark, data, str(root), days_per_step=1)
    committed_files = read_matching_files(root, DAY)
    assert backfill(spark, data, str(root)) == [NEXT_DAY]
    assert read_matching_files(root, DAY) == committed_files
    assert values(DayStore(spark, root).read("orders"), "seq", by="seq") == [1, 2, 3, 4]


def test_late_trades_overwrite_only_affected_partitions(spark, data, root):
    expected = [(DAY, True, 2, 1, 100.0), (NEXT_DAY, False, 1, 1, 0.0)]
    assert (
        sorted(map(tuple, overwrite_late_days(spark, data, str(root)).collect()))
        == expected
    )
    next_day_files = read_matching_files(root, NEXT_DAY)
    assert (
        sorted(map(tuple, overwrite_late_days(spark, data, str(root)).collect()))
        == expected
    )
    assert read_matching_files(root, NEXT_DAY) == next_day_files


@pytest.mark.parametrize("repair", [repair_published_days, overwrite_late_days])
def test_repair_preserves_orders_and_overwrites_other_datasets_in_place(
    spark, data, tmp_path, root, repair
):
    initial_dir = write_tables(
        tmp_path / "early",
        client_orders=[{}, {"desk_id": "IDLE"}],
        desk_trades=[{}, {"trade_date": NEXT_DAY}],
        mid_quotes=[{}],
    )
    publish_days(spark, initial_dir, str(root))
    store = DayStore(spark, root)
    order_files = read_matching_files(root / "orders")
    next_day_files = read_matching_files(root, NEXT_DAY)
    repair(spark, data, str(root))

    assert (
        read_matching_files(root / "orders") == order_files
        and read_matching_files(root, NEXT_DAY) == next_day_files
    )
    assert store.manifest(DAY)["rows"] == {
        "orders": 2,
        "trades": 2,
        "positions": 1,
        "pnl": 2,
    }
    assert values(spark.read.json(f"{root}/trades"), "seq", by="seq") == [1, 2, 3]
    pnl = values(
        store.read("pnl", end=DAY), "desk_id", "cash", "realised_pnl", by="desk_id"
    )
    assert pnl == [("D", 98.0, 100.0), ("IDLE", 0.0, 0.0)]

    differences = diff_store_versions(
        store.replaced_by(store.manifest(DAY)["edition"]),
        store,
        ["trades", "positions"],
        end=DAY,
    )
    changed, added = differences.orderBy("dataset").collect()
    assert (added.seq, added.change, added.old_values, changed.change) == (
        3,
        "ADDED",
        None,
        "CHANGED",
    )
    assert [
        json.loads(payload)["shares"]
        for payload in (changed.old_values, changed.new_values)
    ] == [100, 0]


def test_repair_reuses_marks_and_counts_and_limits_trade_scans(
    spark, data, root, reads
):
    with mock.patch.object(OrderedGroups, "of", wraps=OrderedGroups.of) as groups_spy:
        repaired = repair_published_days(spark, data, str(root)).filter("rewritten")
    assert values(repaired, "n_trades", by="desk_id") == [2, 0]
    assert groups_spy.call_count == 1
    assert reads["mid_quotes"].value == 2
    assert reads["desk_trades"].value <= 8 * 3


def test_repair_marks_day_with_only_late_trades_despite_nulls_and_duplicates(
    spark, tmp_path, root
):
    late = {"order_id": None, "received_at": at("09:00", NEXT_DAY + timedelta(1))}
    data_dir = write_tables(
        tmp_path / "data",
        desk_trades=[
            {},
            {**late, "symbol": "UNQUOTED"},
            *[{**late, "seq": 3, "trade_date": NEXT_DAY}] * 2,
        ],
        mid_quotes=[
            {"mid": None},
            {"symbol": None},
            {"mid": 101.0},
            {"trade_date": NEXT_DAY, "mid": 102.0},
        ],
    )
    for _ in range(2):
        pnl = repair_published_days(spark, data_dir, str(root))
        assert values(pnl, "n_trades", "unreal_pnl", by="trade_date") == [
            (2, 100.0),
            (1, 200.0),
        ]


def test_interrupted_publish_recovers_after_any_move(spark, root, monkeypatch):
    store = DayStore(spark, root)
    original_move = Folder.move
    store.publish(
        [DAY],
        {
            "orders": table(spark, "client_orders", [{}]),
            "trades": table(spark, "desk_trades", [{}]),
        },
    )

    def move_then_fail(folder, name, target, new_name):
        original_move(folder, name, target, new_name)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move", move_then_fail)
        with pytest.raises(OSError, match="stopped"):
            store.publish(
                [DAY],
                {"trades": table(spark, "desk_trades", [{"seq": 7}])},
                overwrite=True,
                keep=["orders"],
            )
        assert values(store.read("trades"), "seq") == [1]
        for expected_days in ([], [], [], [DAY]):
            with pytest.raises(OSError, match="stopped"):
                store.finish_pending()
            assert store.days() == expected_days
    assert (
        values(store.read("orders"), "seq"),
        values(store.read("trades"), "seq"),
    ) == ([1], [7])


def test_audit_is_read_only_and_detects_missing_duplicate_and_truncated_files(
    spark, data, root
):
    end_of_day(spark, data, out=str(root))
    assert audit_days(spark, str(root)) == []

    next(root.glob(f"trades/trade_date={DAY}/part-*")).unlink()
    positions_file = next(root.glob(f"positions/trade_date={DAY}/part-*"))
    shutil.copy(positions_file, positions_file.with_name("again.csv"))
    (root / f"manifests/{NEXT_DAY}.json").write_text('{"trade_date": "20')
    files_before = read_matching_files(root)
    failures = audit_store(DayStore(spark, root)).filter("status != 'OK'")
    assert values(
        failures, "status", "n_manifest", "n_stored", by=["trade_date", "dataset"]
    ) == [
        ("ROWS_EXTRA", 1, 2),
        ("ROWS_MISSING", 2, 0),
        *[("BAD_MANIFEST", None, 1)] * 4,
    ]
    assert read_matching_files(root) == files_before
    with pytest.raises(ValueError, match="DayStore"):
        read_dataset(str(root), "trades")
    with pytest.raises(ValueError, match="not a root of published days"):
        audit_store(DayStore(spark, data))


def test_verify_rerun_detects_changes_from_restated_quotes(spark, tmp_path, root):
    initial_dir = write_tables(tmp_path / "first", client_orders=[{}], mid_quotes=[{}])
    restated_dir = write_tables(
        tmp_path / "restated", client_orders=[{}], mid_quotes=[{"mid": 100.01}]
    )
    end_of_day(spark, initial_dir, out=str(root))
    identical_by_dataset = dict(
        values(verify_rerun(spark, restated_dir, str(root)), "dataset", "identical")
    )
    assert identical_by_dataset == {
        "orders": True,
        "trades": False,
        "positions": False,
        "pnl": False,
    }


def diff_orders(spark, root: Path, old: list[dict], new: list[dict]):
    stores = DayStore(spark, root / "old"), DayStore(spark, root / "new")
    for store, orders in zip(stores, (old, new)):
        store.publish([DAY], {"orders": table(spark, "client_orders", orders)})
    return diff_store_versions(*stores, ["orders"])


def test_diff_does_not_shuffle_unchanged_orders(spark, root):
    orders = [{"order_id": f"{i:01000}"} for i in range(500)]
    differences = diff_orders(
        spark, root, orders, [{**orders[0], "qty": 7}, *orders[1:]]
    )
    assert sum_plan_metric(differences, "Exchange", "dataSize") < 200 * len(orders)
    assert [(row.seq, row.change) for row in differences.collect()] == [(1, "CHANGED")]


def test_diff_handles_swapped_nulls_and_duplicate_or_null_keys(spark, root, either_way):
    common = [{"seq": 1}, {"seq": 2}, {"seq": 2}, {"seq": 3}, {"seq": None}]
    old = [
        {"seq": 4, "order_id": None, "client_id": "x"},
        {"seq": 5, "limit_px": 1.0},
        {"seq": 6},
        {"seq": 6},
    ]
    new = [
        {"seq": 4, "order_id": "x", "client_id": None},
        {"seq": 5, "limit_px": 1.0005},
        {"seq": 3, "qty": 7},
    ]
    assert values(
        diff_orders(spark, root, common + old, common + new),
        "seq",
        "change",
        by=["seq", "change"],
    ) == [
        (None, "ADDED"),
        (None, "REMOVED"),
        (3, "CHANGED"),
        (4, "CHANGED"),
        (6, "REMOVED"),
        (6, "REMOVED"),
    ]


def test_diff_rescans_only_changed_partitions(spark, root):
    stores = DayStore(spark, root / "old"), DayStore(spark, root / "new")
    for store, qty in zip(stores, (1, 2)):
        orders = table(
            spark, "client_orders", [{"qty": qty}, *[{"trade_date": NEXT_DAY}] * 50]
        )
        store.publish([DAY, NEXT_DAY], {"orders": orders})
    differences = diff_store_versions(*stores, ["orders"])
    assert sum_plan_metric(differences, "Scan json ", "numOutputRows") == 2
    assert values(differences, "seq", "change") == [(1, "CHANGED")]


def test_published_versions_share_marks_and_counts_despite_nulls_and_duplicates(
    spark, tmp_path, root, reads
):
    late = {"seq": 2, "received_at": at("09:00", NEXT_DAY)}
    data_dir = write_tables(
        tmp_path / "data",
        client_orders=[{}, late, {"order_id": None}, {"order_id": None}],
        desk_trades=[
            {"seq": 1, "order_id": None},
            {"seq": 1, "order_id": None},
            late,
            late,
        ],
        mid_quotes=[{"mid": None}, {"symbol": None}, {}],
    )
    assert values(
        diff_published_days(spark, data_dir, str(root)),
        "dataset",
        "seq",
        "change",
        by=["dataset", "seq"],
    ) == [
        ("orders", 1, "REMOVED"),
        ("orders", 2, "ADDED"),
        ("pnl", None, "CHANGED"),
        ("positions", None, "CHANGED"),
        ("trades", 2, "ADDED"),
    ]
    assert reads["mid_quotes"].value == 3
    assert reads["desk_trades"].value <= 9 * 4


@pytest.fixture
def resent_orders(spark):
    return table(
        spark, "client_orders", [{"order_id": f"{i % 495:01000}"} for i in range(500)]
    )


def test_merge_duplicates_matches_full_deduplication(resent_orders, either_way):
    expected = latest_versions(resent_orders).select(*resent_orders.columns)
    assert_same_table(
        merge_duplicates(resent_orders, ["order_id"], latest_versions), expected
    )


def test_duplicate_keys_from_full_table_can_be_reused_for_subset(
    resent_orders, either_way
):
    subset = resent_orders.filter("seq > 2")
    duplicate_keys = recurring_keys(resent_orders, ["order_id"])
    expected = latest_versions(subset).select(*subset.columns)
    assert_same_table(
        merge_duplicates(subset, ["order_id"], latest_versions, duplicate_keys),
        expected,
    )


def test_merge_duplicates_does_not_shuffle_unique_orders(resent_orders):
    assert (
        sum_plan_metric(
            merge_duplicates(resent_orders, ["order_id"], latest_versions),
            "Exchange",
            "dataSize",
        )
        < 20_000
    )


def test_fingerprints_and_diffs_ignore_row_order_but_count_duplicates(spark):
    original = spark.createDataFrame(
        [(DAY, "a"), (DAY, None), (DAY, "a")], "trade_date date, text string"
    )
    modified = spark.createDataFrame(
        [(DAY, "a"), (DAY, None), (DAY, None)], original.schema
    )
    digests = [
        values(fingerprint_table(df), "digest")
        for df in (original, original.repartition(3), modified)
    ]
    assert digests[0] == digests[1] != digests[2]
    assert values(
        diff_tables(original, modified), "text", "n_first", "n_rerun", by="text"
    ) == [(None, 1, 2), ("a", 2, 1)]


def test_date_range_read_prunes_partitions(spark, data, root):
    assert values(export_orders(spark, data, str(root), start=NEXT_DAY), "seq") == [4]
    plan = (
        JSON_LINES.read(spark, f"{root}/orders", ORDERS_SCHEMA, end=DAY)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert str(DAY) in plan.partition("PartitionFilters: [")[2].partition("]")[0]


def test_validation_routes_each_order_to_exactly_one_table(spark, tmp_path, root):
    rows = [
        {"ts_created": at("16:00")},
        {"ts_created": at("16:00:00.000001")},
        {"order_id": "p", "side": "sell"},
    ]
    validate_orders(
        spark, write_tables(tmp_path / "orders", client_orders=rows), str(root)
    )
    assert values(spark.read.parquet(f"{root}/clean"), "seq", by="seq") == [1, 3]
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert values(quarantine, "seq", "rules") == [
        (2, ["OUTSIDE_SESSION", "REPEATED_ORDER_ID"])
    ]


def test_cli_runs_end_of_day_and_reports_overwrite_errors(spark, data, root, capsys):
    command = [
        "end_of_day",
        data,
        "--dates",
        str(DAY),
        "--out",
        str(root),
        "--run-tag",
        "7",
    ]
    main(command)
    assert "-6002.0" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="already holds"):
        main(command)
    main([*command, "--overwrite", "--save", f"{root}/result"])
    assert values(DayStore(spark, root).manifests(), "run_tag") == [7]
    assert spark.read.parquet(f"{root}/result").count() == 2
