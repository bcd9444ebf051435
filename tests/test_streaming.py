"""Streaming job tests covering late data, duplicate rows and recovery from failures around commits."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    NEXT_DAY,
    build_arrow_table,
    assert_same_table,
    at,
    with_read_counter,
    count_written_rows,
    run_sql,
    table,
    values,
    write_tables,
)
from tradebook.operators.fills import fill_at_current_mid
from tradebook.operators.marks import opening_marks
from tradebook.operators.ordered import OrderedGroups
from tradebook.operators.skew import HOT_KEY_ROWS_CONF
from tradebook.plans.definitions import load_sql_definition
from tradebook.plans.live.jobs import stream_live_pnl, stream_order_flow
from tradebook.session import settings
from tradebook.sources.day_table import DayTable
from tradebook.sources.folder import Folder
from tradebook.sources.schemas import INPUT_SCHEMAS
from tradebook.streaming.books import (
    LiveDailyCash,
    LiveDeskSnapshot,
    LivePnl,
    LivePositions,
)
from tradebook.streaming.fills import LiveFills, LiveFillsAtCurrentMid
from tradebook.streaming.monitors import (
    LateTradeAlerts,
    LiveMarks,
    LiveOrderFeed,
    LiveOrderFlow,
)


class StreamingJobHarness:
    """Run each input batch on a new job instance, so that all state must be restored from disk."""

    def __init__(self, spark, folder, job_type, *tables: str, **options):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.new_job = lambda: job_type(spark, f"{folder}/job", **options)
        for name in tables:
            (folder / name).mkdir()

    def run(self, *batches: list[dict]):
        for name, rows in zip(self.tables, batches):
            input_dir = self.folder / name
            pq.write_table(
                build_arrow_table(name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        self.job = self.new_job()
        streams = (
            self.spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
                f"{self.folder}/{name}"
            )
            for name in self.tables
        )
        self.query = self.job.writer(*streams).trigger(availableNow=True).start()
        self.query.awaitTermination()
        return self.job.result()

    def stop_at(
        self, table_name: str, *batches: list[dict], after_commit: bool = False
    ) -> None:
        """Run the job with a failure injected just before or just after the commit to ``table_name``."""
        write_json = Folder.write_json

        def failing_write_json(folder, name, content):
            is_target = folder.path.endswith(f"/{table_name}/commits")
            if after_commit or not is_target:
                write_json(folder, name, content)
            if is_target:
                raise OSError("stopped")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Folder, "write_json", failing_write_json)
            self.run(*batches)


@pytest.fixture
def harness(spark, tmp_path):
    return lambda *args, **kwargs: StreamingJobHarness(spark, tmp_path, *args, **kwargs)


@pytest.fixture
def marks(spark):
    return opening_marks(table(spark, "mid_quotes", [{"mid": 10.0}]))


def test_fills_are_appended_once_across_restarts(harness, marks):
    runner = harness(LiveFills, "client_orders", marks=marks)
    assert values(runner.run([{"seq": 1}, {"seq": 2, "symbol": "B"}]), "seq") == [1]
    runner.run()
    assert values(runner.run([{"seq": 3}]), "seq", by="seq") == [1, 3]


def test_positions_ignore_redelivered_trades_and_emit_changes(harness):
    runner = harness(LivePositions, "desk_trades")
    batch = [{"seq": 1, "px_exec": 10.0}, {"seq": 2, "symbol": "B"}]
    runner.run(batch)
    runner.stop_at(
        "positions",
        [*batch, {"seq": 3, "side": "SELL", "qty_exec": 60, "px_exec": 12.0}],
        after_commit=True,
    )
    assert values(runner.run(), "shares", "realised_pnl", "n_trades", by="symbol") == [
        (40, 120.0, 2),
        (100, 0.0, 1),
    ]
    changes = values(
        runner.job.changes(), "symbol", "shares", by=["batch_no", "symbol"]
    )
    assert changes == [("A", 100), ("B", 100), ("A", 40)]


def test_failure_between_booking_and_valuation_does_not_double_count(harness, marks):
    runner = harness(LiveDeskSnapshot, "client_orders", marks=marks)
    runner.run([{"seq": 1}, {"seq": 2, "desk_id": "IDLE", "symbol": "B"}])
    runner.stop_at("pnl", [{"seq": 3}])
    assert values(runner.run(), "cash", "gross_exposure", by="desk_id") == [
        (-2002.0, 2000.0),
        (0.0, 0.0),
    ]


def test_expired_day_state_is_evicted_and_catch_up_backfills_late_trades(
    spark, harness
):
    runner = harness(LiveDailyCash, "desk_trades", lateness_days=2)
    on_time = [{"seq": 1}, {"seq": 2}]
    late = [{"seq": 4}]
    later_day = [{"seq": 3, "trade_date": DAY + timedelta(5)}]
    runner.stop_at("cash", on_time, after_commit=True)
    runner.run()
    assert values(runner.run(on_time + later_day), "n_trades", by="trade_date") == [
        2,
        1,
    ]
    assert values(runner.run(late), "n_trades", by="trade_date") == [2, 1]
    assert [
        operator.numRowsTotal for operator in runner.query.lastProgress.stateOperators
    ] == [1, 1]

    for _ in range(2):
        runner.job.catch_up(
            table(spark, "desk_trades", on_time + on_time + later_day + late)
        )
        assert values(runner.job.result(), "n_trades", "cash", by="trade_date") == [
            (3, -30003.0),
            (1, -10001.0),
        ]


def test_late_quotes_insert_update_and_delete_fills(harness):
    runner = harness(LiveFillsAtCurrentMid, "client_orders", "mid_quotes")
    orders = [
        {"seq": 1},
        {"seq": 2, "order_type": "LMT", "limit_px": 10.0},
        {"seq": 3, "ts_created": at("09:35")},
    ]
    fills = runner.run([*orders, {"seq": 4, "symbol": "B"}], [{"seq": 1, "mid": 10.0}])
    assert values(fills, "seq", "px_exec", by="seq") == [
        (1, 10.0),
        (2, 10.0),
        (3, 10.0),
    ]

    runner.stop_at(
        "trades",
        [],
        [
            {"seq": 2, "ts": at("09:45"), "mid": 11.0},
            {"seq": 3, "symbol": "B", "mid": 5.0},
        ],
    )
    assert values(runner.run(), "seq", "px_exec", by="seq") == [
        (1, 11.0),
        (3, 10.0),
        (4, 5.0),
    ]


def test_only_newer_valid_quote_replaces_mark(harness):
    runner = harness(LiveMarks, "mid_quotes")
    runner.run([{"seq": 1}, {"seq": 2, "symbol": "B"}])
    runner.stop_at(
        "marks", [{"seq": 3, "trade_date": NEXT_DAY, "mid": 2.0}], after_commit=True
    )
    runner.run()
    marks = runner.run(
        [
            {"seq": 4, "ts": at("15:00"), "mid": 3.0},
            {"seq": 5, "symbol": "B", "mid": 0.0},
        ]
    )
    assert values(marks, "symbol", "mid", by="symbol") == [("A", 2.0), ("B", 100.0)]


def test_retried_batch_is_not_double_counted(harness):
    runner = harness(LiveOrderFlow, "client_orders")
    runner.run([{"seq": 1}])
    runner.stop_at(
        "flow",
        [{"seq": 2, "ts_created": at("10:00:59.999999"), "qty": -1}],
        after_commit=True,
    )
    assert values(runner.run(), "minute_start", "n_orders", "total_qty") == [
        (at("10:00"), 2, 99)
    ]


def test_late_trade_is_flagged_once_on_arrival(harness):
    runner = harness(LateTradeAlerts, "desk_trades")
    assert runner.run(
        [{"seq": 1, "ts_exec": at("23:00"), "received_at": at("11:00")}]
    ).isEmpty()
    second_batch = [
        {"seq": 2, "ts_exec": at("10:45")},
        {"seq": 3, "ts_exec": at("10:44:59")},
    ]
    runner.stop_at("progress", second_batch)
    assert values(runner.run(), "seq", "high_water") == [(3, at("11:00"))]
    assert values(runner.run(second_batch), "seq") == [3]


def test_feed_keeps_first_valid_line_per_id_and_quarantines_invalid_lines(harness):
    def feed_rows(first_seq: int, *lines: str) -> list[dict]:
        return [
            {"seq": seq, "raw_line": line} for seq, line in enumerate(lines, first_seq)
        ]

    # Synthetic feed lines, some intentionally malformed.
    runner = harness(LiveOrderFeed, "order_feed")
    runner.run(
        feed_rows(
            1,
            '{"order_id":"a","qty":"x"}',
            '{"order_id":"a","qty":1}',
            '{"order_id":"a","qty":2}',
        )
    )
    undated = {"seq": 9, "raw_line": "{}", "batch_date": None}
    runner.stop_at(
        "quarantine",
        [*feed_rows(4, '{"order_id":"a","qty":3}', '{"order_id":"b"}', "{}"), undated],
    )
    assert values(runner.run(), "order_id", "seq", by="seq") == [("a", 2), ("b", 5)]
    assert values(runner.job.quarantine(), "status", by="seq") == [
        "BAD_NUMBER",
        "NO_ID",
        "BAD_DATE",
    ]


def test_quote_only_batch_revalues_desk(harness):
    runner = harness(LivePnl, "desk_trades", "mid_quotes")
    runner.run([{"px_exec": 10.0}], [])
    series = runner.run([], [{"ts": at("10:05"), "mid": 11.0}])
    assert values(series, "as_of", "net_pnl", by="batch_no") == [
        (at("10:00"), -1.0),
        (at("10:05"), 99.0),
    ]


def test_replay_is_idempotent_and_independent_of_batch_count(
    spark, awkward_data, tmp_path
):
    expected = run_sql(awkward_data, load_sql_definition("stream_order_flow"))
    for _ in range(2):
        assert_same_table(
            stream_order_flow(spark, awkward_data, str(tmp_path), batches=5), expected
        )
    assert len(list(tmp_path.glob("flow/commits/*.json"))) == 5


def test_second_replay_processes_new_rows(spark, tmp_path):
    for n_orders in (3, 6):
        data_dir = write_tables(
            tmp_path / f"data{n_orders}", client_orders=[{}] * n_orders
        )
        assert values(
            stream_order_flow(spark, data_dir, f"{tmp_path}/out", batches=2), "n_orders"
        ) == [n_orders]


@pytest.mark.parametrize("job_type", [LivePositions, LateTradeAlerts])
def test_out_of_order_trade_is_reported_once_and_duplicates_are_ignored(
    harness, job_type
):
    runner = harness(job_type, "desk_trades")
    runner.run([{"seq": 1}, {"seq": 5}])
    runner.stop_at("deliveries", [{"seq": 1}, {"seq": 3}, {"seq": 3}, {"seq": 6}])
    runner.run([{"seq": 3}, {"seq": 6}])
    assert values(runner.job.deliveries.out_of_order(), "seq") == [3]


def test_single_trade_batch_writes_one_position(harness, tmp_path):
    runner = harness(LivePositions, "desk_trades")
    runner.run([{"symbol": f"S{i}"} for i in range(2000)])
    positions = runner.run([{"seq": 9000, "symbol": "S7"}])
    assert count_written_rows(tmp_path / "job/positions") == 2001
    assert values(positions.filter("shares > 100"), "symbol", "shares") == [("S7", 200)]


def test_late_quote_writes_only_changed_fills(harness, tmp_path):
    runner = harness(LiveFillsAtCurrentMid, "client_orders", "mid_quotes")
    runner.run(
        [{}] + [{"ts_created": at(time)} for time in ("09:40", "11:00")] * 1000,
        [{}, {"ts": at("10:30")}],
    )
    fills = runner.run([], [{"seq": 3, "ts": at("09:50"), "mid": 99.0}])
    assert values(fills.filter("px_exec != 100"), "seq") == [1]
    assert count_written_rows(tmp_path / "job/trades") == 2001 + 2


def test_live_fills_scan_batch_at_most_three_times_and_stored_quotes_twice(
    spark, harness, monkeypatch
):
    runner = harness(LiveFillsAtCurrentMid, "client_orders", "mid_quotes")
    runner.run([], [{}] * 10)
    rows_read = spark.sparkContext.accumulator(0)
    original_read = DayTable.read

    def read_with_quote_counter(day_table, days=None):
        df = original_read(day_table, days)
        return with_read_counter(df, rows_read) if "mid" in df.columns else df

    monkeypatch.setattr(DayTable, "read", read_with_quote_counter)
    assert values(
        runner.run([{}], [{"seq": 11, "ts": at("10:30"), "mid": 7.0}]), "px_exec"
    ) == [100.0]
    assert rows_read.value <= 2 * 10 + 1
    assert (
        sum(progress.numInputRows for progress in runner.query.recentProgress) <= 3 * 2
    )


def test_late_quote_splits_hot_key_when_stored_rows_push_it_over_threshold(
    spark, harness, monkeypatch
):
    runner = harness(LiveFillsAtCurrentMid, "client_orders", "mid_quotes")
    calls = []
    original_running = OrderedGroups.running

    def spy_running(groups, df, **columns):
        calls.append((groups.longest, groups.is_split))
        return original_running(groups, df, **columns)

    monkeypatch.setattr(OrderedGroups, "running", spy_running)
    with settings(spark, {HOT_KEY_ROWS_CONF: 22}):
        runner.run([{}] * 20, [{}, {"ts": at("11:00")}])
        fills = runner.run([], [{"seq": 3, "ts": at("09:45"), "mid": 99.0}])
    assert calls == [(22, False), (23, True)]
    assert values(fills, "px_exec") == [99.0] * 20


def test_live_fills_match_batch_fills_on_null_duplicate_and_invalid_rows(
    spark, harness, either_way
):
    runner = harness(LiveFillsAtCurrentMid, "client_orders", "mid_quotes")
    orders = [
        {"seq": 1, "ts_created": at("09:40")},
        {"seq": 2, "symbol": None},
        {"seq": 3, "ts_created": None},
    ]
    quotes = [
        {"seq": 1},
        {"seq": 1},
        {"seq": 2, "symbol": None},
        {"seq": 3, "ts": None},
        {"seq": 4, "symbol": ""},
    ]
    later_orders = [
        {"seq": 4},
        {"seq": 4},
        {"seq": 5, "symbol": ""},
        {"seq": 6, "symbol": "B"},
    ]
    invalid_quotes = [{"seq": 5, "ts": at("09:50"), "mid": None}]
    runner.run(orders, quotes)
    runner.stop_at("orders", later_orders, [], after_commit=True)
    expected = fill_at_current_mid(
        table(spark, "client_orders", [orders[0], *later_orders]),
        table(spark, "mid_quotes", quotes + invalid_quotes),
    )
    fills = runner.run([], invalid_quotes)
    assert values(fills, "seq", by="seq") == [1, 4, 5]
    assert_same_table(fills, expected)


def test_intraday_pnl_has_no_lookahead(spark, tmp_path):
    trades = [
        {"received_at": at("10:00")},
        {"ts_exec": at("14:00"), "received_at": at("14:00")},
    ]
    quotes = [{"ts": at("15:00"), "mid": 105.0}, {"ts": at("12:00"), "mid": 101.0}]
    series = stream_live_pnl(
        spark,
        write_tables(tmp_path / "data", desk_trades=trades, mid_quotes=quotes),
        batches=2,
    )
    assert values(series, "as_of", "net_pnl", by="batch_no") == [
        (at("12:00"), 99.0),
        (at("15:00"), 998.0),
    ]
