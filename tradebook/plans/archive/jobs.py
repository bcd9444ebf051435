"""Jobs that read, audit and consolidate the branch books' archived daily folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tradebook.days import Day
from tradebook.functions.sums import money_sum
from tradebook.operators import audits
from tradebook.operators.merges import PNL_HISTORY_SCHEMA, merge_runs
from tradebook.operators.migration import RUN_SCHEMA, MigratedArchive
from tradebook.session import resolve_output_folder
from tradebook.sources.archive import FOLDER_KEYS, read_dataset_with_errors
from tradebook.sources.day_table import DayTable
from tradebook.sources.inputs import InputTables
from tradebook.sources.reports import report_rows
from tradebook.sources.schemas import PNL_LINE_SCHEMA


def read_day_orders(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    out: str | None = None,
) -> DataFrame:
    """Read archived orders into a typed table. Malformed lines and misnamed folders are reported under ``out``."""
    return _read_and_report_errors(spark, data_dir, "orders", start, end, out)


def read_day_trades(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    out: str | None = None,
) -> DataFrame:
    """Read archived trades into a typed table. Malformed lines and misnamed folders are reported under ``out``."""
    return _read_and_report_errors(spark, data_dir, "trades", start, end, out)


def read_day_positions(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    out: str | None = None,
) -> DataFrame:
    """Read archived positions into a typed table. Lines with the wrong field count are reported under ``out``."""
    return _read_and_report_errors(spark, data_dir, "positions", start, end, out)


def merge_latest_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a P&L history from the latest completed run for each book and day.

    Initial runs are loaded first, then reruns are upserted over them. The job is incremental and
    idempotent: running it again only picks up data newly added to the archive.
    """
    files = InputTables(spark, data_dir).day_files
    history = DayTable(
        spark, f"{resolve_output_folder(spark, out, 'history')}/pnl", PNL_HISTORY_SCHEMA
    )
    is_rerun = col("run_no") > 1
    merge_runs(history, f"first-runs-{len(history.loads)}", files.filter(~is_rerun))
    merge_runs(history, f"reruns-{len(history.loads)}", files.filter(is_rerun))
    desk_pnl = history.read().filter(col("desk_id").isNotNull())
    return desk_pnl.select(
        "book_id", "trade_date", "desk_id", "run_no", *PNL_LINE_SCHEMA.names[1:]
    )


def migrate_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the latest valid run for each book and day into typed tables under ``out``.

    Returns a reconciliation report with every folder's outcome, plus row counts and control totals from the new tables.
    """
    archive = MigratedArchive(spark, resolve_output_folder(spark, out, "migrated"))
    folders = archive.update(InputTables(spark, data_dir).day_files)
    control_totals = {
        "orders": ("ordered_qty", F.sum("qty")),
        "trades": ("traded_value", money_sum(col("px_exec") * col("qty_exec"))),
        "positions": ("net_shares", F.sum("shares")),
        "pnl": ("cash", money_sum(col("cash"))),
    }
    for dataset, (name, aggregate) in control_totals.items():
        runs = archive.tables[dataset].read().groupBy(*RUN_SCHEMA.names)
        run_totals = runs.agg(count("*").alias(f"n_{dataset}"), aggregate.alias(name))
        folders = folders.join(run_totals.hint("merge"), RUN_SCHEMA.names, "left")
    metric_columns = [
        *(f"n_{dataset}" for dataset in control_totals),
        *(name for name, _ in control_totals.values()),
    ]
    return folders.select(
        *FOLDER_KEYS,
        "outcome",
        *(zeroifnull(name).alias(name) for name in metric_columns),
    )


def audit_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every folder is complete and that its row counts match its manifest."""
    return audits.audit_manifests(InputTables(spark, data_dir).day_files)


def fingerprint_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest per folder to show whether a rerun is byte-identical to the first run."""
    return audits.fingerprint_folders(InputTables(spark, data_dir).day_files)


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent digest per data file to show whether a rerun has the same rows."""
    return audits.fingerprint_files(InputTables(spark, data_dir).day_files)


def diff_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that differ between a day's first run and each rerun, counting duplicates."""
    return audits.diff_runs(InputTables(spark, data_dir).day_files)


def replay_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each archived day's trades and report mismatches with its published positions."""
    return audits.replay_day_folders(InputTables(spark, data_dir).day_files)


def audit_day_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived P&L values that do not reconcile with the trades and positions in the same folder."""
    return audits.audit_day_pnl(InputTables(spark, data_dir).day_files)


def _read_and_report_errors(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    start: Day | None,
    end: Day | None,
    out: str | None,
) -> DataFrame:
    rows, errors = read_dataset_with_errors(
        InputTables(spark, data_dir).day_files, dataset, start, end
    )
    report_rows(
        errors, resolve_output_folder(spark, out, "archive"), f"unread_{dataset}"
    )
    return rows
