"""Migrate the archive's small daily folders into four typed tables.

Spark estimates the size of parsed archive data from its compressed files and would broadcast
entire datasets, so the joins here use hints to force a shuffle.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_replace, when

from tradebook.days import filter_by_days, collect_trading_days
from tradebook.functions.parsing import parse_date
from tradebook.operators.audits import audit_manifests
from tradebook.operators.skew import skewed_join
from tradebook.session import materialize, run_concurrently
from tradebook.sources.archive import DATA_FILES, FOLDER_KEYS, LINE_SCHEMAS, parse_lines
from tradebook.sources.day_table import DayTable
from tradebook.sources.schemas import DATE, LONG, TEXT, record

RUN_SCHEMA = record(book_id=LONG, run_no=LONG, trade_date=DATE)
REJECTED_FOLDERS_SCHEMA = record(
    book_id=LONG, run_no=LONG, folder_name=TEXT, reason=TEXT
)


class MigratedArchive:
    """The ``tables`` under ``root`` with the latest valid run per book and day, plus a ``quarantine`` table."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.tables = {
            name: DayTable(spark, f"{root}/{name}", record(RUN_SCHEMA, schema))
            for name, schema in LINE_SCHEMAS.items()
        }
        self.quarantine = DayTable(
            spark, f"{root}/quarantine", REJECTED_FOLDERS_SCHEMA, day_column="reason"
        )
        self._runs = DayTable(spark, f"{root}/runs", RUN_SCHEMA)

    def update(self, files: DataFrame) -> DataFrame:
        """Sync the tables with the archive ``files`` and return each folder with its ``outcome``.

        A folder is valid if it passes the manifest audit and has no malformed lines. Valid folders are LOADED,
        or SUPERSEDED by a later valid run; the rest are REJECTED with a ``reason``. Only days whose loaded
        runs have changed are rewritten. The runs are recorded last, so an interrupted update is safe to retry.
        """
        # Strip leading empty lines, since the header is the first non-empty line.
        trimmed_files = files.withColumn(
            "file_text", regexp_replace("file_text", r"\A(?:\r?\n)++", "")
        )
        parse_tasks = (
            partial(materialize, parse_lines(trimmed_files, name).drop("line_text"))
            for name in DATA_FILES
        )
        datasets = dict(zip(DATA_FILES, run_concurrently(self._spark, *parse_tasks)))
        folders = materialize(_classify_folders(files, list(datasets.values())))
        loaded_folders = folders.filter("outcome = 'LOADED'")

        load_id = uuid.uuid4().hex
        stored_runs = self._runs.read()
        changed_days = collect_trading_days(
            loaded_folders.select(*RUN_SCHEMA.names)
            .union(stored_runs)
            .groupBy(*RUN_SCHEMA.names)
            .count()
            .filter("count = 1")
        )
        self.quarantine.replace(load_id, folders.filter("outcome = 'REJECTED'"))
        if changed_days:
            pending_runs = filter_by_days(loaded_folders, changed_days).select(
                *FOLDER_KEYS, "trade_date"
            )
            updates = {
                name: lines.join(
                    pending_runs.hint("shuffle_hash"), list(FOLDER_KEYS)
                ).hint("rebalance", "trade_date")
                for name, lines in datasets.items()
            }
            run_concurrently(
                self._spark,
                *(
                    partial(
                        self.tables[name].replace, load_id, updates[name], changed_days
                    )
                    for name in updates
                ),
            )
            self._runs.replace(load_id, pending_runs, changed_days)
        return folders


def _classify_folders(files: DataFrame, datasets: list[DataFrame]) -> DataFrame:
    malformed_folders = files.select(*FOLDER_KEYS).limit(0)
    for lines in datasets:
        malformed_folders = malformed_folders.union(
            lines.filter("NOT is_whole").select(*FOLDER_KEYS)
        )
    folders = materialize(
        audit_manifests(files)
        .join(
            malformed_folders.distinct()
            .withColumn("fault", lit("BROKEN_LINE"))
            .hint("merge"),
            list(FOLDER_KEYS),
            "left",
        )
        .select(
            *FOLDER_KEYS,
            parse_date("folder_name").alias("trade_date"),
            coalesce(nullif("status", lit("OK")), "fault").alias("reason"),
        )
    )
    join_keys = ["book_id", "folder_name"]
    is_valid = col("reason").isNull()
    latest_runs = (
        folders.filter(is_valid)
        .groupBy(*join_keys)
        .agg(F.max("run_no").alias("latest"))
    )
    outcome = (
        when(~is_valid, "REJECTED")
        .when(col("run_no") == col("latest"), "LOADED")
        .otherwise("SUPERSEDED")
    )
    with_latest_run = skewed_join(folders, latest_runs.hint("merge"), join_keys, "left")
    return with_latest_run.select(*folders.columns, outcome.alias("outcome"))
