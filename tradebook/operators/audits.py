"""Audits of published output: day folder completeness and consistency between reruns and the first run."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from tradebook.functions.ids import canonical_text
from tradebook.functions.parsing import split_non_empty_lines, parse_date
from tradebook.functions.trading import cash_flow
from tradebook.operators.ledger import book_positions
from tradebook.operators.ordered import OrderedGroups, earliest
from tradebook.operators.skew import skewed_join
from tradebook.sources.archive import (
    DATA_FILES,
    FOLDER_KEYS,
    MANIFEST_FILE,
    parse_lines,
)
from tradebook.sources.json_text import json_field, with_parsed_json
from tradebook.sources.schemas import DAY_COUNTS_SCHEMA, LONG, TEXT

# Positions are published to a few decimal places, so smaller differences are rounding error.
AMOUNT_TOLERANCE = 0.001

_BOOK_DAY = ("book_id", "folder_name")
_FOLDER_DIGESTS_SCHEMA = (
    "book_id long, run_no long, folder_name string, n_files long, digest string"
)
_DIGESTS_PER_BATCH = 10_000


def audit_manifests(files: DataFrame) -> DataFrame:
    """Return one row per folder with each data file's row count and a ``status``: OK or the first failed check."""
    file_name = col("file_name")
    header_lines = file_name.endswith(".csv").cast("long")
    n_rows = greatest(
        array_size(split_non_empty_lines(col("file_text"))) - header_lines, lit(0)
    )
    folders = (
        with_parsed_json(
            files, when(file_name == MANIFEST_FILE, col("file_text")), DAY_COUNTS_SCHEMA
        )
        .groupBy(*FOLDER_KEYS)
        .agg(
            bool_or(file_name == MANIFEST_FILE).alias("has_manifest"),
            bool_or(
                json_field("trade_date", TEXT).eqNullSafe(col("folder_name"))
            ).alias("names_its_day"),
            *(
                F.max(json_field(f"rows.{dataset}", LONG)).alias(f"stated_{dataset}")
                for dataset in DATA_FILES
            ),
            *(
                F.max(when(file_name == file, n_rows)).alias(f"n_{dataset}")
                for dataset, file in DATA_FILES.items()
            ),
        )
    )
    expected_counts = [col(f"stated_{dataset}") for dataset in DATA_FILES]
    actual_counts = [col(f"n_{dataset}") for dataset in DATA_FILES]
    status = (
        when(parse_date("folder_name").isNull(), "BAD_NAME")
        .when(~col("has_manifest"), "NO_MANIFEST")
        .when(
            ~col("names_its_day") | reduce(or_, map(isnull, expected_counts)),
            "BAD_MANIFEST",
        )
        .when(reduce(or_, map(isnull, actual_counts)), "MISSING_FILE")
        .when(array(*expected_counts) != array(*actual_counts), "COUNT_MISMATCH")
        .otherwise("OK")
    )
    return folders.select(*FOLDER_KEYS, status.alias("status"), *actual_counts)


def fingerprint_folders(files: DataFrame) -> DataFrame:
    """Compute a SHA-256 of each folder's file names and contents in name order, excluding the manifest.

    ``same_as_first`` is true when the digest matches the first run's, meaning the rerun is byte-identical.
    """
    hash_inputs = files.withColumn(
        "file_text", when(col("file_name") != MANIFEST_FILE, col("file_text"))
    )
    sorted_files = hash_inputs.repartition(*FOLDER_KEYS).sortWithinPartitions(
        *FOLDER_KEYS, "file_name"
    )
    digests = sorted_files.mapInArrow(_hash_folders, _FOLDER_DIGESTS_SCHEMA)
    return _compare_with_first_run(
        digests, OrderedGroups.of(files, _BOOK_DAY, ["run_no"])
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Hash each data file's lines, ignoring line order and line endings. Duplicate lines affect the digest."""
    lines = sort_array(split_non_empty_lines(col("file_text")))
    digests = _filter_data_files(files).select(
        *FOLDER_KEYS,
        "file_name",
        array_size(lines).cast("long").alias("n_lines"),
        sha2(array_join(lines, "\n"), 256).alias("digest"),
    )
    return _compare_with_first_run(
        digests, OrderedGroups.of(digests, (*_BOOK_DAY, "file_name"), ["run_no"])
    )


def fingerprint_table(
    df: DataFrame, by: Sequence[str] = ("trade_date",), exclude: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and a ``digest`` for each ``by`` group, independent of row order and partitioning.

    Row hashes are summed, so each task can partially aggregate its own rows regardless of group size.
    """
    row_hash = sha2(canonical_text(*sorted(set(df.columns) - set(exclude))), 256)
    hash_sums = [
        F.sum(conv(substring("row_hash", start, 16), 16, 10).cast("decimal(20,0)"))
        for start in (1, 17)
    ]
    return (
        df.withColumn("row_hash", row_hash)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            sha2(concat_ws("|", count("*"), *hash_sums), 256).alias("digest"),
        )
    )


def compare_datasets(
    stored: Mapping[str, DataFrame], rerun: Mapping[str, DataFrame]
) -> DataFrame:
    """Return both row counts per day and dataset, and whether the rerun is ``identical`` on the stored columns."""

    def fingerprint_datasets(
        datasets: Mapping[str, DataFrame], label: str
    ) -> DataFrame:
        digests = (
            fingerprint_table(datasets[name].select(*stored_df.columns)).withColumn(
                "dataset", lit(name)
            )
            for name, stored_df in stored.items()
        )
        return reduce(DataFrame.unionByName, digests).withColumnsRenamed(
            {"n_rows": f"n_{label}", "digest": label}
        )

    is_identical = col("stored").eqNullSafe(col("rerun"))
    return (
        fingerprint_datasets(stored, "stored")
        .join(fingerprint_datasets(rerun, "rerun"), ["trade_date", "dataset"], "full")
        .select(
            "trade_date",
            "dataset",
            "n_stored",
            "n_rerun",
            is_identical.alias("identical"),
        )
        .fillna(0)
    )


def diff_tables(first: DataFrame, rerun: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts, ``n_first`` and ``n_rerun``, differ between the two tables."""
    combined = first.withColumn("in_first", lit(True)).unionByName(
        rerun.withColumn("in_first", lit(False))
    )
    return _find_count_mismatches(combined, first.columns)


def diff_runs(files: DataFrame) -> DataFrame:
    """Return data file lines whose occurrence counts differ between a rerun and the day's first run."""
    runs = files.select(*FOLDER_KEYS).distinct()
    runs = OrderedGroups.of(files, _BOOK_DAY, ["run_no"]).running(
        runs, first_run=earliest(col("run_no"))
    )
    runs_to_compare = runs.filter(col("run_no") > col("first_run")).select(
        *FOLDER_KEYS, explode(array("first_run", "run_no")).alias("source_run")
    )
    is_first_run = col("source_run") != col("run_no")
    text = col("file_text")
    source_files = _filter_data_files(files).withColumnRenamed("run_no", "source_run")
    # Most files are unchanged in a rerun, so filter those out before splitting into lines.
    changed_files = (
        skewed_join(runs_to_compare, source_files, [*_BOOK_DAY, "source_run"])
        .groupBy(*FOLDER_KEYS, "file_name")
        .agg(
            F.max(when(is_first_run, text)).alias("first_text"),
            F.max(when(~is_first_run, text)).alias("rerun_text"),
        )
        .filter(~col("first_text").eqNullSafe(col("rerun_text")))
    )
    lines = changed_files.select(
        *FOLDER_KEYS,
        "file_name",
        expr("stack(2, true, first_text, false, rerun_text) AS (in_first, file_text)"),
    ).withColumn("line_text", explode(split_non_empty_lines(text)))
    return _find_count_mismatches(
        lines, [*_BOOK_DAY, "run_no", "file_name", "line_text"]
    )


def replay_day_folders(
    files: DataFrame, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Recompute positions from each folder's trades and return the symbols that do not match its position file."""
    position_keys = [*FOLDER_KEYS, "symbol"]
    # A position's trades all come from one file (a single archive row), so no group needs splitting for skew.
    trades = parse_lines(files, "trades").dropna(
        subset=["symbol", "side", "qty_exec", "px_exec"]
    )
    replayed_positions = book_positions(
        trades, OrderedGroups(position_keys, ["line_no"])
    )
    stored_positions = (
        parse_lines(files, "positions")
        .filter(col("is_whole") & col("symbol").isNotNull())
        .groupBy(*position_keys)
        .agg(
            max_by(struct("shares", "cost_basis", "realised_pnl"), "line_no").alias(
                "stored"
            )
        )
    )

    def is_within_tolerance(column: str) -> Column:
        return coalesce(
            F.abs(col("stored")[column] - col(column)) <= tolerance, lit(False)
        )

    mismatch_type = (
        when(col("stored").isNull(), "NOT_STORED")
        .when(col("shares").isNull(), "NOT_TRADED")
        .when(~col("stored.shares").eqNullSafe(col("shares")), "SHARES")
        .when(
            ~(is_within_tolerance("cost_basis") & is_within_tolerance("realised_pnl")),
            "AMOUNTS",
        )
    )
    return (
        replayed_positions.join(stored_positions, position_keys, "full")
        .select(*position_keys, mismatch_type.alias("problem"))
        .filter(col("problem").isNotNull())
        .join(
            _find_folders_with_datasets(files, "trades", "positions"),
            list(FOLDER_KEYS),
            "left_semi",
        )
    )


def audit_day_pnl(files: DataFrame, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Reconcile each folder's P&L file with its data, returning one row per folder and mismatched ``figure``.

    Cash is derived from the trades, realised P&L and the position count from the positions, and the
    total from the P&L file's other figures. ``stated`` is null if the value is missing or unparseable.
    """

    def sum_by_folder(dataset: str, **amounts: Column) -> DataFrame:
        lines = parse_lines(files, dataset).filter("is_whole")
        return lines.groupBy(*FOLDER_KEYS).agg(
            *(
                F.sum(amount.cast("double")).alias(name)
                for name, amount in amounts.items()
            )
        )

    reported = {
        name: col(name)
        for name in ("cash", "realised_pnl", "num_positions", "total_pnl")
    }
    folders = _find_folders_with_datasets(files, "trades", "positions", "pnl")
    for totals in (
        sum_by_folder(
            "pnl",
            **reported,
            implied_total_pnl=col("cash") + col("unreal_pnl") + col("realised_pnl"),
        ),
        sum_by_folder("trades", implied_cash=cash_flow()),
        sum_by_folder(
            "positions",
            implied_realised_pnl=col("realised_pnl"),
            implied_num_positions=lit(1),
        ),
    ):
        folders = folders.join(totals, list(FOLDER_KEYS), "left")
    figures = (
        struct(
            lit(name).alias("figure"),
            value.alias("stated"),
            zeroifnull(f"implied_{name}").alias("implied"),
        )
        for name, value in reported.items()
    )
    return folders.select(*FOLDER_KEYS, inline(array(*figures))).filter(
        col("stated").isNull() | (F.abs(col("stated") - col("implied")) > tolerance)
    )


def _find_folders_with_datasets(files: DataFrame, *datasets: str) -> DataFrame:
    dataset_files = files.filter(
        col("file_name").isin([DATA_FILES[name] for name in datasets])
    )
    return (
        dataset_files.groupBy(*FOLDER_KEYS)
        .count()
        .filter(col("count") == len(datasets))
    )


def _filter_data_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_name").isin(*DATA_FILES.values()))


def _compare_with_first_run(digests: DataFrame, runs: OrderedGroups) -> DataFrame:
    with_first = runs.running(digests, first_digest=earliest(col("digest")))
    return with_first.select(
        *digests.columns, (col("digest") == col("first_digest")).alias("same_as_first")
    )


def _find_count_mismatches(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*by)
        .agg(
            count_if("in_first").alias("n_first"),
            count_if(~col("in_first")).alias("n_rerun"),
        )
        .filter(col("n_first") != col("n_rerun"))
    )


def _hash_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted files incrementally with SHA-256; Spark's ``sha2`` would need a whole folder as one value."""

    def iter_digests() -> Iterator[dict]:
        files = (file for batch in batches for file in batch.to_pylist())
        for folder_key, folder_files in groupby(files, itemgetter(*FOLDER_KEYS)):
            hasher, n_files = hashlib.sha256(), 0
            for file in folder_files:
                if file["file_name"] != MANIFEST_FILE:
                    hasher.update((file["file_name"] + file["file_text"]).encode())
                    n_files += 1
            yield dict(
                zip(FOLDER_KEYS, folder_key), n_files=n_files, digest=hasher.hexdigest()
            )

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)
