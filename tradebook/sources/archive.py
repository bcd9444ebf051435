"""Read the archive of daily folders published by branch books as typed DataFrames.

A complete folder is named after its date and contains two JSON Lines files, two CSV files and a manifest.
The archive is a table with one row per file; :func:`scan_day_folders` builds it from folders on disk.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    element_at,
    get,
    lit,
    nullif,
    parse_url,
    posexplode_outer,
    regexp_extract,
    replace,
    split,
    url_decode,
    when,
)

from tradebook.days import Day, filter_by_day_range
from tradebook.functions.parsing import parse_text, parse_date, split_lines
from tradebook.session import materialize
from tradebook.sources import schemas
from tradebook.sources.day_store import DayStore
from tradebook.sources.folder import Folder, resolve_filesystem
from tradebook.sources.json_text import evaluate_once, with_json_fields

# Expected file names in each day folder.
DATA_FILES = {
    "orders": "orders.jsonl",
    "trades": "trades.jsonl",
    "positions": "positions.csv",
    "pnl": "pnl.csv",
}
MANIFEST_FILE = "meta.json"

FOLDER_KEYS = ("book_id", "run_no", "folder_name")
LINE_SCHEMAS = {
    "orders": schemas.ORDER_LINE_SCHEMA,
    "trades": schemas.TRADE_LINE_SCHEMA,
    "positions": schemas.POSITION_LINE_SCHEMA,
    "pnl": schemas.PNL_LINE_SCHEMA,
}


def scan_day_folders(
    spark: SparkSession,
    root: str,
    book_id: int = 0,
    run_no: int = 1,
    with_empty_files: bool = True,
) -> DataFrame:
    """Scan the day folders under ``root`` into a DataFrame with the archive table's schema.

    Parent folders named ``book_id=<n>`` and ``run_no=<n>`` override the corresponding arguments. Raises
    ``ValueError`` if ``root`` has the :class:`DayStore` layout written by the daily jobs.
    """
    if DayStore(spark, root).has_layout():
        raise ValueError(
            f"{root} holds published days and no day folders; read it with DayStore"
        )
    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    uri_path = replace(
        parse_url("_metadata.file_path", lit("PATH")), lit("+"), lit("%2B")
    )
    files = binary_files.select(
        url_decode(uri_path).alias("path"),
        col("content").cast("string").alias("file_text"),
    )
    if with_empty_files:
        # Spark's scan skips empty files, so list them separately to distinguish empty datasets from missing ones.
        folder = Folder(spark, root)
        root_entries = spark.createDataFrame(
            pa.table({"name": pa.array(folder.names(), pa.string())})
        )
        empty_files = root_entries.repartition(
            spark.sparkContext.defaultParallelism
        ).mapInArrow(partial(_list_empty_files, folder.uri), "path string")
        files = files.union(empty_files.withColumn("file_text", lit("")))

    def extract_partition_value(name: str, default: int) -> Column:
        return coalesce(
            regexp_extract("path", rf"/{name}=(\d+)/", 1).try_cast("long"), lit(default)
        ).alias(name)

    return files.select(
        extract_partition_value("book_id", book_id),
        extract_partition_value("run_no", run_no),
        element_at(split("path", "/"), -2).alias("folder_name"),
        element_at(split("path", "/"), -1).alias("file_name"),
        "file_text",
    )


def _list_empty_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield empty file paths, walking the given entries one folder at a time and skipping hidden ones as Spark does."""
    filesystem, base_path = resolve_filesystem(root)
    for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
        pending = [[f"{base_path}/{name}"]]
        while pending:
            entries = [
                entry
                for entry in filesystem.get_file_info(pending.pop())
                if not entry.base_name.startswith((".", "_"))
            ]
            pending += [
                fs.FileSelector(entry.path)
                for entry in entries
                if entry.type == fs.FileType.Directory
            ]
            if empty_paths := [
                entry.path for entry in entries if entry.is_file and entry.size == 0
            ]:
                yield pa.record_batch({"path": empty_paths})


def parse_lines(files: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's non-empty data lines from all folders, adding ``line_no``, ``is_whole`` and typed fields.

    ``is_whole`` is true for a JSON line with exactly one complete object, or a CSV line matching the header's width.
    """
    if dataset not in DATA_FILES:
        raise ValueError(f"dataset must be one of {list(DATA_FILES)}, not {dataset!r}")
    schema = LINE_SCHEMAS[dataset]
    line = col("line_text")
    # Use an outer explode; otherwise Spark infers a non-empty filter that splits every file a second time.
    lines = (
        files.filter(col("file_name") == DATA_FILES[dataset])
        .withColumn("lines", split_lines(col("file_text")))
        .withColumn("header", split(nullif(col("lines")[0], lit("")), ","))
        .select(
            *FOLDER_KEYS,
            "header",
            posexplode_outer("lines").alias("position", "line_text"),
        )
        .filter(line != "")
    )
    if DATA_FILES[dataset].endswith(".jsonl"):
        parsed = with_json_fields(lines, line, schema).withColumn(
            "is_whole", col("document").isNotNull()
        )
    else:
        tokenized = evaluate_once(
            lines.filter(col("position") > 0), cells=split(line, ",")
        )
        parsed = evaluate_once(
            tokenized,
            **{
                field.name: parse_text(_get_csv_field(field.name), field.dataType)
                for field in schema
            },
        )
        parsed = parsed.withColumn(
            "is_whole", array_size("cells").eqNullSafe(array_size("header"))
        )
    line_no = (col("position") + 1).cast("long").alias("line_no")
    return parsed.select(*FOLDER_KEYS, line_no, line, "is_whole", *schema.names)


def read_dataset(
    files: DataFrame | str,
    dataset: str,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Read a dataset's well-formed lines as a typed DataFrame, deriving ``trade_date`` from the folder name.

    ``files`` is the archive table or a path to day folders on disk. Folders whose name is not
    a date from ``start`` to ``end`` are filtered out before parsing.
    """
    if not isinstance(files, DataFrame):
        files = scan_day_folders(
            SparkSession.active(), str(files), with_empty_files=False
        )
    return _select_valid_lines(
        _parse_lines_in_date_range(files, dataset, start, end), dataset
    )


def read_dataset_with_errors(
    files: DataFrame, dataset: str, start: Day | None = None, end: Day | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`read_dataset` result and a DataFrame of errors, parsing the input only once.

    The ``problem`` column is BROKEN_LINE for each malformed line and BAD_NAME for each misnamed folder.
    """
    is_malformed = ~col("is_whole")
    lines = _parse_lines_in_date_range(files, dataset, start, end)
    lines = materialize(
        lines.withColumn("line_text", when(is_malformed, col("line_text")))
    )
    malformed = lines.filter(is_malformed).select(
        *FOLDER_KEYS, lit("BROKEN_LINE").alias("problem"), "line_no", "line_text"
    )
    misnamed = files.filter(parse_date("folder_name").isNull()).select(
        *FOLDER_KEYS, lit("BAD_NAME").alias("problem")
    )
    return _select_valid_lines(lines, dataset), malformed.unionByName(
        misnamed.distinct(), allowMissingColumns=True
    )


def _parse_lines_in_date_range(
    files: DataFrame, dataset: str, start: Day | None, end: Day | None
) -> DataFrame:
    in_range = filter_by_day_range(files, start, end, "folder_name").filter(
        parse_date("folder_name").isNotNull()
    )
    return parse_lines(in_range, dataset)


def _select_valid_lines(lines: DataFrame, dataset: str) -> DataFrame:
    trade_date = parse_date("folder_name").alias("trade_date")
    return lines.filter("is_whole").select(
        "book_id", "run_no", trade_date, "line_no", *LINE_SCHEMAS[dataset].names
    )


def _get_csv_field(name: str) -> Column:
    """Return the raw value of CSV column ``name``, or null if it is empty or missing from the header."""
    index = array_position("header", name).cast("int") - 1
    return nullif(get("cells", index), lit(""))
