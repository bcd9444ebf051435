"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema

from tradebook.operators.ledger import TRADES_PER_CHUNK_CONF
from tradebook.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from tradebook.sources.schemas import INPUT_SCHEMAS

DAY = date(2025, 1, 2)
NEXT_DAY = DAY + timedelta(1)
FORCE_SKEW_HANDLING_CONF = {
    HOT_KEY_ROWS_CONF: 4,
    BROADCAST_BYTES_CONF: 0,
    TRADES_PER_CHUNK_CONF: 16,
}


def at(time_of_day: str, day: date = DAY) -> datetime:
    return datetime.combine(day, time.fromisoformat(time_of_day))


_DEFAULTS = {
    "client_orders": {
        "order_id": "o",
        "client_id": "c",
        "desk_id": "D",
        "symbol": "A",
        "side": "BUY",
        "order_type": "MKT",
        "qty": 100,
        "ts_created": at("10:00"),
        "received_at": at("10:00"),
    },
    "desk_trades": {
        "trade_id": "t",
        "order_id": "o",
        "desk_id": "D",
        "symbol": "A",
        "side": "BUY",
        "qty_exec": 100,
        "px_exec": 100.0,
        "fee": 1.0,
        "ts_exec": at("10:00"),
        "received_at": at("16:00"),
    },
    "mid_quotes": {"symbol": "A", "ts": at("09:30"), "mid": 100.0},
    "bar_returns": {"symbol": "A"},
    "order_feed": {"batch_date": DAY.isoformat()},
    "day_files": {"book_id": 1, "run_no": 1, "folder_name": DAY.isoformat()},
}


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table, using defaults for missing fields. ``seq`` defaults to the 1-based row number."""
    records = [
        {"seq": seq, "trade_date": DAY, **_DEFAULTS.get(name, {}), **row}
        for seq, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect ``columns`` as tuples, or as scalars for a single column, optionally sorted on ``by``."""
    rows = (df.orderBy(by) if by else df).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def count_written_rows(directory: Path) -> int:
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over all nodes named ``operator`` in the executed plan."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == operator else 0
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``read_counter`` is incremented every time a row is read."""

    def count_read() -> bool:
        read_counter.add(1)
        return True

    return df.where(udf(count_read, "boolean").asNondeterministic()())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def is_close(actual: object, expected: object) -> bool:
    """Compare values with a tolerance for differences caused by floating-point summation order."""
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_close(actual: object, expected: object) -> None:
    assert is_close(actual, expected), f"{actual} != {expected}"


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert_close(actual_row, expected_row)


def _sorted_rows(arrow_table: pa.Table) -> Iterator[tuple]:
    sortable_fields = [
        field for field in arrow_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return zip(
        *arrow_table.sort_by([(field.name, "ascending") for field in sort_keys])
        .to_pydict()
        .values()
    )
