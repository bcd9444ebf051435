"""Parse and validate the raw order feed: one JSON line per order, with its business date as a string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tradebook.functions.parsing import parse_date
from tradebook.sources.json_text import has_json_field, with_json_fields
from tradebook.sources.schemas import (
    DATE,
    INPUT_SCHEMAS,
    ORDER_LINE_SCHEMA,
    ORDERS_SCHEMA,
    TEXT,
    record,
)

REJECTED_LINES_SCHEMA = record(
    INPUT_SCHEMAS["order_feed"], status=TEXT, trade_date=DATE
)


def parse_order_feed(feed: DataFrame, require_id: bool = False) -> DataFrame:
    """Parse a batch or streaming feed into typed columns and a ``status``: OK or the first validation error.

    Missing or null fields are allowed, except for the order ID when ``require_id`` is set. ``raw_line``
    is retained only for invalid lines, and malformed input never fails the job.
    """

    def is_malformed(field_name: str) -> Column:
        return col(field_name).isNull() & has_json_field(field_name)

    status = (
        when(col("document").isNull(), "BAD_JSON")
        .when(col("trade_date").isNull(), "BAD_DATE")
        .when(is_malformed("qty") | is_malformed("limit_px"), "BAD_NUMBER")
        .when(is_malformed("ts_created"), "BAD_TIME")
        .when(col("order_id").isNull() & require_id, "NO_ID")
        .otherwise("OK")
    )
    dated_df = feed.withColumn("trade_date", parse_date("batch_date"))
    parsed_df = with_json_fields(dated_df, col("raw_line"), ORDER_LINE_SCHEMA)
    raw_line = when(col("status") != "OK", col("raw_line"))
    return (
        parsed_df.withColumn("status", status)
        .withColumn("raw_line", raw_line)
        .drop("document")
    )


def select_accepted_orders(parsed_df: DataFrame) -> DataFrame:
    """Return the typed orders that passed validation."""
    return parsed_df.filter(col("status") == "OK").select(*ORDERS_SCHEMA.names)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their error status."""
    return parsed_df.filter(col("status") != "OK").select(*REJECTED_LINES_SCHEMA.names)
