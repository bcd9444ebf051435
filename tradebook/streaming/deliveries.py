"""Distinguish duplicate trade deliveries from out-of-order arrivals."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from tradebook.days import Day
from tradebook.session import materialize
from tradebook.sources.day_table import DayTable
from tradebook.sources.reports import log
from tradebook.sources.schemas import DATE, LONG, record

DELIVERIES_SCHEMA = record(seq=LONG, trade_date=DATE, in_order=BooleanType())


class DeliveryLog:
    """Tracks the ``seq`` of every trade a job has received.

    A job that processes trades in ``seq`` order skips any at or below its high-water mark. Most of those
    are duplicates. The rest are logged and recorded here so that their days can be reprocessed in batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._seen = DayTable(spark, root, DELIVERIES_SCHEMA, indexed="seq")

    def note(
        self,
        load: str,
        trades: DataFrame,
        in_order: Column,
        days: Iterable[Day] | None = None,
    ) -> None:
        """Record a batch of trades for ``days``. Only trades not ``in_order`` are looked up in earlier batches."""
        received = trades.select("seq", "trade_date", in_order.alias("in_order"))
        entries = received.filter("in_order")
        skipped = received.filter("NOT in_order").distinct()
        if not skipped.isEmpty():
            unseen = materialize(
                skipped.join(
                    self._seen.find(skipped.select("seq"), days), "seq", "left_anti"
                )
            )
            entries = entries.unionByName(unseen)
            if n_unseen := unseen.count():
                log.warning(
                    "batch %s passed over %d trades that came out of order; see out_of_order()",
                    load,
                    n_unseen,
                )
        self._seen.append(load, entries)

    def out_of_order(self) -> DataFrame:
        """Return the ``seq`` and ``trade_date`` of trades that arrived out of order and were never processed."""
        return self._seen.read().filter("NOT in_order").drop("in_order")
