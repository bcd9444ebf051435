"""A merge-on-read table that supports upserts and deletes by writing only the changed rows.

Each load appends its rows to a :class:`DayTable` with a load number, and the highest-numbered version of
each key is current. Superseded versions are dropped when the ``DayTable`` next compacts their day partition.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from tradebook.days import Day
from tradebook.sources.day_table import DayTable
from tradebook.sources.schemas import LONG, record


class KeyedTable:
    """A table under ``root`` with one current row per key. ``keys`` must be non-null columns; the first is indexed."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        self.schema, self.keys = schema, list(keys)
        self._log = DayTable(
            spark,
            root,
            record(schema, load_no=LONG, is_removed=BooleanType()),
            indexed=keys[0],
        )

    @property
    def loads(self) -> list[str]:
        """The IDs of the loads applied so far."""
        return self._log.loads

    def read(
        self,
        days: Iterable[Day] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows. Pass ``days`` only if keys never move between day partitions.

        ``key_filter`` is applied before row versions are deduplicated, so it should filter only on key columns.
        """
        versions = self._log.read(days)
        return self._current(key_filter(versions) if key_filter else versions)

    def find(
        self,
        lookup_keys: DataFrame,
        days: Iterable[Day] | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Return the rows matching ``lookup_keys`` on all of its columns, which must be immutable for a given key.

        ``before`` is the ID of the load in progress. Its rows are excluded if it has already been applied.
        """
        return self._current(
            self._log.find(lookup_keys, days).filter(
                col("load_no") < self._number(before)
            )
        )

    def written(self, load: str, days: Iterable[Day] | None = None) -> DataFrame:
        """Return the rows upserted by ``load``, which must be the latest load."""
        is_upserted = (col("load_no") == self._number(load)) & ~col("is_removed")
        return self._log.read(days).filter(is_upserted).select(*self.schema.names)

    def put(
        self, load: str, upserts: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the stored rows in ``removed``, then apply ``upserts``. A no-op if ``load`` is already applied."""
        changes = upserts.select(*self.schema.names, lit(False).alias("is_removed"))
        if removed is not None:
            changes = changes.union(removed.select(*self.schema.names, lit(True)))
        self._log.append(
            load, changes.withColumn("load_no", lit(self._number(load))), self._newest
        )

    def _number(self, load: str | None) -> int:
        return self.loads.index(load) if load in self.loads else len(self.loads)

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in versions.columns if name not in self.keys)
        )
        latest = max_by(value_struct, struct("load_no", ~col("is_removed"))).alias(
            "newest"
        )
        return versions.groupBy(*self.keys).agg(latest).select(*self.keys, "newest.*")

    def _current(self, versions: DataFrame) -> DataFrame:
        return (
            self._newest(versions).filter(~col("is_removed")).select(*self.schema.names)
        )
