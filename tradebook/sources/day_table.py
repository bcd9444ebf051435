"""A date-partitioned Parquet table with exactly-once loads.

::

    <root>/data/version=<id>/trade_date=<day>/part-*.parquet
    <root>/commits/<number>-<load_id>.json

A load writes only the changed partitions to a new version folder, then writes a commit listing each
partition's current versions. The commit atomically applies the change and records the load, so a crash
at any point cannot lose or duplicate a load. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from tradebook.days import Day, collect_trading_days
from tradebook.operators.skew import fits_broadcast, skewed_join
from tradebook.session import materialize
from tradebook.sources.folder import Folder
from tradebook.sources.formats import PARQUET

MAX_FOLDERS_PER_DAY = 64
# Maximum number of lookup values pushed down to the Parquet reader for row group skipping.
_MAX_PUSHDOWN_VALUES = 200
# Lookup keys pass through the driver on every load, so use a lower limit than for a once-per-job broadcast.
_LOOKUP_BROADCAST_BYTES = 8 << 20


class DayTable:
    """A snapshot of the table under ``root`` when opened, plus the loads applied through this instance.

    Files are written with a Bloom filter on the ``indexed`` column to speed up :meth:`find`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        day_column: str = "trade_date",
        indexed: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.day_column = day_column
        self._indexed = indexed
        bloom_options = {
            f"parquet.bloom.filter.enabled#{indexed}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        self._format = (
            replace(PARQUET, write_options=bloom_options) if indexed else PARQUET
        )
        self._data = f"{str(root).rstrip('/')}/data"
        self._commits = Folder(spark, f"{root}/commits")
        commits = self._commits.names()
        self.loads = [
            unquote(name.removesuffix(".json").partition("-")[2]) for name in commits
        ]
        self._versions: dict[str, list[str]] = (
            self._commits.read_json(commits[-1]) if commits else {}
        )

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read a snapshot of ``days`` (default: all days). Later loads do not affect the result."""
        return PARQUET.read_folders(
            self.spark, self._data, self._folders(days), self.schema
        )

    def find(
        self, lookup_df: DataFrame, days: Iterable[Day] | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on all of its columns.

        Small key sets need few reads and no shuffle of the table. Large ones are first prefiltered by
        shuffling the stored key hashes. Full rows are shuffled only if the keys are still too large to broadcast.
        """
        stored = self.read(days)
        join_keys = lookup_df.columns
        if not self._folders(days):
            return stored
        keys_df = materialize(lookup_df.distinct())
        can_broadcast = fits_broadcast(keys_df, _LOOKUP_BROADCAST_BYTES)
        if not can_broadcast:
            keys_df = materialize(_prefilter_keys_by_hash(keys_df, stored))
            can_broadcast = fits_broadcast(keys_df, _LOOKUP_BROADCAST_BYTES)
        if self._indexed in join_keys:
            values = [
                row[0]
                for row in keys_df.select(self._indexed).take(_MAX_PUSHDOWN_VALUES + 1)
            ]
            if len(values) <= _MAX_PUSHDOWN_VALUES:
                stored = stored.filter(col(self._indexed).isin(list(set(values))))
        if can_broadcast:
            return stored.join(broadcast(keys_df), join_keys, "left_semi").select(
                *self.schema.names
            )
        return skewed_join(
            stored, keys_df.hint("merge"), join_keys, "left_semi"
        ).select(*self.schema.names)

    def append(
        self,
        load_id: str,
        df: DataFrame,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` unless ``load_id`` has already been applied.

        Partitions that have reached ``MAX_FOLDERS_PER_DAY`` folders are compacted in the same write,
        so a long-running stream does not accumulate small files.
        If provided, ``prune`` drops obsolete stored rows during compaction.
        """
        fragmented_days = [
            day
            for day, versions in self._versions.items()
            if len(versions) >= MAX_FOLDERS_PER_DAY
        ]
        if fragmented_days:
            stored = (
                prune(self.read(fragmented_days))
                if prune
                else self.read(fragmented_days)
            )
            df = stored.unionByName(df.select(*self.schema.names)).hint(
                "rebalance", self.day_column
            )
        self.replace(load_id, df, fragmented_days)

    def replace(
        self, load_id: str, df: DataFrame, days: Iterable[Day] | None = None
    ) -> None:
        """Overwrite ``days`` (default: all days) with ``df`` unless ``load_id`` has already been applied."""
        if load_id in self.loads:
            return
        version = f"v{uuid.uuid4().hex}"
        folder = Folder(self.spark, f"{self._data}/version={version}")
        self._format.write(df.to(self.schema), folder.path, day_column=self.day_column)

        replaced_days = set(self._versions if days is None else map(str, days))
        versions = {
            day: day_versions
            for day, day_versions in self._versions.items()
            if day not in replaced_days
        }
        for day in folder.partition_values():
            versions[day] = [*versions.get(day, []), version]
        self._commits.write_json(
            f"{len(self.loads):010d}-{quote(load_id, safe='')}.json", versions
        )
        self.loads.append(load_id)
        self._versions = versions

    def merge(
        self,
        load_id: str,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``changes`` by ``keys``, which must be non-null, rewriting only the affected partitions.

        By default a change replaces the stored rows with the same key. Pass ``combine`` to override this:
        it receives the union of the affected partitions and the changes, and returns the rows to write.
        """
        if load_id in self.loads:
            return
        changes = changes.select(*self.schema.names)
        changed_keys = changes.select(*keys).distinct()
        affected_days = changes.select(self.day_column)
        if self.day_column not in keys:
            superseded = self.read().join(changed_keys, list(keys), "left_semi")
            affected_days = affected_days.union(superseded.select(self.day_column))
        days = collect_trading_days(affected_days, self.day_column)
        stored = self.read(days)
        if combine is None:
            self.replace(
                load_id,
                stored.join(changed_keys, list(keys), "left_anti").unionByName(changes),
                days,
            )
        else:
            self.replace(load_id, combine(stored.unionByName(changes)), days)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced partition folders for a retention job to remove."""
        current = set(self._folders())
        versions = Folder(self.spark, self._data).paths()
        return [
            path
            for version in versions
            for path in Folder(self.spark, version).paths()
            if path not in current
        ]

    def _folders(self, days: Iterable[Day] | None = None) -> list[str]:
        return [
            f"{self._data}/version={version}/{self.day_column}={day}"
            for day in (self._versions if days is None else map(str, days))
            for version in self._versions.get(day, [])
        ]


def _prefilter_keys_by_hash(keys_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``keys_df`` to keys whose hash is in ``stored``, with rare false positives and no false negatives."""
    key_hash = xxhash64(
        *(col(name).try_cast(stored.schema[name].dataType) for name in keys_df.columns)
    )
    stored_hashes = stored.select(key_hash.alias("key_hash")).distinct()
    return (
        keys_df.withColumn("key_hash", key_hash)
        .join(stored_hashes.hint("merge"), "key_hash", "left_semi")
        .drop("key_hash")
    )
