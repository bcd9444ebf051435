"""Date-partitioned storage for published orders, trades, positions and P&L, with one manifest per day.

::

    <root>/orders/trade_date=<day>/part-*.json      same layout for trades
    <root>/positions/trade_date=<day>/part-*.csv    same layout for pnl
    <root>/manifests/<day>.json
    <root>/staging/<edition>/, <root>/pending/      uncommitted data and manifests
    <root>/history/<edition>/                       data replaced by that edition, same layout as the root

A dataset's folder contains only current rows, so it can be read as a plain partitioned table.

Each publish writes a new version, or *edition*, to staging; a failure there leaves published data unchanged.
Its manifests are then written to ``pending`` and each day is committed in turn: archive the old manifest,
swap the partitions, and move the new manifest in last. The next run completes an interrupted commit.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tradebook import __version__
from tradebook.days import Day, parse_day_range, filter_by_days, parse_day
from tradebook.session import run_concurrently
from tradebook.sources import schemas
from tradebook.sources.folder import Folder
from tradebook.sources.formats import CSV, JSON_LINES, PLAIN_TEXT, empty_table

DATASETS = {
    "orders": (JSON_LINES, schemas.ORDERS_SCHEMA),
    "trades": (JSON_LINES, schemas.TRADES_SCHEMA),
    "positions": (CSV, schemas.POSITIONS_SCHEMA),
    "pnl": (CSV, schemas.PNL_SCHEMA),
}
_TEXT_LINES_SCHEMA = schemas.record(value=schemas.TEXT, trade_date=schemas.DATE)


def count_rows_by_day(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per day, with one ``n_<name>`` column per dataset."""
    tagged = (
        df.select("trade_date", lit(name).alias("dataset"))
        for name, df in datasets.items()
    )
    counts = (count_if(col("dataset") == name).alias(f"n_{name}") for name in datasets)
    return reduce(DataFrame.unionByName, tagged).groupBy("trade_date").agg(*counts)


class DayStore:
    """A store of daily datasets published under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._manifests, self._pending = (
            self._folder / "manifests",
            self._folder / "pending",
        )

    def days(self) -> list[date]:
        """List the days that have a manifest. Data files without one come from an interrupted run."""
        return [
            parse_day(name.removesuffix(".json")) for name in self._manifests.names()
        ]

    def manifest(self, day: Day) -> dict:
        """Read the manifest for ``day``."""
        return self._manifests.read_json(f"{day}.json")

    def manifests(self) -> DataFrame:
        """Read all manifests as a DataFrame with one row per day."""
        paths = self._manifests.paths()
        if not paths:
            return empty_table(self.spark, schemas.MANIFEST_SCHEMA)
        return self.spark.read.json(paths, schemas.MANIFEST_SCHEMA, multiLine=True)

    def read(
        self, dataset: str, start: Day | None = None, end: Day | None = None
    ) -> DataFrame:
        """Read a dataset's committed partitions from ``start`` to ``end`` as a typed DataFrame."""
        (file_format, schema), (first_day, last_day) = DATASETS[
            dataset
        ], parse_day_range(start, end)
        days = [
            day
            for day in self.days()
            if first_day <= day <= last_day and self.manifest(day)["rows"][dataset]
        ]
        base_path = f"{self.root}/{dataset}"
        return file_format.read_folders(
            self.spark,
            base_path,
            [f"{base_path}/trade_date={day}" for day in days],
            schema,
        )

    def count_files(self) -> DataFrame:
        """Run :func:`count_rows_by_day` on the data files, ignoring the manifests."""

        def read_for_count(dataset: str) -> DataFrame:
            # JSON Lines can be counted without being parsed, while a CSV row may span lines.
            file_format, schema = (
                (PLAIN_TEXT, _TEXT_LINES_SCHEMA)
                if DATASETS[dataset][0] is JSON_LINES
                else DATASETS[dataset]
            )
            folder = self._folder / dataset
            return file_format.read_folders(
                self.spark, folder.path, folder.paths(), schema
            )

        return count_rows_by_day({name: read_for_count(name) for name in DATASETS})

    def has_layout(self) -> bool:
        """Return whether the root has the store layout, even if the store is corrupt or empty."""
        entries = (
            entry for dataset in DATASETS for entry in (self._folder / dataset).names()
        )
        has_store_folders = not {"manifests", *DATASETS}.isdisjoint(
            self._folder.names()
        )
        return has_store_folders and all(
            entry.startswith("trade_date=") for entry in entries
        )

    def replaced_by(self, edition: str) -> "DayStore":
        """Return a store of the manifests and datasets that ``edition`` replaced."""
        return DayStore(self.spark, f"{self.root}/history/{edition}")

    def require_unpublished(self, days: Iterable[date]) -> None:
        """Raise ``FileExistsError`` if any of ``days`` is already published."""
        conflicts = sorted(set(days) & set(self.days()))
        if conflicts:
            raise FileExistsError(
                f"{self.root} already holds {', '.join(map(str, conflicts))}; pass overwrite to replace"
            )

    def publish(
        self,
        days: Iterable[Day],
        datasets: Mapping[str, DataFrame],
        run_tag: int | None = None,
        overwrite: bool = False,
        keep: Collection[str] = (),
    ) -> None:
        """Publish ``datasets`` for ``days``, retaining the existing files of the datasets named in ``keep``.

        Other datasets are published as empty. If a day is already published, the call fails before writing
        unless ``overwrite`` is set and each of that day's non-empty datasets is in ``datasets`` or ``keep``.
        """
        days = sorted({parse_day(day) for day in days})
        self.finish_pending()
        if not overwrite:
            self.require_unpublished(days)
        existing_counts = {
            day: self.manifest(day)["rows"] for day in self.days() if day in days
        }
        for day, counts in existing_counts.items():
            if dropped := [
                name
                for name, n_rows in counts.items()
                if n_rows and name not in (*datasets, *keep)
            ]:
                raise ValueError(
                    f"replacing {day} would leave it without its {' and '.join(dropped)}"
                )
        self._manifests.create()
        if not days:
            return

        edition = self.write_edition(days, datasets)
        staged = DayStore(self.spark, f"{self.root}/staging/{edition}")
        staged_counts = {
            row["trade_date"]: row.asDict() for row in staged.count_files().collect()
        }
        for day in days:
            retained_counts = {
                name: existing_counts[day][name]
                for name in keep
                if day in existing_counts
            }
            manifest = {
                "trade_date": day.isoformat(),
                "rows": {
                    name: staged_counts.get(day, {}).get(f"n_{name}", 0)
                    for name in DATASETS
                }
                | retained_counts,
                "run_tag": run_tag,
                "engine_version": __version__,
                "written_at": datetime.now(timezone.utc).isoformat(),
                "edition": edition,
                "kept": list(retained_counts),
            }
            self._pending.write_json(f"{day}.json", manifest)
        self.finish_pending()

    def write_edition(
        self, days: Iterable[date], datasets: Mapping[str, DataFrame]
    ) -> str:
        """Stage data files, hidden from readers, and return the edition ID (step 1 of :meth:`publish`)."""
        edition, days = f"e{uuid.uuid4().hex}", list(days)

        def stage_dataset(name: str) -> None:
            file_format, schema = DATASETS[name]
            df = filter_by_days(datasets[name], days).select(*schema.names)
            file_format.write(
                df, f"{self.root}/staging/{edition}/{name}", compact=file_format is CSV
            )

        run_concurrently(
            self.spark, *(partial(stage_dataset, name) for name in datasets)
        )
        return edition

    def install(
        self, edition: str, day: Day, dataset: str, is_empty: bool = False
    ) -> None:
        """Idempotently swap a dataset's partition for the staged one (step 2 of :meth:`publish`)."""
        partition = f"trade_date={day}"
        current = self._folder / dataset
        staged = self._folder / f"staging/{edition}/{dataset}"
        if not is_empty and not staged.has(partition):
            return
        if current.has(partition):
            current.move(
                partition, self._folder / f"history/{edition}/{dataset}", partition
            )
        if not is_empty:
            staged.move(partition, current, partition)

    def finish_pending(self) -> None:
        """Commit every day with a pending manifest, including those left by an interrupted run."""
        for name in self._pending.names():
            manifest = self._pending.read_json(name)
            if self._manifests.has(name):
                self._manifests.move(
                    name,
                    self._folder / f"history/{manifest['edition']}/manifests",
                    name,
                )
            for dataset, n_rows in manifest["rows"].items():
                if dataset not in manifest["kept"]:
                    self.install(
                        manifest["edition"],
                        manifest["trade_date"],
                        dataset,
                        is_empty=n_rows == 0,
                    )
            self._pending.move(name, self._manifests, name)

    def obsolete_folders(self) -> list[str]:
        """List partition folders that were replaced or left by failed runs, as candidates for a retention job."""
        pending_editions = {
            self._pending.read_json(name)["edition"] for name in self._pending.names()
        }
        return [
            path
            for area in ("history", "staging")
            for edition in (self._folder / area).names()
            if edition not in pending_editions
            for dataset in DATASETS
            for path in (self._folder / f"{area}/{edition}/{dataset}").paths()
        ]
