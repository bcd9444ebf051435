"""Audits of a store of published days: validate files against manifests and diff republished versions."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tradebook.days import Day, filter_by_days, collect_trading_days
from tradebook.functions.literals import typed_literal
from tradebook.operators.audits import AMOUNT_TOLERANCE
from tradebook.operators.skew import LookupTable
from tradebook.session import materialize, run_concurrently
from tradebook.sources.day_store import DATASETS, DayStore
from tradebook.sources.schemas import DOUBLE, LONG, TEXT

_JOIN_KEYS = {
    "orders": ["seq"],
    "trades": ["seq"],
    "positions": ["desk_id", "symbol"],
    "pnl": ["desk_id"],
}
_KEY_TYPES = {"seq": LONG, "desk_id": TEXT, "symbol": TEXT}
# Datasets with rows so wide that reading them twice is cheaper than shuffling them.
_WIDE_DATASETS = ("orders", "trades")
# Row weights, summed per key. The sum is 5 only when a key has exactly one row in each version.
_OLD, _NEW = 2, 3


def audit_store(store: DayStore) -> DataFrame:
    """Return ``n_manifest``, ``n_stored`` and a ``status`` per day and dataset, without modifying the store.

    The status is the first match among NO_MANIFEST, BAD_MANIFEST, ROWS_MISSING, ROWS_EXTRA and OK.
    Days are discovered from the files. Raises ``ValueError`` if the root is not a store.
    """
    _require_store(store)
    manifests = [
        {"trade_date": day, "rows": _read_manifest_row_counts(store, day)}
        for day in store.days()
    ]
    manifest_counts = store.spark.range(1).select(
        inline(
            typed_literal(
                manifests, "array<struct<trade_date: date, rows: map<string, long>>>"
            )
        )
    )
    stored_counts = (
        struct(lit(name).alias("dataset"), zeroifnull(f"n_{name}").alias("n_stored"))
        for name in DATASETS
    )
    n_manifest = try_element_at("rows", col("dataset"))
    n_stored = col("n_stored")
    status = (
        when(col("rows").isNull(), "NO_MANIFEST")
        .when(n_manifest.isNull(), "BAD_MANIFEST")
        .when(n_stored < n_manifest, "ROWS_MISSING")
        .when(n_stored > n_manifest, "ROWS_EXTRA")
        .otherwise("OK")
    )
    return (
        store.count_files()
        .join(manifest_counts, "trade_date", "full")
        .select("trade_date", "rows", inline(array(*stored_counts)))
        .select(
            "trade_date",
            "dataset",
            status.alias("status"),
            n_manifest.alias("n_manifest"),
            "n_stored",
        )
    )


def diff_store_versions(
    old_store: DayStore,
    new_store: DayStore,
    datasets: Iterable[str] = tuple(DATASETS),
    start: Day | None = None,
    end: Day | None = None,
    tolerance: float = AMOUNT_TOLERANCE,
) -> DataFrame:
    """Return rows ADDED, REMOVED or CHANGED in ``new_store``, with ``old_values`` and ``new_values`` as JSON.

    Orders and trades are joined on ``seq``, positions on desk and symbol, and P&L on desk. Amounts
    within ``tolerance`` are treated as equal. Orders and trades with the same digest in both versions
    are assumed unchanged; all other rows are compared field by field.
    """
    _require_store(old_store)
    _require_store(new_store)
    old, new = col("old"), col("new")

    def field_matches(field: StructField) -> Column:
        before, after = old[field.name], new[field.name]
        is_close = (
            (F.abs(before - after) <= tolerance).eqNullSafe(True)
            if field.dataType == DOUBLE
            else lit(False)
        )
        return before.eqNullSafe(after) | is_close

    def diff_dataset(dataset: str) -> DataFrame:
        keys = ["trade_date", *_JOIN_KEYS[dataset]]
        fields = [field for field in DATASETS[dataset][1] if field.name not in keys]
        versions = [store.read(dataset, start, end) for store in (old_store, new_store)]
        if dataset in _WIDE_DATASETS:
            versions = _drop_unchanged_rows(versions, keys)
        old_df, new_df = (
            df.select(*keys, struct(*(field.name for field in fields)).alias(side))
            for df, side in zip(versions, ("old", "new"))
        )
        is_unchanged = reduce(and_, map(field_matches, fields))
        return old_df.join(new_df, keys, "full").select(
            "trade_date",
            lit(dataset).alias("dataset"),
            *(
                col(key) if key in keys else lit(None).cast(dtype).alias(key)
                for key, dtype in _KEY_TYPES.items()
            ),
            when(old.isNull(), "ADDED")
            .when(new.isNull(), "REMOVED")
            .when(~is_unchanged, "CHANGED")
            .alias("change"),
            *(
                to_json(side, {"ignoreNullFields": "false"}).alias(f"{side}_values")
                for side in ("old", "new")
            ),
        )

    diffs = run_concurrently(
        old_store.spark, *(partial(diff_dataset, dataset) for dataset in datasets)
    )
    return reduce(DataFrame.union, diffs).filter(col("change").isNotNull())


def _drop_unchanged_rows(
    versions: Sequence[DataFrame], keys: Sequence[str]
) -> Sequence[DataFrame]:
    """Drop keys that have exactly one row in each of the two versions, with matching 128-bit digests.

    Only keys and digests are shuffled, and only days with potentially changed keys are read again.
    If there are too many such keys to broadcast, all rows for those days are kept.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    columns = versions[0].columns
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest_parts = {
        f"half_{n}": xxhash64(lit(n), *columns, *map(isnull, columns)) for n in range(2)
    }
    old_digests, new_digests = (
        df.withColumns(digest_parts).select(
            *keys, lit(weight).alias("tally"), *digest_parts
        )
        for df, weight in zip(versions, (_OLD, _NEW))
    )
    # Rows with a null join key never match.
    is_one_to_one = reduce(and_, map(isnotnull, keys), F.sum("tally") == _OLD + _NEW)
    is_unchanged = reduce(
        and_, (bit_xor(part) == 0 for part in digest_parts), is_one_to_one
    )
    key_status = (
        old_digests.union(new_digests)
        .groupBy(*keys)
        .agg(is_unchanged.alias("is_unchanged"))
    )
    changed_keys = materialize(
        key_status.filter("NOT is_unchanged").select("trade_date", key_hash)
    )

    days = collect_trading_days(changed_keys)
    key_lookup = LookupTable(changed_keys.select("key_hash"), ["key_hash"])
    versions = [filter_by_days(df, days) for df in versions]
    if not key_lookup.fits:
        return versions
    return [
        key_lookup.attach(df.select("*", key_hash), "left_semi").select(*columns)
        for df in versions
    ]


def _require_store(store: DayStore) -> None:
    if not store.has_layout():
        raise ValueError(f"{store.root} is not a root of published days")


def _read_manifest_row_counts(store: DayStore, day: date) -> dict[str, int]:
    """Return a manifest's row counts, or an empty dict if it is truncated, fails its checksum or lacks a count."""
    try:
        counts = store.manifest(day)["rows"]
        return {name: int(counts[name]) for name in DATASETS}
    except (ValueError, KeyError, TypeError, Py4JJavaError):
        return {}
