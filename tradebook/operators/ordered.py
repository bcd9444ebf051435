"""Skew-tolerant running aggregates over ordered groups of any size.

A window processes each group in one task, and a single symbol or desk can account for a third of all rows.
Hot groups are therefore range-partitioned into *slices* by sort key. Each slice is its own window
partition, and one summary row per slice propagates the running values to later slices. Floating-point
totals are summed slice by slice, so they may differ from a regular window's result in the last
digits. When there are no hot keys, a regular window is used.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    first,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    rand,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tradebook.functions.literals import typed_literal
from tradebook.operators.skew import (
    KeyStats,
    fits_broadcast,
    compute_key_stats,
    estimate_num_partitions,
)
from tradebook.session import materialize

# Average number of slices for a key at the hot-key threshold. Larger keys get proportionally more.
_SLICES_PER_HOT_KEY = 4
_TIE_PROBES_PER_SLICE = 8
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over a group. Create one with ``total``, ``highest``, ``latest`` or ``earliest``.

    ``accumulate`` is the window aggregate, and ``combine`` merges the result of preceding slices with that
    of the current slice. For order-dependent aggregates, ``pick`` replaces ``accumulate`` in slice summaries.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    pick: Callable[[Column, Column], Column] | None = None
    inclusive: bool = True

    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate that summarizes a whole slice, independent of input row order."""
        if self.pick is None:
            return self.accumulate(self.value)
        return self.pick(self.value, when(self.value.isNotNull(), sort_key))


def total(value: Column) -> RunningAggregate:
    """Return a running sum of ``value``, which must not be null."""
    return RunningAggregate(
        value, F.sum, lambda acc, current: coalesce(acc + current, current)
    )


def highest(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return a running maximum, including the current row if ``inclusive``."""
    return RunningAggregate(value, F.max, greatest, inclusive=inclusive)


def latest(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return a running aggregate for the last non-null value, including the current row if ``inclusive``."""
    last_non_null = partial(last, ignorenulls=True)
    return RunningAggregate(
        value,
        last_non_null,
        lambda acc, current: coalesce(current, acc),
        max_by,
        inclusive,
    )


def earliest(value: Column) -> RunningAggregate:
    """Return a running aggregate for the first non-null value."""
    return RunningAggregate(value, partial(first, ignorenulls=True), coalesce, min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, with hot groups split into slices.

    Create instances with :meth:`of`. Call the constructor directly only if group sizes are known to be bounded.

    ``longest`` is an upper bound on group size. ``is_hot`` is true for rows in hot groups, and ``cut_levels``
    is a binary search tree of slice boundaries. ``has_heavy_ties`` indicates that enough rows to fill a slice
    share one sort key. ``n_tasks`` is an explicit partition count, set if the input is too large to leave it to Spark.
    """

    keys: Sequence[str]
    order: Sequence[str]
    longest: int = 0
    is_hot: Column | None = None
    cut_levels: Sequence[Column] = ()
    has_heavy_ties: bool = False
    n_tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        key_stats: KeyStats | None = None,
    ) -> "OrderedGroups":
        """Detect hot groups in ``rows`` and choose their slice boundaries.

        Boundaries are sampled by hashing the sort key, so they depend only on the data, not on file
        layout or the cluster. They are stored as literals and can be reused for any DataFrame derived
        from ``rows`` with the same key and ordering columns.

        Pass ``key_stats`` to skip counting rows when group sizes, or upper bounds on them, are already known.
        """
        key_stats = key_stats or compute_key_stats(rows, keys)
        num_partitions = estimate_num_partitions(rows.sparkSession, key_stats.n_rows)
        if key_stats.is_hot is None:
            return cls(keys, order, key_stats.longest, n_tasks=num_partitions)
        sort_keys = rows.filter(key_stats.is_hot).select(
            _global_sort_key(keys, order).alias("position")
        )
        boundaries, has_heavy_ties = _sample_range_boundaries(
            sort_keys, key_stats.limit // _SLICES_PER_HOT_KEY + 1
        )
        level_type = ArrayType(sort_keys.schema["position"].dataType)
        levels = [
            typed_literal(level, level_type) for level in _build_search_tree(boundaries)
        ]
        return cls(
            keys,
            order,
            key_stats.longest,
            key_stats.is_hot,
            levels,
            has_heavy_ties,
            num_partitions,
        )

    @property
    def is_split(self) -> bool:
        """Whether any group is split into slices."""
        return self.is_hot is not None

    @property
    def slice_column(self) -> str:
        """The name of the slice index column, which orders the slices within a group."""
        return "slice_by_" + "_".join(self.order)

    @property
    def parts(self) -> list[str]:
        """The window partition columns: the group keys, plus the slice index if any group is split."""
        return [*self.keys, self.slice_column] if self.is_split else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by :attr:`parts` and sorted by ``order``."""
        return Window.partitionBy(*self.parts).orderBy(*self.order)

    @property
    def ties_with_previous(self) -> Column:
        """Whether a row has the same sort key as the previous row. Tied rows always fall in the same slice."""
        equality_checks = (
            lag(name).over(self.window).eqNullSafe(col(name)) for name in self.order
        )
        return reduce(and_, equality_checks, row_number().over(self.window) > 1)

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice index if needed, so that ``rows`` has every column in :attr:`parts`."""
        if not self.is_split or self.slice_column in rows.columns:
            return rows
        slice_index = col(self.slice_column)
        sort_key = col("hot_position")
        sort_key_expr = when(self.is_hot, _global_sort_key(self.keys, self.order))
        # Cast the sort key to the exact boundary type once to avoid a cast at every tree level.
        boundary_type = rows.select(sort_key_expr).schema.toNullable()[0].dataType
        rows = rows.withColumns(
            {
                "hot_position": sort_key_expr.cast(boundary_type),
                self.slice_column: lit(0),
            }
        )
        for boundaries in self.cut_levels:
            branch_bit = when(get(boundaries, slice_index) <= sort_key, 1).otherwise(0)
            rows = rows.withColumn(self.slice_column, 2 * slice_index + branch_bit)
        return rows.drop("hot_position")

    def spread(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Repartition ``rows`` on ``by`` (default :attr:`parts`) if ``n_tasks`` is set.

        Spark skips the shuffle if the rows are already partitioned that way.
        """
        return (
            rows.repartition(self.n_tasks, *(by or self.parts))
            if self.n_tasks
            else rows
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` on :attr:`parts`, so that an aggregation and the window after it share one shuffle.

        Rows with the same sort key cannot be split across slices. If there are very many, repartitioning
        is skipped so that partial aggregation can combine them before the shuffle.
        """
        rows = self.with_slice(rows)
        if self.has_heavy_ties:
            return rows
        return self.spread(rows) if self.n_tasks else rows.repartition(*self.parts)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``."""
        return self.gather(rows).distinct()

    def running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one column per named running aggregate."""
        rows = self.with_slice(rows)
        window_exprs = {
            name: agg.accumulate(agg.value).over(
                self.window.rowsBetween(
                    Window.unboundedPreceding, 0 if agg.inclusive else -1
                )
            )
            for name, agg in columns.items()
        }
        local_results = self.spread(rows).withColumns(window_exprs)
        if not self.is_split:
            return local_results

        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        slice_summaries = (
            rows.filter(self.is_hot)
            .groupBy(*self.parts)
            .agg(*(agg.summary(sort_key).alias(name) for name, agg in columns.items()))
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(self.slice_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = struct(
            *(
                agg.accumulate(col(name)).over(preceding_window).alias(name)
                for name, agg in columns.items()
            )
        )
        return (
            self._join_slices(
                local_results,
                slice_summaries.select(*self.parts, prefix_aggs.alias("carried")),
            )
            .withColumns(
                {
                    name: agg.combine(col("carried")[name], col(name))
                    for name, agg in columns.items()
                }
            )
            .drop("carried")
        )

    def _join_slices(self, rows: DataFrame, slice_values: DataFrame) -> DataFrame:
        """Left join ``rows`` to a table with one row per slice, broadcasting it if it is small enough."""
        key_aliases = {key: f"{key}_of_slice" for key in self.parts}
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        lookup = materialize(slice_values.withColumnsRenamed(key_aliases))
        lookup = broadcast(lookup) if fits_broadcast(lookup) else lookup
        return rows.join(lookup, join_conditions, "left").drop(*key_aliases.values())


def _global_sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a sort key across all groups: the hash of the group keys, followed by the ordering columns."""
    return struct(xxhash64(*keys).alias("group_hash"), *order)


def _sample_range_boundaries(
    sort_keys: DataFrame, slice_size: int
) -> tuple[list[dict], bool]:
    """Sample about one in ``slice_size`` distinct sort keys as boundaries, and detect heavy ties.

    Return the boundaries in ascending order and whether any sort key is shared by roughly ``slice_size`` rows or
    more. That flag is estimated by random sampling. It only selects between two plans and never affects results.
    """
    is_boundary = pmod(xxhash64("position"), lit(slice_size)) == 0
    n_probes = min(_TIE_PROBES_PER_SLICE, slice_size)
    boundaries_json, max_probes = (
        sort_keys.withColumn("is_probe", rand(0) < n_probes / slice_size)
        .filter(is_boundary | col("is_probe"))
        .groupBy("position")
        .agg(count_if("is_probe").alias("probes"))
        .agg(
            to_json(
                sort_array(collect_list(when(is_boundary, col("position")))),
                _MICROSECOND_TIMESTAMP_OPTIONS,
            ),
            F.max("probes"),
        )
        .first()
    )
    return json.loads(boundaries_json), (max_probes or 0) >= n_probes


def _build_search_tree(sorted_values: list) -> list[list]:
    """Return the levels of a binary search tree, root first. A value's search path encodes its rank in binary."""
    strides = (1 << power for power in reversed(range(len(sorted_values).bit_length())))
    return [sorted_values[stride - 1 :: 2 * stride] for stride in strides]
