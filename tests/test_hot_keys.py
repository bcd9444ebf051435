"""Check that skew-handling operators match standard Spark results while distributing work across tasks."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    floor,
    lag,
    last,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_close, assert_same_table, at, table, values
from tradebook.operators.ordered import OrderedGroups, earliest, highest, latest, total
from tradebook.operators.resting import find_first_at_or_below, resting_limit_fills
from tradebook.operators.returns import log_returns
from tradebook.operators.skew import (
    BROADCAST_BYTES_CONF,
    HOT_KEY_ROWS_CONF,
    SPLIT_BYTES_CONF,
    LookupTable,
    fits_broadcast,
    compute_key_stats,
)
from tradebook.session import settings

N_ROWS = 30_000
SMALL_TASKS_CONF = {"spark.tradebook.taskRows": 50}


@pytest.fixture
def rows(spark):
    """Yield skewed data: key -1 has a third of the rows, the null key a sixth, and every other key ten rows."""
    key = when(col("id") < 10_000, -1).when(col("id") >= 15_000, floor(col("id") / 10))
    with settings(spark, {HOT_KEY_ROWS_CONF: 100}):
        yield spark.range(N_ROWS).select(
            key.alias("key"),
            xxhash64("id").alias("place"),
            when(F.hash("id") > 2.1e9, col("id")).alias("rare"),
        )


def test_only_high_frequency_keys_are_hot(rows):
    key_stats = compute_key_stats(rows, ["key"])
    assert (
        key_stats.longest == 10_000 and rows.filter(key_stats.is_hot).count() == 15_000
    )
    assert set(
        values(rows.filter(key_stats.is_hot).select("key").distinct(), "key")
    ) == {-1, None}
    assert compute_key_stats(rows, ["place"]).is_hot is None


def test_all_hot_keys_are_split_unless_memory_budget_raises_threshold(spark):
    df = spark.range(60_000).select((col("id") % 12_000).alias("key"))
    with settings(spark, {HOT_KEY_ROWS_CONF: 4}):
        assert df.filter(compute_key_stats(df, ["key"]).is_hot).count() == 60_000
    with settings(spark, {HOT_KEY_ROWS_CONF: 4, SPLIT_BYTES_CONF: 512 * 100}):
        assert compute_key_stats(df, ["key"]).limit == 600


def test_slice_boundaries_are_independent_of_partitioning(spark, rows):
    sliced_dfs = []
    for n_partitions in (2, 5):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            sliced_dfs.append(
                OrderedGroups.of(
                    rows.repartition(n_partitions), ["key"], ["place"]
                ).with_slice(rows)
            )
    assert_same_table(*sliced_dfs)


def test_broadcast_size_estimate_includes_strings_and_arrays(spark):
    df = spark.range(1).select(
        "id", repeat(lit("x"), 2000).alias("text"), lit([1000] * 300).alias("list")
    )
    with settings(spark, {BROADCAST_BYTES_CONF: 1000}):
        assert [fits_broadcast(df.select(name)) for name in df.columns] == [
            True,
            False,
            False,
        ]


def test_hot_groups_are_split_into_small_slices(rows):
    groups = OrderedGroups.of(rows, ["key"], ["place"])
    assert (
        groups.with_slice(rows)
        .groupBy(*groups.parts)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < N_ROWS / 30
    )


def test_running_aggregates_match_window_functions(rows):
    groups = OrderedGroups.of(rows, ["key"], ["place"])
    sparse_col = col("rare")
    running_window = Window.partitionBy("key").orderBy("place")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "rank": (total(lit(1)), count("*").over(running_window)),
        "record": (
            highest(sparse_col, inclusive=False),
            F.max(sparse_col).over(preceding_window),
        ),
        "last": (latest(sparse_col), last(sparse_col, True).over(running_window)),
        "previous": (
            latest(col("place"), inclusive=False),
            lag("place").over(running_window),
        ),
        "first": (earliest(sparse_col), first(sparse_col, True).over(running_window)),
    }
    sliced_df = groups.running(
        rows, **{name: aggregate for name, (aggregate, _) in cases.items()}
    )
    assert groups.is_split
    assert_same_table(
        sliced_df.drop(groups.slice_column),
        rows.withColumns(
            {name: window_expr for name, (_, window_expr) in cases.items()}
        ),
    )


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(rows):
    duplicated_df = rows.select(
        "key", when(col("key") == -1, 7).otherwise(col("place")).alias("place")
    )
    groups = OrderedGroups.of(duplicated_df, ["key"], ["place"])
    distinct_df = groups.distinct(duplicated_df)
    assert groups.has_heavy_ties
    assert (
        "REPARTITION" not in distinct_df._jdf.queryExecution().executedPlan().toString()
    )
    assert distinct_df.count() == 20_001


def make_falling_quotes() -> list[dict]:
    """Build ten quotes for each of 100 symbols, with mids starting at 100 and falling by 1 per minute."""
    return [
        {"symbol": f"S{n}", "ts": at(f"10:0{step}"), "mid": 100.0 - step}
        for n in range(100)
        for step in range(10)
    ]


def test_fill_search_parallelism_scales_with_quote_count(spark, either_way):
    limit_orders = [
        {"symbol": f"S{n}", "order_type": "LMT", "limit_px": 95.5} for n in range(100)
    ]
    orders = table(spark, "client_orders", limit_orders)
    quotes = table(spark, "mid_quotes", make_falling_quotes())
    with settings(spark, SMALL_TASKS_CONF):
        fills = (
            resting_limit_fills(orders, quotes)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert [(fill.fill_ts, fill.fill_px) for fill in fills] == [
        (at("10:05"), 95.0)
    ] * 100
    assert len({fill.task for fill in fills}) > 16


@pytest.mark.parametrize("n_corrections", [0, 1000])
def test_log_returns_parallelism_scales_with_quote_count(spark, n_corrections):
    quotes = table(
        spark,
        "mid_quotes",
        make_falling_quotes() + make_falling_quotes()[:1] * n_corrections,
    )
    with settings(spark, {**SMALL_TASKS_CONF, HOT_KEY_ROWS_CONF: 100}):
        returns = log_returns(quotes).withColumn("task", spark_partition_id()).collect()
    assert len(returns) == 1000
    assert_close(sum(row.log_return or 0.0 for row in returns), 100 * np.log(0.91))
    assert len({row.task for row in returns}) > 16


def test_corrections_and_returns_share_one_shuffle_at_high_parallelism(spark):
    with settings(spark, SMALL_TASKS_CONF):
        returns = log_returns(table(spark, "mid_quotes", make_falling_quotes()))
        assert (
            returns._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit, hot_keys_fit", [(1000, True), (0, False)])
def test_lookup_too_large_to_broadcast_matches_regular_join(
    spark, rows, how, limit, hot_keys_fit
):
    lookup_df = spark.range(-1, 2000).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    with settings(
        spark, {BROADCAST_BYTES_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = LookupTable(lookup_df, ["key"]).attach(rows, how)
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert ("BroadcastHashJoin" in plan, "salt" in plan) == (
            hot_keys_fit,
            not hot_keys_fit,
        )
        assert_same_table(joined_df, rows.join(lookup_df, "key", how))


@examples(database=None, deadline=None)
@given(st.lists(st.integers(0, 20), max_size=40), st.integers(-1, 21))
def test_find_first_at_or_below_matches_linear_scan(numbers, limit):
    starts = np.arange(len(numbers) + 1)
    expected = [
        next(
            (i for i in range(start, len(numbers)) if numbers[i] <= limit), len(numbers)
        )
        for start in starts
    ]
    assert (
        find_first_at_or_below(
            np.array(numbers, float), starts, np.full(len(starts), float(limit))
        ).tolist()
        == expected
    )
