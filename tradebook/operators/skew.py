"""Hot key detection and skew-aware joins.

Strategies are chosen from measured row counts and byte sizes, and are controlled by four session settings:

``spark.tradebook.hotKeyRows``
    A key with more rows than this is *hot* and is split across multiple tasks.
``spark.tradebook.splitBytes``
    The memory budget for the list of hot keys and their split points, which is sent to every task.
    For very large tables, the hot key threshold is raised to keep the list within this budget.
``spark.tradebook.broadcastBytes``
    The maximum size of a broadcast lookup table.
``spark.tradebook.taskRows``
    The target average number of rows per task for ordered groups. Larger inputs use more tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tradebook.session import materialize

HOT_KEY_ROWS_CONF = "spark.tradebook.hotKeyRows"
SPLIT_BYTES_CONF = "spark.tradebook.splitBytes"
BROADCAST_BYTES_CONF = "spark.tradebook.broadcastBytes"
TASK_ROWS_CONF = "spark.tradebook.taskRows"

# Size of the list entry for a key just over the hot key threshold: its hash and a few fixed-width split points.
_BYTES_PER_HOT_KEY = 512


@dataclass(frozen=True)
class KeyStats:
    """Key distribution statistics for a table of ``n_rows`` rows.

    ``longest`` is an upper bound on the number of rows per key. ``is_hot`` is a predicate matching
    keys with more than ``limit`` rows, or None if there are no hot keys.
    """

    n_rows: int
    longest: int
    limit: int
    is_hot: Column | None = None


def compute_key_stats(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> KeyStats:
    """Count the total rows and, if the total exceeds the hot key threshold, the rows per key.

    For pre-aggregated input, ``weight`` names the column holding the number of source rows each row represents.
    """
    count_expr = count("*") if weight is None else F.sum(weight)
    conf = df.sparkSession.conf
    n_rows = df.agg(count_expr).first()[0] or 0
    min_threshold = (
        n_rows * _BYTES_PER_HOT_KEY // int(conf.get(SPLIT_BYTES_CONF, str(128 << 20)))
    )
    threshold = max(int(conf.get(HOT_KEY_ROWS_CONF, "500000")), min_threshold)
    if n_rows <= threshold:
        return KeyStats(n_rows, n_rows, threshold)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    # Group all non-hot keys under a single null key.
    counts = dict(
        df.groupBy(expr(key_hash).alias("key"))
        .agg(count_expr.alias("count"))
        .groupBy(when(col("count") > threshold, col("key")))
        .agg(F.max("count"))
        .collect()
    )
    hot_hashes = ", ".join(f"{key}L" for key in counts if key is not None)
    return KeyStats(
        n_rows,
        max(counts.values()),
        threshold,
        expr(f"{key_hash} IN ({hot_hashes})") if hot_hashes else None,
    )


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for ``n_rows``, or None if they fit in one task and Spark can choose.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle partition
    count, which can leave each task holding millions of narrow rows in memory.
    """
    n_partitions = math.ceil(n_rows / int(spark.conf.get(TASK_ROWS_CONF, "250000")))
    return (
        max(n_partitions, spark.sparkContext.defaultParallelism)
        if n_partitions > 1
        else None
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 << 20)))


def fits_broadcast(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Check whether ``df`` is small enough to broadcast. Materialize it first to avoid computing it twice.

    ``max_bytes`` can lower the session's broadcast threshold.
    """
    column_sizes = [
        zeroifnull(octet_length(to_json(name) if "<" in dtype else name))
        for name, dtype in df.dtypes
        if "<" in dtype or dtype in ("string", "binary")
    ]
    n_bytes = (
        df.agg(F.sum(sum(column_sizes, lit(16 * len(df.columns))))).first()[0] or 0
    )
    return n_bytes <= min(max_bytes, get_broadcast_threshold(df.sparkSession))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on salted keys to avoid skew. ``lookup`` can be any size but must have only a few rows per key.

    Each key's rows are distributed across tasks by a hash of ``salt_columns``. Lookup rows are replicated
    only for the salts in use, so a rare key needs one copy and a hot key at most one per shuffle partition.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        "salt", pmod(xxhash64(*salt_columns), lit(n_salts)).cast("int")
    )
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def skewed_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`salted_join`, but isolate the hot keys and use a regular join for the rest.

    Hot keys use a broadcast join if their lookup rows fit the broadcast threshold, and a salted join otherwise.
    """
    is_hot = compute_key_stats(df, keys).is_hot
    if is_hot is None:
        return df.join(lookup, list(keys), how)
    hot_rows = df.filter(is_hot)
    hot_lookup = materialize(lookup.filter(is_hot))
    if fits_broadcast(hot_lookup):
        hot_joined = hot_rows.join(broadcast(hot_lookup), list(keys), how)
    else:
        hot_joined = salted_join(hot_rows, hot_lookup, keys, df.columns, how)
    return df.filter(~is_hot).join(lookup, list(keys), how).unionByName(hot_joined)


class LookupTable:
    """A lookup table with one row per key, for joining to potentially skewed data.

    The table is materialized and measured once. If it ``fits`` the broadcast threshold, it is broadcast
    to avoid a shuffle. Otherwise, joins fall back to :func:`skewed_join`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        self.fits = fits_broadcast(self.table)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is left, inner, left_semi or left_anti."""
        if self.fits:
            return df.join(broadcast(self.table), self.keys, how)
        return skewed_join(df, self.table, self.keys, how)
