"""Merge duplicate rows in a wide table without shuffling the unique rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tradebook.operators.skew import LookupTable


def recurring_keys(rows: DataFrame, keys: Sequence[str]) -> LookupTable:
    """Return a lookup table of the ``keys`` hashes that appear in more than one row."""
    counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).count()
    return LookupTable(counts.filter("count > 1").drop("count"), ["key_hash"])


def merge_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    recurring: LookupTable | None = None,
) -> DataFrame:
    """Compute ``merge(rows)``, where ``merge`` only combines rows with equal ``keys`` and leaves unique rows unchanged.

    Key hashes are counted first, and only rows with a duplicate hash are passed to ``merge``. Hash
    collisions add work but do not affect the result. If there are too many duplicate hashes to
    broadcast, all rows are passed to ``merge``.

    Pass ``recurring`` to skip the count. It must be the result of :func:`recurring_keys` on ``rows`` or a superset.
    """
    hashed = rows.withColumn("key_hash", xxhash64(*keys))
    recurring = recurring or recurring_keys(rows, keys)
    if not recurring.fits:
        return merge(rows).select(*rows.columns)
    unique, duplicates = (
        recurring.attach(hashed, how).select(*rows.columns)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(merge(duplicates))
