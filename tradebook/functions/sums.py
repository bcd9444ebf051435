"""Order-independent floating-point sums, so that reruns give bitwise-identical results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, nanvl, rint

_UNITS = (1.0, 2.0**-26, 2.0**-52)


def money_sum(amount: Column) -> Column:
    """Sum ``amount`` deterministically, returning 0 if there are no values.

    Each value is split into integer multiples of three progressively smaller units. These multiples
    sum exactly in double precision for up to 100 million values and totals up to 9e15.
    """
    partial_sums = []
    for unit in _UNITS:
        part = rint(amount * (1 / unit)) * unit
        partial_sums.append(F.sum(part))
        amount = nanvl(amount - part, lit(0.0))
    high, middle, low = partial_sums
    return coalesce(high + (middle + low), lit(0.0))


def ascending_sum(amount: str) -> Column:
    """Sum ``amount`` in ascending order. Cheaper than :func:`money_sum`, but only safe for groups of bounded size."""
    return expr(
        f"aggregate(sort_array(collect_list({amount})), 0D, (so_far, next) -> so_far + next)"
    )
