"""Compute the opening state of each chunk (``stretch``) of a position's trade history in parallel.

Shares are a running sum. A chunk's closing cost basis is linear in its opening basis, so every chunk is
booked speculatively from an estimated opening basis (``anchor``), and a short sequential scan corrects
the results: ``closing + scale * (opening - anchor)``.

Corrections introduce rounding error, which repeatedly increasing and reducing a short position can amplify
without bound. The scan therefore also tracks an error bound. While it exceeds the tolerance for any chunk,
the chunks are rebooked from the updated estimates. A chunk booked from its true opening basis needs no
correction, so each iteration makes at least one more chunk exact. One iteration is usually enough.

Realised P&L is summed per chunk, so its rounding differs from that of a single sequential sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
)

from tradebook.functions.scans import build_exclusive_scan_sql
from tradebook.operators.accounting import Accounting, position_state_sql
from tradebook.operators.skew import LookupTable
from tradebook.session import materialize

# Relative errors: rounding per correction, the maximum for a final result, and the maximum for updating an estimate.
_ROUNDING = "1e-13"
_TOLERANCE = "1e-9"
_USEFUL = "1e-3"

_INITIAL_BASIS_ESTIMATE_SQL = "if(stretch = 0, 0D, coalesce(get(filter(trades, trade -> trade.is_buy), 0).px_exec, 0D))"
_BASIS_IS_FINITE_SQL = "abs(known.basis) < double('inf')"
_CORRECTED_BASIS_SQL = "link.closing + link.scale * (known.basis - link.anchor)"
_PROPAGATED_ERROR_SQL = "if(known.error = 0, 0D, abs(link.scale) * known.error)"
_NEXT_OPENING_SQL = f"""(known, link) -> CASE
    WHEN link.scale IS NULL OR link.scale = 0 AND {_BASIS_IS_FINITE_SQL} THEN named_struct('basis', link.closing, 'error', 0D)
    WHEN known.basis = link.anchor THEN named_struct('basis', link.closing, 'error', {_PROPAGATED_ERROR_SQL})
    WHEN NOT {_BASIS_IS_FINITE_SQL} THEN named_struct('basis', known.basis * signum(link.scale), 'error', known.error)
    ELSE named_struct(
        'basis', {_CORRECTED_BASIS_SQL},
        'error', greatest({_PROPAGATED_ERROR_SQL}, {_ROUNDING} * (abs(link.closing) + abs({_CORRECTED_BASIS_SQL})))) END"""


def with_opening_position(
    chunks: DataFrame, keys: Sequence[str], chunk_size: int, accounting: Accounting
) -> DataFrame:
    """Add the ``opening`` position state to each chunk.

    Each input row has ``keys``, a zero-based ``stretch`` index, the shares ``held`` and up to ``chunk_size`` ``trades``.
    """
    chunks = materialize(chunks.withColumn("id", monotonically_increasing_id()))
    chained_chunks = chunks.filter(
        (col("stretch") > 0) | (size("trades") >= chunk_size)
    )
    estimated_chunks = chained_chunks.withColumn(
        "anchor", expr(_INITIAL_BASIS_ESTIMATE_SQL)
    )
    while True:
        basis_estimates = LookupTable(
            _refine_basis_estimates(estimated_chunks, keys, accounting), ["id"]
        )
        estimated_chunks = basis_estimates.attach(chained_chunks, "inner")
        if basis_estimates.table.filter("NOT is_settled").isEmpty():
            break

    realised_pnl = expr(
        f"aggregate(trades, {position_state_sql('held', 'anchor')}, (book, trade) -> {accounting.booked}).realised"
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values = estimated_chunks.select(
        "id", "anchor", F.sum(realised_pnl).over(preceding_window).alias("gained")
    )
    opening_state = expr(
        position_state_sql("held", "coalesce(anchor, 0D)", "coalesce(gained, 0D)")
    )
    return (
        LookupTable(opening_values, ["id"])
        .attach(chunks)
        .withColumn("opening", opening_state)
    )


def _refine_basis_estimates(
    chunks: DataFrame, keys: Sequence[str], accounting: Accounting
) -> DataFrame:
    """Book each chunk from its estimated basis and return a refined ``anchor``, with ``is_settled`` marking convergence."""
    # A zero carry factor must reset the scale to zero, even if the scale has overflowed to infinity.
    scale_sql = f"if({accounting.sql('carry')} = 0, signum(book.scale), book.scale) * {accounting.sql('carry')}"
    chunk_summary_sql = f"""aggregate(
        trades,
        named_struct('shares', held, 'basis', anchor, 'scale', 1D, 'peak', 1D),
        (book, trade) -> named_struct(
            'shares', book.shares + trade.change, 'basis', {accounting.sql("basis")},
            'scale', {scale_sql}, 'peak', greatest(book.peak, abs(book.scale))),
        book -> named_struct(
            'stretch', stretch, 'id', id, 'anchor', anchor, 'closing', book.basis,
            'scale', book.scale, 'peak', greatest(book.peak, abs(book.scale))))"""
    scan_sql = build_exclusive_scan_sql(
        "link", "named_struct('basis', 0D, 'error', 0D)", _NEXT_OPENING_SQL
    )

    def build_tolerance_check(error: str, tolerance: str) -> str:
        return f"known.error = 0 OR {_BASIS_IS_FINITE_SQL} AND {error} <= {tolerance} * abs(known.basis)"

    return (
        chunks.groupBy(*keys)
        .agg(sort_array(collect_list(expr(chunk_summary_sql))).alias("link"))
        .select(inline(arrays_zip("link", expr(scan_sql).alias("known"))))
        .selectExpr(
            "link.id",
            f"if({build_tolerance_check('known.error', _USEFUL)}, known.basis, link.anchor) AS anchor",
            f"{build_tolerance_check('link.peak * known.error', _TOLERANCE)} AS is_settled",
        )
    )
