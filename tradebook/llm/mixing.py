"""Mix sources to target weights using entropy balancing.

Among the sampling rates that meet each source's token target, entropy balancing picks those with the
lowest KL divergence from sampling every document once. The solution is an exponential tilt,
``rate = min(max_copies, exp(dual * size))``, with one dual variable per source that minimises a convex
function. Downsampling therefore drops long documents first and upsampling repeats them first, so the
target is met while affecting as few documents as possible.

Documents are first aggregated into *cells* by source and size band (sizes within 4% of each other), and
inherit their cell's rate. A source has under 500 cells regardless of its document count, and both
Newton's method and rounding operate on cells. Everything uses the DataFrame API.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    pmod,
    regexp_count,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tradebook.llm.expressions import WORD_PATTERN, evaluate_once, record, text_or_empty
from tradebook.session import materialize

_BANDS_PER_DOUBLING = 16
# Number of salt buckets (lanes) used to rank a cell's documents, so a skewed cell is spread across tasks.
_N_LANES = 1024
_STEPS_PER_JOB = 8
_MAX_JOBS = 25
_TOLERANCE = 1e-9
_CELL_KEYS = ["stratum", "band"]


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source`` and ``weight``, repeating ``weight_cycle`` over the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = lit([float(weight) for weight in weight_cycle])
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[source_index % len(weight_cycle)])
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    keep: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` to include in the mix.

    The budget, ``budget_share`` of all words, is split across sources by their ``weight`` in ``weights_df``.
    Each ``target`` is capped at ``max_copies`` times ``source_size``, and the excess is redistributed by weight.
    Each output row has the ``keep`` columns in the ``document`` struct, its ``size`` in words, its unrounded
    sampling ``rate``, and the number of words ``taken``. The result is deterministic given the rows and ``seed``.

    A null source is treated as its own source. Sources without a positive weight and null or empty texts
    get zero copies. Duplicate rows and rows with a null id count as separate documents.
    """
    if max_copies < 1 or budget_share < 0:
        raise ValueError(
            "max_copies must be at least 1 and budget_share must not be negative"
        )
    doc_sizes_df = docs.select(
        struct(*keep).alias("document"),
        struct("source").alias("stratum"),
        xxhash64("doc_id", lit(seed)).alias("draw"),
        evaluate_once(
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
        ).alias("size"),
    ).withColumns(
        {
            "band": floor(log2(col("size") + 1) * _BANDS_PER_DOUBLING),
            "lane": pmod(col("draw"), lit(_N_LANES)),
        }
    )
    buckets_df = materialize(
        doc_sizes_df.groupBy(*_CELL_KEYS, "lane").agg(
            count("*").alias("n_docs"), F.sum("size").alias("words")
        )
    )
    cells_df = buckets_df.groupBy(*_CELL_KEYS).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("words").alias("words")
    )
    cells_df = cells_df.join(
        _compute_source_targets(cells_df, weights_df, budget_share, max_copies),
        "stratum",
    )
    cell_copies_df = _round_cell_copies(
        _solve_sampling_rates(cells_df, max_copies), max_copies
    )

    bucket_window = Window.partitionBy(*_CELL_KEYS).orderBy("lane")
    rank_offsets_df = buckets_df.select(
        *_CELL_KEYS,
        "lane",
        (F.sum("n_docs").over(bucket_window) - col("n_docs")).alias("ahead"),
    )
    rank = col("ahead") + row_number().over(
        Window.partitionBy(*_CELL_KEYS, "lane").orderBy("draw", "size", "document")
    )
    copies = expr("cell_copies div n_docs") + (
        rank <= col("cell_copies") % col("n_docs")
    ).cast("long")
    return (
        doc_sizes_df.join(
            rank_offsets_df.join(cell_copies_df, _CELL_KEYS), [*_CELL_KEYS, "lane"]
        )
        .select(
            "document",
            "stratum.source",
            "size",
            "source_size",
            "target",
            "rate",
            copies.alias("copies"),
        )
        .withColumn("taken", col("copies") * col("size"))
    )


def repeat_documents(mix_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per document copy."""
    return mix_df.select(inline(array_repeat("document", col("copies").cast("int"))))


def _compute_source_targets(
    cells_df: DataFrame, weights_df: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target by water-filling over one row per source.

    Sources are sorted in the order they reach their cap. Each row computes the budget per unit of weight
    assuming all earlier sources are capped. The maximum is the level at which redistribution stops.
    """
    source_weights_df = weights_df.groupBy(struct("source").alias("stratum")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_copies
    cumulative_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "stratum"
    )
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(full_window) * float(budget_share) - (
        F.sum(cap).over(cumulative_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(cumulative_window) + weight
    )
    return (
        cells_df.groupBy("stratum")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights_df, "stratum", "left")
        .withColumn(
            "level",
            when(weight > 0, try_divide(remaining_budget, remaining_weight)).otherwise(
                0.0
            ),
        )
        .select(
            "stratum",
            "source_size",
            least(cap, weight * F.max("level").over(full_window)).alias("target"),
        )
    )


def _solve_sampling_rates(cells_df: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each cell's ``rate`` by running Newton's method on all sources' dual variables at once.

    The constraints share no documents, so the Hessian is diagonal. Falls back to bisection when a Newton
    step leaves the interval that brackets the solution.
    """
    source_window = Window.partitionBy("stratum")
    size = _mean_words_per_doc(col)
    target = col("target")
    dual = col("dual")
    gradient = col("gradient")
    rate = (
        when((target <= 0) | (size == 0), 0.0)
        .when(target >= col("source_size") * max_copies, float(max_copies))
        .otherwise(least(exp(dual * size), lit(float(max_copies))))
    )
    derivatives = {
        "gradient": F.sum(rate * col("words")).over(source_window) - target,
        "hessian": F.sum(when(rate < max_copies, rate * col("words") * size)).over(
            source_window
        ),
    }
    converged = F.abs(gradient) <= _TOLERANCE * target
    low = when(gradient < 0, dual).otherwise(col("low"))
    high = when(gradient > 0, dual).otherwise(col("high"))
    newton_dual = dual - try_divide(gradient, col("hessian"))
    next_dual = (
        when(converged, dual)
        .when((low < newton_dual) & (newton_dual < high), newton_dual)
        .otherwise((low + high) / 2)
    )

    # Sizes are at least one word, so the dual lies between 0 and log(target / source_size).
    log_ratio = coalesce(log(try_divide(target, col("source_size"))), lit(0.0))
    weighted_mean_size = try_divide(
        F.sum(size * col("words")).over(source_window), col("source_size")
    )
    cells_df = cells_df.withColumns(
        {
            "dual": log_ratio / weighted_mean_size,
            "low": least(log_ratio, lit(0.0)),
            "high": greatest(log_ratio, lit(0.0)),
        }
    )
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            cells_df = cells_df.withColumns(derivatives).withColumns(
                {"dual": next_dual, "low": low, "high": high}
            )
        cells_df = materialize(cells_df)
        if cells_df.filter(~converged).isEmpty():
            return cells_df.withColumn("rate", rate)
    raise ArithmeticError(
        f"entropy balancing did not converge in {_MAX_JOBS * _STEPS_PER_JOB} steps"
    )


def _round_cell_copies(cells_df: DataFrame, max_copies: int) -> DataFrame:
    """Compute integer ``cell_copies`` per cell, carrying the rounding error from longer to shorter documents."""

    def allocate_copies(acc: Column, cell: Column) -> Column:
        target_words = acc["owed"] + cell["rate"] * cell["words"]
        size = _mean_words_per_doc(cell.getField)
        rounded_copies = greatest(
            F.round(try_divide(target_words, size)).cast("long"), lit(0)
        )
        copies = least(rounded_copies, cell["n_docs"] * max_copies)
        return record(
            owed=target_words - copies * size,
            copies=array_append(acc["copies"], copies),
        )

    initial_state = record(owed=lit(0.0), copies=array().cast("array<long>"))
    return (
        cells_df.groupBy("stratum", "source_size", "target")
        .agg(
            sort_array(
                collect_list(struct("band", "n_docs", "words", "rate")), asc=False
            ).alias("cell")
        )
        .withColumn(
            "cell_copies", aggregate("cell", initial_state, allocate_copies)["copies"]
        )
        .select(
            "stratum",
            "source_size",
            "target",
            inline(arrays_zip("cell", "cell_copies")),
        )
        .select(
            "stratum",
            "source_size",
            "target",
            "cell.band",
            "cell.n_docs",
            "cell.rate",
            "cell_copies",
        )
    )


def _mean_words_per_doc(get_field) -> Column:
    return get_field("words") / get_field("n_docs")
