"""Correlation and factor analysis of symbols, based on their half-hourly returns across all days."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tradebook.days import day_array, collect_trading_days
from tradebook.functions.clock import SESSION_MINUTES
from tradebook.functions.literals import typed_literal
from tradebook.operators.bars import compute_span_returns
from tradebook.session import materialize

SYMBOLS_PER_BLOCK = 2048

_LANCZOS_BLOCK_SIZE = 32
_RESIDUAL_TOLERANCE = 1e-12


def build_return_vectors(quotes: DataFrame, bar_minutes: int = 30) -> DataFrame:
    """Build a centred unit vector of returns, ``profile``, for each symbol, so dot products are correlations.

    ``mean`` and ``norm`` are the values used to centre and scale it. Missing returns are filled with 0, and
    symbols with constant returns are dropped. The vector length depends only on the calendar.
    """
    days = collect_trading_days(quotes)
    bars_per_day = SESSION_MINUTES // bar_minutes
    length = len(days) * bars_per_day
    index = (
        (array_position(day_array(days), col("trade_date")) - 1) * bars_per_day
        + col("first_bar")
        - 1
    )
    returns = (
        compute_span_returns(quotes, bar_minutes, bars_per_day + 1)
        .filter(col("log_return").isNotNull())
        .groupBy("symbol")
        .agg(
            sort_array(
                collect_list(struct(index.cast("int").alias("index"), "log_return"))
            ).alias("entries")
        )
        .select("symbol", _to_dense_array(col("entries"), length).alias("returns"))
    )
    vectors = (
        returns.filter(array_min("returns") < array_max("returns"))
        .withColumn(
            "mean", aggregate("returns", lit(0.0), lambda acc, x: acc + x / length)
        )
        .withColumn("centred", transform("returns", lambda x: x - col("mean")))
        .withColumn(
            "norm", aggregate("centred", lit(0.0), lambda acc, x: acc + x * x, sqrt)
        )
        .select(
            "symbol",
            "mean",
            "norm",
            transform("centred", lambda x: x / col("norm")).alias("profile"),
        )
    )
    return materialize(vectors)


def correlated_symbols(
    vectors: DataFrame, top_k: int = 5, symbols_per_band: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Return each symbol's exact ``top_k`` most correlated peers, breaking ties by peer name in byte order.

    Half of the symmetric correlation matrix is computed in tiles, and each tile emits only its top peers
    per symbol. This avoids materializing the full matrix or one row per pair of symbols.
    """
    n_blocks = max(1, math.ceil(vectors.count() / symbols_per_band))
    block = pmod(F.hash("symbol"), lit(n_blocks))
    other_block = explode(sequence(lit(0), lit(n_blocks - 1)))
    candidates = (
        vectors.select(
            "symbol", "profile", block.alias("band"), other_block.alias("other_band")
        )
        .withColumns(
            {
                "tile_row": least("band", "other_band"),
                "tile_column": greatest("band", "other_band"),
            }
        )
        .groupBy("tile_row", "tile_column")
        .applyInArrow(
            lambda tile: _find_top_peers_in_tile(tile, top_k),
            "symbol string, peer string, correlation double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    )
    return (
        candidates.withColumn("peer_rank", rank)
        .filter(col("peer_rank") <= top_k)
        .select("symbol", col("peer_rank").cast("long"), "peer", "correlation")
    )


def compute_market_factor(vectors: DataFrame) -> DataFrame:
    """Compute each symbol's ``loading`` on the correlation matrix's leading eigenvector, and its ``explained_share``.

    Loadings have unit norm and a positive sum. The factor is computed as a time series and each symbol is
    projected onto it, which avoids building a symbol-by-symbol or time-by-time matrix.
    """
    if vectors.isEmpty():
        return vectors.select(
            "symbol", lit(0.0).alias("loading"), lit(0.0).alias("explained_share")
        )
    factor = typed_literal(
        _compute_leading_eigenvector(vectors.select("profile")).tolist(),
        "array<double>",
    )
    products = zip_with("profile", factor, lambda x, y: x * y)
    score = col("score")
    scores = vectors.select(
        "symbol", aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("score")
    )
    n_symbols, eigenvalue, score_sum = scores.agg(
        count("*"), F.sum(score * score), F.sum(score)
    ).first()
    return scores.select(
        "symbol",
        (score / math.copysign(math.sqrt(eigenvalue), score_sum)).alias("loading"),
        lit(eigenvalue / n_symbols).alias("explained_share"),
    )


def _compute_leading_eigenvector(vectors: DataFrame) -> np.ndarray:
    """Compute the leading unit eigenvector of the return vectors' Gram matrix by block Lanczos iteration.

    Each iteration multiplies a block of directions by ``X`` and then ``X.T`` on the executors, where the rows
    of ``X`` are the return vectors. The driver keeps only the basis and its products, extending them until
    the leading Ritz vector converges.
    """
    length = len(vectors.first()[0])
    basis = products = np.empty((length, 0))
    next_block = np.random.default_rng(0).normal(size=(length, _LANCZOS_BLOCK_SIZE))
    while True:
        directions = np.linalg.qr(np.hstack([basis, next_block]))[0][
            :, basis.shape[1] :
        ]
        partial_products = vectors.mapInArrow(
            partial(_multiply_by_gram_matrix, directions), "cell long, value double"
        )
        sums = (
            partial_products.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        next_block = sums["value"].to_numpy().reshape(directions.shape)
        basis = np.hstack([basis, directions])
        products = np.hstack([products, next_block])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        ritz_vector = basis @ eigvecs[:, -1]
        if (
            basis.shape[1] == length
            or np.linalg.norm(products @ eigvecs[:, -1] / eigvals[-1] - ritz_vector)
            <= _RESIDUAL_TOLERANCE
        ):
            return ritz_vector


def _multiply_by_gram_matrix(
    directions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(directions.shape)
    for batch in batches:
        vectors = (
            batch["profile"].flatten().to_numpy().reshape(len(batch), len(directions))
        )
        total += vectors.T @ (vectors @ directions)
    yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def _to_dense_array(entries: Column, length: int) -> Column:
    """Convert sorted sparse (index, log_return) entries to a zero-filled dense array of size ``length``."""

    def left_pad_entry(entry: Column, position: Column) -> Column:
        previous_index = coalesce(get(entries, position - 1)["index"], lit(-1))
        return array_append(
            array_repeat(lit(0.0), entry["index"] - previous_index - 1),
            entry["log_return"],
        )

    trailing_zeros = array_repeat(
        lit(0.0), length - 1 - element_at(entries, -1)["index"]
    )
    return concat(flatten(transform(entries, left_pad_entry)), trailing_zeros)


def _find_top_peers_in_tile(tile: pa.Table, top_k: int) -> pa.Table:
    """Return each symbol's top peers from the tile's other block, or from its own block for a diagonal tile."""
    tile = tile.sort_by("symbol")
    symbols = tile["symbol"]
    vectors = np.stack(tile["profile"].to_numpy())
    row_mask, column_mask = (
        tile["band"].to_numpy() == tile[axis].to_numpy()
        for axis in ("tile_row", "tile_column")
    )
    rows = symbols.filter(row_mask)
    columns = symbols.filter(column_mask)
    correlations = (vectors[row_mask] @ vectors[column_mask].T).clip(-1, 1)
    if tile["tile_row"][0] == tile["tile_column"][0]:
        np.fill_diagonal(correlations, -np.inf)
        return _select_top_peers(
            rows, columns, correlations, min(top_k, len(columns) - 1)
        )
    column_peers = _select_top_peers(
        columns, rows, correlations.T.copy(), min(top_k, len(rows))
    )
    return pa.concat_tables(
        [
            column_peers,
            _select_top_peers(rows, columns, correlations, min(top_k, len(columns))),
        ]
    )


def _select_top_peers(
    symbols: pa.ChunkedArray,
    peers: pa.ChunkedArray,
    correlations: np.ndarray,
    top_k: int,
) -> pa.Table:
    """Select the ``top_k`` largest entries per row, breaking ties by lowest index. Mutates ``correlations``."""
    rows = np.arange(len(symbols))
    peer_indices = np.zeros((top_k, len(rows)), int)
    values = np.zeros((top_k, len(rows)))
    for rank in range(top_k):
        peer_indices[rank] = correlations.argmax(axis=1)
        values[rank] = correlations[rows, peer_indices[rank]]
        correlations[rows, peer_indices[rank]] = -np.inf
    return pa.table(
        {
            "symbol": symbols.take(np.tile(rows, top_k)),
            "peer": peers.take(peer_indices.ravel()),
            "correlation": values.ravel(),
        }
    )
