"""Client segmentation based on order behaviour.

Orders are first aggregated to four sufficient statistics per client for a segment's Poisson counts and
log-normal sizes. Later passes read only that one row per client, so high-volume clients cause no skew.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    ln,
    log1p,
    mode,
    percentile,
    size,
    sqrt,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType

from tradebook.days import collect_trading_days
from tradebook.functions.literals import typed_literal
from tradebook.models.evaluation import collect_parameters
from tradebook.operators.clients import aggregate_order_features
from tradebook.session import materialize
from tradebook.sources.schemas import DOUBLE, TEXT, record

TEST_ID_ENDINGS = ("0", "1", "2", "3")

_COMPONENTS_TYPE = ArrayType(
    record(
        segment=TEXT,
        weight=DOUBLE,
        mean_orders_per_day=DOUBLE,
        size_mu=DOUBLE,
        size_sigma=DOUBLE,
    )
)
_MIN_PARAMETER_VALUE = 0.01
_MIN_EFFECTIVE_COUNT = 1e-9
_DECILES = [decile / 10 for decile in range(1, 10)]


def fit_segment_mixture(
    accounts: DataFrame, orders: DataFrame, segments: DataFrame, iterations: int = 10
) -> DataFrame:
    """Refit the segment parameters by expectation-maximisation, ignoring the accounts' labels.

    Components are initialised from ``segments`` with equal weights. Each iteration is one aggregation over the accounts.
    """
    n_days = len(collect_trading_days(orders))
    account_features = materialize(
        _build_account_features(accounts, orders).drop("client_id", "segment")
    )
    equal_weight = 1 / segments.agg(count("*")).scalar()
    components = _clamp_component_params(segments.withColumn("weight", equal_weight))
    for _ in range(iterations):
        components = _run_em_step(
            account_features, _components_to_literal(components), n_days
        )
    return components


def predict_client_segments(
    accounts: DataFrame, orders: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return every account with its ``data_split`` and the most probable segment given its orders.

    Segment parameters are fitted on the TRAIN accounts only, using trimmed means for robustness to
    mislabelled accounts and very large clients.
    """
    known_segments = [
        row.segment for row in collect_parameters(segments.select("segment"))
    ]
    data_split = (
        when(~coalesce(col("segment").isin(known_segments), lit(False)), "UNLABELLED")
        .when(substring("client_id", -1, 1).isin(*TEST_ID_ENDINGS), "TEST")
        .otherwise("TRAIN")
    )
    account_features = materialize(
        _build_account_features(accounts, orders).withColumn("data_split", data_split)
    )

    def trimmed_mean(value: Column, default: float) -> Column:
        """Return the mean of the deciles. Rounding reduces cardinality, so exact percentiles need little memory."""
        deciles = percentile(F.round(value, 2), _DECILES)
        return coalesce(
            aggregate(deciles, lit(0.0), lambda acc, x: acc + x / len(_DECILES)),
            lit(default),
        )

    n_sized = col("n_sized")
    sample_variance = when(
        n_sized > 1, col("log_qty_variance") * n_sized / (n_sized - 1)
    )
    fitted_params = (
        account_features.filter(col("data_split") == "TRAIN")
        .groupBy("segment")
        .agg(
            count("*").alias("weight"),
            trimmed_mean(col("n_orders"), 0.0).alias("mean_orders_per_day"),
            trimmed_mean(when(n_sized > 0, col("mean_log_qty")), 0.0).alias("size_mu"),
            sqrt(trimmed_mean(sample_variance, 1.0)).alias("size_sigma"),
        )
    )
    components = _components_to_literal(_clamp_component_params(fitted_params))
    # The rates were fitted over the whole period, so treat it as a single day.
    scores = _log_posteriors(components, n_days=1)
    best_match = array_max(
        arrays_zip(scores.alias("score"), components["segment"].alias("segment"))
    )
    return account_features.select(
        "client_id",
        "segment",
        "data_split",
        best_match["segment"].alias("predicted_segment"),
    )


def compute_accuracy_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the TEST accounts for the model and for a baseline predicting the TRAIN majority class."""
    split = col("data_split")
    segment = col("segment")
    majority_class = (
        predictions.filter(split == "TRAIN").agg(mode("segment", True)).scalar()
    )
    return (
        predictions.filter(split == "TEST")
        .withColumn("commonest", majority_class)
        .agg(
            count("*").alias("n_test"),
            avg((segment == col("predicted_segment")).cast("int")).alias(
                "model_accuracy"
            ),
            avg((segment == col("commonest")).cast("int")).alias("baseline_accuracy"),
        )
    )


def cluster_clients(orders: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster clients with k-means on ``activity`` (log1p of the order count) and ``mean_log_qty``."""
    feature_cols = ["activity", "mean_log_qty"]
    clients_with_sizes = aggregate_order_features(orders).filter(col("n_sized") > 0)
    # Round so that clients with the same behaviour get identical features regardless of summation order.
    clients = materialize(
        clients_with_sizes.select(
            "client_id",
            log1p("n_orders").alias("activity"),
            F.round("mean_log_qty", 12).alias("mean_log_qty"),
        )
    )
    distinct_points = sorted(
        map(list, clients.select(*feature_cols).distinct().take(n_clusters + 1))
    )
    if len(distinct_points) <= n_clusters:
        cluster_id = (
            array_position(
                typed_literal(distinct_points, "array<array<double>>"),
                array(*feature_cols),
            )
            - 1
        )
        return clients.withColumn("cluster_id", cluster_id)

    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        clients
    )
    model = KMeans(
        k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=50, tol=0.005
    ).fit(vectors)
    return model.transform(vectors).select(
        *clients.columns, col("prediction").cast("long").alias("cluster_id")
    )


def _build_account_features(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Join every account to its order features, filling with zeros where it has no orders or no sizes."""
    return accounts.join(aggregate_order_features(orders), "client_id", "left").fillna(
        0
    )


def _clamp_component_params(components: DataFrame) -> DataFrame:
    """Clamp rates and standard deviations to a minimum value to avoid degenerate components."""
    clamped_cols = {
        name: greatest(name, lit(_MIN_PARAMETER_VALUE))
        for name in ("mean_orders_per_day", "size_sigma")
    }
    return components.withColumns(clamped_cols).select(
        *_COMPONENTS_TYPE.elementType.names
    )


def _components_to_literal(components: DataFrame) -> Column:
    return typed_literal(
        [row.asDict() for row in sorted(collect_parameters(components))],
        _COMPONENTS_TYPE,
    )


def _squared_deviations(size_mu: Column) -> Column:
    """Return the sum of squared deviations of an account's log sizes from ``size_mu``."""
    return col("n_sized") * (
        col("log_qty_variance") + (col("mean_log_qty") - size_mu) ** 2
    )


def _log_posteriors(components: Column, n_days: int) -> Column:
    """Return an account's unnormalised log posterior (log weight plus log-likelihood) for each component."""

    def log_posterior(component: Column) -> Column:
        rate = component["mean_orders_per_day"]
        sigma = component["size_sigma"]
        count_loglik = col("n_orders") * ln(rate) - rate * n_days
        size_loglik = -col("n_sized") * ln(sigma) - _squared_deviations(
            component["size_mu"]
        ) / (2 * sigma * sigma)
        return (
            coalesce(ln(component["weight"]), lit(-math.inf))
            + count_loglik
            + size_loglik
        )

    return transform(components, log_posterior)


def _run_em_step(
    account_features: DataFrame, components: Column, n_days: int
) -> DataFrame:
    """Run one expectation-maximisation step. Sizes are centred on the previous mean for numerical stability."""
    responsibilities = (
        account_features.withColumn("scores", _log_posteriors(components, n_days))
        .withColumn("best", array_repeat(array_max("scores"), size("scores")))
        .withColumn(
            "odds",
            zip_with("scores", "best", lambda score, max_score: exp(score - max_score)),
        )
        .withColumn(
            "all_odds", expr("aggregate(odds, 0D, (so_far, next) -> so_far + next)")
        )
        .select(
            *account_features.columns,
            "all_odds",
            inline(arrays_zip(components.alias("old"), "odds"))
        )
        .withColumn("share", col("odds") / col("all_odds"))
    )
    # Add a placeholder row per component so that it stays in the result even if there are no accounts.
    placeholders = account_features.sparkSession.range(1).select(
        explode(components).alias("old")
    )
    old_params = col("old")
    n_sized = col("n_sized")

    def weighted_ratio(numerator: Column, denominator: Column | int) -> Column:
        weighted_count = F.sum(col("share") * denominator)
        return when(
            weighted_count >= _MIN_EFFECTIVE_COUNT,
            F.sum(col("share") * numerator) / weighted_count,
        )

    rate = weighted_ratio(col("n_orders"), n_days)
    mean_delta = weighted_ratio(
        n_sized * (col("mean_log_qty") - old_params["size_mu"]), n_sized
    )
    variance = (
        weighted_ratio(_squared_deviations(old_params["size_mu"]), n_sized)
        - mean_delta * mean_delta
    )
    return _clamp_component_params(
        responsibilities.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(old_params)
        .agg(
            old_params["segment"].alias("segment"),
            coalesce(avg("share"), old_params["weight"]).alias("weight"),
            coalesce(rate, old_params["mean_orders_per_day"]).alias(
                "mean_orders_per_day"
            ),
            (old_params["size_mu"] + zeroifnull(mean_delta)).alias("size_mu"),
            coalesce(sqrt(F.abs(variance)), old_params["size_sigma"]).alias(
                "size_sigma"
            ),
        )
    )
