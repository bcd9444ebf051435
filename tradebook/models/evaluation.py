"""Model evaluation on a holdout set of the most recent days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tradebook.operators.skew import BROADCAST_BYTES_CONF, fits_broadcast
from tradebook.session import materialize

TEST_DAYS = 2


def is_test_day(days: Sequence[date], n_test_days: int = TEST_DAYS) -> Column:
    """Return whether ``trade_date`` is in the last ``n_test_days`` of ``days``, which must be sorted ascending."""
    return col("trade_date").isin(list(days[-n_test_days:]))


def compute_error_metrics(
    predictions: DataFrame,
    actual_col: str,
    model_col: str,
    baseline_col: str,
    power: int = 1,
) -> DataFrame:
    """Compute model and baseline MAE (``power=1``) or MSE (``power=2``) over rows with a non-null baseline."""

    def mean_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col(actual_col).cast("double")) ** power)

    return predictions.filter(col(baseline_col).isNotNull()).agg(
        count("*").alias("n_test"),
        mean_error(model_col).alias("model_error"),
        mean_error(baseline_col).alias("baseline_error"),
    )


def collect_parameters(parameters: DataFrame) -> list[Row]:
    """Collect model parameters to the driver. Every task needs all of them, so they must fit the broadcast limit."""
    parameters = materialize(parameters)
    if not fits_broadcast(parameters):
        raise ValueError(
            f"the rows of {parameters.columns} exceed {BROADCAST_BYTES_CONF}"
        )
    return parameters.collect()
