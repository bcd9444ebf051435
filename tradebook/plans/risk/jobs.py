"""Jobs that compute desk risk metrics at closing marks."""

from pyspark.sql import DataFrame, SparkSession

from tradebook.functions.prices import DEFAULT_VOLATILITY
from tradebook.operators import risk
from tradebook.operators.marks import closing_marks
from tradebook.sources.inputs import InputTables


def top_exposures(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the largest closing positions and book concentration per desk and day."""
    inputs = InputTables(spark, data_dir)
    return risk.top_exposures(inputs.trades, closing_marks(inputs.quotes), top)


def firm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute firm-wide exposure per symbol and the amount netted across desks."""
    inputs = InputTables(spark, data_dir)
    return risk.firm_exposure(inputs.trades, closing_marks(inputs.quotes))


def desk_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's cumulative P&L and drawdowns."""
    inputs = InputTables(spark, data_dir)
    return risk.desk_drawdown(inputs.trades, closing_marks(inputs.quotes))


def scenario_pnl(
    spark: SparkSession, data_dir: str, annual_vol: float = DEFAULT_VOLATILITY
) -> DataFrame:
    """Compute P&L per desk and scenario, giving the full distribution used for value at risk."""
    inputs = InputTables(spark, data_dir)
    return risk.scenario_pnl(
        inputs.trades,
        closing_marks(inputs.quotes),
        inputs.table("stress_shocks"),
        annual_vol,
    )


def stress_pnl(
    spark: SparkSession, data_dir: str, annual_vol: float = DEFAULT_VOLATILITY
) -> DataFrame:
    """Compute each desk's worst-case P&L and value at risk across all supplied scenarios."""
    inputs = InputTables(spark, data_dir)
    return risk.stress_pnl(
        inputs.trades,
        closing_marks(inputs.quotes),
        inputs.table("stress_shocks"),
        annual_vol,
    )
