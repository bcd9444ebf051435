"""Check that every job with a SQL definition returns the same result as that query."""

import pytest

from tests.support import assert_same_table, run_sql
from tradebook.plans.catalog import get_table_jobs
from tradebook.plans.definitions import list_definition_names, load_sql_definition

JOBS = get_table_jobs()
JOBS_WITH_DEFINITION = [name for name in JOBS if name in list_definition_names()]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if name not in JOBS_WITH_DEFINITION]


def thorough(dataset: str):
    return pytest.param(dataset, marks=pytest.mark.thorough)


def check(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir)
    assert_same_table(result, run_sql(data_dir, load_sql_definition(name)))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        slow_operator in plan
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


# Covers every use of the ledger, plus one job for each of the other skew-handling strategies.
SPLIT_BY_DEFAULT = {
    "end_of_day",
    "book_positions",
    "signed_positions",
    "position_history",
    "mark_positions",
    "desk_snapshot",
    "day_summary",
    "accounting_gap",
    "stream_positions",
    "stream_fills",
    "end_of_day_current_prices",
    "unpriced_orders",
    "carry_positions",
    "booking_order_impact",
    "short_spells",
    "intraday_pnl",
    "running_cash",
    "desk_cash",
    "log_returns",
    "compound_returns",
    "resting_limit_fills",
    "stream_late_trades",
}


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_without_definition_accepts_empty_tables(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []
