"""Check that results can be recomputed after all executor state is lost."""

import pytest

from tests.support.results import assert_same_rows
from tests.support.stops import simulate_executor_loss
from tillhouse.jobs import get_all_jobs


@pytest.mark.parametrize(
    "name",
    [
        "fifo_issue_cost",
        "abc_reclassification",
        "base_price_repair",
        "sop_demand_forecast",
    ],
)
def test_recomputes_same_result_after_executor_loss(
    spark, sample_folder, as_if_large, name
):
    result_df = get_all_jobs()[name](spark, sample_folder)
    expected_rows = result_df.collect()
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "nothing may live on executors alone"
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected_rows)
