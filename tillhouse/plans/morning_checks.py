"""Data quality checks that run every morning, before reports are used."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.codes import REPORTING_DAY
from tillhouse.reports.monitoring.loads import (
    daily_load_monitor,
    date_coverage,
    freshness_by_movement,
)
from tillhouse.reports.monitoring.months import (
    inventory_mom,
    statement_batches,
    statement_by_company,
)
from tillhouse.sources.scratch import make_scratch_path
from tillhouse.sources.views import publish_view

CHECKS = {
    "date_coverage": date_coverage,
    "freshness_by_movement": freshness_by_movement,
    "daily_load_monitor": daily_load_monitor,
    "inventory_mom": inventory_mom,
    "statement_by_company": statement_by_company,
    "statement_batches": statement_batches,
}


def daily_validation_run(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    as_of: date = REPORTING_DAY
) -> DataFrame:
    """Run all morning checks for a reporting day, and return the date coverage of each fact table.

    Each result is written to ``TARGET/NAME`` and published as a view of that name. The checks are independent,
    so they run concurrently.
    """
    target = target or make_scratch_path(spark, "morning_checks")

    @inheritable_thread_target(spark)
    def run_check(name: str) -> DataFrame:
        return publish_view(CHECKS[name](spark, folder, as_of=as_of), name, target)

    with ThreadPoolExecutor(len(CHECKS)) as pool:
        results = dict(zip(CHECKS, pool.map(run_check, CHECKS)))
    return results["date_coverage"]
