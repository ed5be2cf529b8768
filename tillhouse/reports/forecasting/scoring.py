"""Forecast evaluation on held-out sales."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, sqrt, struct

from tillhouse.sources.views import publish_view

log = logging.getLogger(__name__)


def compute_forecast_errors(
    df: DataFrame, actual_col: str, methods: Mapping[str, Column]
) -> DataFrame:
    """Return one row per forecasting ``method`` with its sum of squared errors, RMSE, MAE and mean error."""
    errors = {
        name: forecast.cast("double") - col(actual_col)
        for name, forecast in methods.items()
    }
    metrics = [
        struct(
            lit(name).alias("method"),
            count("*").alias("row_count"),
            F.sum(error * error).alias("squared_error"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("mean_error"),
        )
        for name, error in errors.items()
    ]
    return df.agg(array(*metrics).alias("scores")).select(inline("scores"))


def report_errors(metrics: DataFrame, view: str) -> None:
    """Publish the output of :func:`compute_forecast_errors` as a view and log each row."""
    for row in publish_view(metrics, view).collect():
        log.info("%s: %s", view, row.asDict())
