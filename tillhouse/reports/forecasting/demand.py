"""One-month-ahead unit demand forecast per product, trained on the planning table's monthly sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tillhouse.codes import REPORTING_DAY
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.share_model import forecast_volume, fit_share_model
from tillhouse.reports.forecasting.planning import (
    pivot_monthly_sales,
    get_planned_products,
)
from tillhouse.reports.forecasting.scoring import compute_forecast_errors, report_errors
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

MONTHS_PER_YEAR = 12
HISTORY_MONTHS = 24


def _build_forecast(wh: Warehouse, as_of: date) -> DataFrame:
    history = array(
        *(zero_if_null(f"qtysold_{lag}m_ago") for lag in range(1, HISTORY_MONTHS + 1))
    )
    products = checkpoint(
        get_planned_products(wh)
        .join(pivot_monthly_sales(wh, as_of, HISTORY_MONTHS + 1), PRODUCT_KEYS, "left")
        .select(
            *PRODUCT_KEYS,
            history.cast("array<double>").alias("history"),
            zero_if_null("qtysold_0m_ago").alias("actual_qty"),
        )
    )
    month_cols = [col("history")[i] for i in range(HISTORY_MONTHS)]
    # Sums of whole units are exact regardless of row order, so the training volumes are deterministic.
    volumes = [
        float(total or 0)
        for total in products.agg(*(F.sum(F.round(qty)) for qty in month_cols)).first()
    ]
    share = fit_share_model(products, volumes, MONTHS_PER_YEAR)
    return products.select(
        "productkey",
        "company",
        (share * forecast_volume(volumes, MONTHS_PER_YEAR)).alias("forecast_qty"),
        "actual_qty",
        (sum(month_cols[1:], month_cols[0]) / HISTORY_MONTHS).alias("baseline_qty"),
    )


def _evaluate_forecast(forecast: DataFrame) -> DataFrame:
    methods = {
        "model": col("forecast_qty"),
        "monthly mean": col("baseline_qty"),
        "zero": lit(0),
    }
    return compute_forecast_errors(forecast, "actual_qty", methods)


def sop_demand_forecast(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Forecast each listed product's unit sales for the month of ``as_of`` from the previous 24 months.

    The target month's sales are held out and returned as ``actual_qty``; ``baseline_qty`` is the 24-month mean.
    Error metrics for the model and the mean and zero baselines are logged and published as the view
    ``demand_forecast_errors``.
    """
    forecast = _build_forecast(Warehouse(spark, folder), as_of)
    report_errors(_evaluate_forecast(forecast), "demand_forecast_errors")
    return forecast


def demand_forecast_errors(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Evaluate the demand forecast on the holdout month against the 24-month mean and zero baselines."""
    return _evaluate_forecast(_build_forecast(Warehouse(spark, folder), as_of))
