"""Daily core sales forecast per store and brand for the coming weeks, trained on the full sales history."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    flatten,
    floor,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions.classes import CORE_RETAIL
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import zero_if_null, usd, usd_totals
from tillhouse.operators.grouping import once_per_record
from tillhouse.operators.share_model import forecast_volume, fit_share_model
from tillhouse.reports.forecasting.scoring import compute_forecast_errors, report_errors
from tillhouse.sources.scratch import checkpoint, make_scratch_path
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

SERIES_KEYS = ["warehouseid", "brand"]

# Periods span whole weeks, so each has the same weekday mix and weekdays align year over year.
PERIOD_DAYS = 28
PERIODS_PER_YEAR = 13
YEAR_DAYS = PERIOD_DAYS * PERIODS_PER_YEAR

# Shorter histories are zero-padded to this many periods.
MIN_PERIODS = 2 * PERIODS_PER_YEAR

# Only store-brand pairs with sales in this many days up to the cutoff are forecast.
ACTIVE_DAYS = 91

# The backtest's last training day and its forecast horizon.
CUTOFF = date(2026, 8, 31)
HORIZON_DAYS = 61


def _aggregate_daily_sales(wh: Warehouse, end_date: date) -> DataFrame:
    """Aggregate core USD ``sales`` and the sales line count (``lines``) per store, brand and day."""
    return (
        wh.sales.filter(in_date_range(last=end_date))
        .transform(
            once_per_record, *PRODUCT_KEYS, "locationkey", "trans_day", "netsales"
        )
        .drop("recid")
        .withColumn("lines", lit(1))
        .transform(wh.with_sales_level, "brand", sums=["netsales", "lines"])
        .transform(wh.with_rate)
        .filter(col("sales_level") == CORE_RETAIL)
        .dropna(subset=[*SERIES_KEYS, "rate"])
        .groupBy(*SERIES_KEYS, "trans_day")
        .agg(*usd_totals(sales=usd("netsales")), F.sum("lines").alias("lines"))
    )


def _build_series(
    daily_sales: DataFrame, cutoff: date, days: int, num_periods: int
) -> DataFrame:
    """Build the sales time series, with one row per store and brand.

    ``history`` and ``idle_days`` (days since the last sale) use training data only. ``scored`` maps dates to
    sales for the forecast horizon and the same days a year earlier.
    """
    days_ago = datediff(lit(cutoff), "trans_day")
    is_training = days_ago >= 0
    is_scored = ~is_training | (days_ago - YEAR_DAYS).between(-days, -1)
    history = transform(
        lit(list(range(num_periods))),
        lambda lag: zero_if_null(try_element_at("history", lag)),
    )
    # A series has at most one row per day, so both aggregations can share one shuffle.
    return (
        daily_sales.repartition(*SERIES_KEYS)
        .groupBy(
            *SERIES_KEYS, floor(days_ago / PERIOD_DAYS).cast("int").alias("period")
        )
        .agg(
            F.sum("sales").cast("double").alias("sales"),
            F.min(when(is_training, days_ago)).alias("idle_days"),
            collect_list(when(is_scored, struct("trans_day", "sales"))).alias("scored"),
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            map_from_entries(collect_list(struct("period", "sales"))).alias("history"),
            F.min("idle_days").alias("idle_days"),
            map_from_entries(flatten(collect_list("scored"))).alias("scored"),
        )
        .withColumn("history", history)
    )


def _forecast_daily_volumes(
    line_counts: Mapping[date, int], volumes: Sequence[float], cutoff: date, days: int
) -> list[float]:
    """Forecast daily line counts after the cutoff by allocating each period's volume by weekday share."""
    # The history may include a partial week, so some weekdays can occur once more than others.
    history_days = (cutoff - min(line_counts, default=cutoff)).days + 1
    weekday_counts = Counter(
        (cutoff - timedelta(days=lag)).weekday() for lag in range(history_days)
    )
    weekday_weights = Counter(dict.fromkeys(range(7), 1))
    for day, count in sorted(line_counts.items()):
        weekday_weights[day.weekday()] += (
            count * history_days / (7 * weekday_counts[day.weekday()])
        )
    weeks_per_period = PERIOD_DAYS / 7
    return [
        forecast_volume(
            volumes, PERIODS_PER_YEAR, ahead=math.ceil(days_ahead / PERIOD_DAYS)
        )
        / weeks_per_period
        * weekday_weights[(cutoff + timedelta(days=days_ahead)).weekday()]
        / weekday_weights.total()
        for days_ahead in range(1, days + 1)
    ]


def _collect_volume_history(
    daily_sales: DataFrame, cutoff: date
) -> tuple[dict[date, int], list[float], float]:
    """Return total line counts per training day and per period since the first sale, and the mean USD per line."""
    # Collects only one row per calendar day to the driver.
    daily_totals = (
        daily_sales.filter(in_date_range(last=cutoff))
        .groupBy("trans_day")
        .agg(F.sum("lines"), F.sum(F.abs("sales")))
    )
    daily_totals = daily_totals.collect()
    line_counts = {day: count for day, count, _ in daily_totals}
    volumes = [0.0] * max(
        (cutoff - min(line_counts, default=cutoff)).days // PERIOD_DAYS + 1, MIN_PERIODS
    )
    for day, count in line_counts.items():
        volumes[(cutoff - day).days // PERIOD_DAYS] += count
    total_abs_sales = float(sum(amount for _, _, amount in daily_totals))
    return (
        line_counts,
        volumes,
        total_abs_sales / sum(volumes) if total_abs_sales else 1.0,
    )


def _run_backtest(wh: Warehouse, cutoff: date, days: int) -> DataFrame:
    """Return the daily forecast with ``actual_usd`` and ``last_year_usd`` (same weekday a year earlier)."""
    daily_sales = checkpoint(_aggregate_daily_sales(wh, cutoff + timedelta(days=days)))
    line_counts, volumes, mean_line_usd = _collect_volume_history(daily_sales, cutoff)
    series = checkpoint(_build_series(daily_sales, cutoff, days, len(volumes)))
    share = fit_share_model(
        series,
        volumes,
        PERIODS_PER_YEAR,
        max(round(days / PERIOD_DAYS), 1),
        mean_line_usd,
    )
    daily_volumes = _forecast_daily_volumes(line_counts, volumes, cutoff, days)
    forecast_date = date_add(lit(cutoff), col("index") + 1)
    return (
        series.filter(col("idle_days") < ACTIVE_DAYS)
        .withColumn("share", share)
        .select("*", posexplode(lit(daily_volumes)).alias("index", "volume"))
        .select(
            forecast_date.alias("forecastdate"),
            *SERIES_KEYS,
            (col("share") * col("volume")).alias("forecastsales_usd"),
            zero_if_null(try_element_at("scored", forecast_date)).alias("actual_usd"),
            zero_if_null(
                try_element_at("scored", date_sub(forecast_date, YEAR_DAYS))
            ).alias("last_year_usd"),
        )
    )


def _evaluate_backtest(backtest: DataFrame) -> DataFrame:
    methods = {
        "model": col("forecastsales_usd"),
        "last year": col("last_year_usd"),
        "zero": lit(0),
    }
    return compute_forecast_errors(backtest, "actual_usd", methods)


def brand_sales_forecast(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: date = CUTOFF,
    days: int = HORIZON_DAYS,
    target: str | None = None
) -> DataFrame:
    """Forecast and save daily core USD sales per store and brand for the ``days`` days after the cutoff.

    Sales after the cutoff are held out and appear only as ``actual_usd``. Error metrics for the model and the
    prior-year and zero baselines are logged and published as the view ``brand_forecast_errors``.
    """
    table = StoredTable(spark, target or make_scratch_path(spark, "brand_forecast"))
    forecast = table.replace(
        _run_backtest(Warehouse(spark, folder), cutoff, days)
    ).read()
    report_errors(_evaluate_backtest(forecast), "brand_forecast_errors")
    return forecast.drop("last_year_usd")


def brand_forecast_errors(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF, days: int = HORIZON_DAYS
) -> DataFrame:
    """Evaluate the brand forecast on the holdout period against the prior-year and zero baselines."""
    return _evaluate_backtest(_run_backtest(Warehouse(spark, folder), cutoff, days))
