"""Pooled forecasting model for a large number of short, sparse sales series.

A single series is too noisy to estimate its own seasonality or trend, but all series share those of the business.
The forecast is therefore the product of total business volume and the series' share of it. The share is a weighted
sum of the series' past shares, with weights fitted across all series by least squares.

Histories are arrays of period totals, most recent first. ``volumes`` holds the business totals for the same periods.
"""

from collections.abc import Sequence
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit

# Number of recent periods used to estimate the current level.
RECENT_PERIODS = 3

# Prior feature weights, and the strength of the prior as an equivalent number of sales.
PRIOR_WEIGHTS = (0.45, 0.25, 0.3)
PRIOR_SALES = 100

# Bounds on the seasonal factor, and the smoothing volume that shrinks low-volume estimates towards 1.
SEASON_BOUNDS = (0.5, 2.0)
SEASON_PRIOR_VOLUME = 200


def forecast_volume(
    volumes: Sequence[float], periods_per_year: int, ahead: int = 1
) -> float:
    """Forecast total volume ``ahead`` periods out by scaling the current level by last year's seasonal factor."""
    level = fmean(volumes[:RECENT_PERIODS])
    last_year_volumes = volumes[periods_per_year : periods_per_year + RECENT_PERIODS]
    seasonal_factor = 1.0
    if min(last_year_volumes) > 0:
        seasonal_factor = (volumes[-ahead % periods_per_year] + SEASON_PRIOR_VOLUME) / (
            fmean(last_year_volumes) + SEASON_PRIOR_VOLUME
        )
    return max(level, 0.0) * float(np.clip(seasonal_factor, *SEASON_BOUNDS))


def _mean_share(
    origin: Column, volumes: Sequence[float], start_lag: int, count: int
) -> Column:
    """Compute a series' mean share over ``count`` periods, starting ``start_lag`` periods before the origin."""
    inverse_volumes = lit([1 / volume if volume > 0 else 0.0 for volume in volumes])
    shares = [
        col("history")[origin + lag] * inverse_volumes[origin + lag]
        for lag in range(start_lag, start_lag + count)
    ]
    return greatest(sum(shares[1:], shares[0]) / count, lit(0.0))


def _build_features(
    origin: Column, volumes: Sequence[float], periods_per_year: int
) -> list[Column]:
    """Build three features: the latest share, the recent mean share, and that mean capped at its year-ago level.

    The last feature distinguishes steady sellers, which keep their share, from launches, whose share decays.
    """
    recent_share = _mean_share(origin, volumes, 0, RECENT_PERIODS)
    steady_share = least(
        recent_share,
        _mean_share(origin, volumes, periods_per_year - RECENT_PERIODS, RECENT_PERIODS),
    )
    return [_mean_share(origin, volumes, 0, 1), recent_share, steady_share]


def fit_share_model(
    series: DataFrame,
    volumes: Sequence[float],
    periods_per_year: int,
    horizon: int = 1,
    sale_size: float = 1.0,
) -> Column:
    """Fit the model on the ``history`` of all series and return an expression for a series' forecast share.

    Every past period with a year of prior history is a training example. Executors aggregate the examples into
    the normal equations, so only twelve values are collected to the driver. ``sale_size`` is the amount of a
    typical sale. Errors are weighted as for count data, so that no best seller dominates the fit.
    """
    share_per_sale = sale_size / max(fmean(volumes[:RECENT_PERIODS]), 1.0)
    origin = col("origin")
    origins = [
        lag
        for lag in range(horizon, len(volumes) - periods_per_year + 1)
        if volumes[lag] > 0
    ]
    features_and_target = [
        *_build_features(origin, volumes, periods_per_year),
        _mean_share(origin, volumes, -horizon, horizon),
    ]
    examples = (
        series.select(
            "history", explode(lit(origins).cast("array<int>")).alias("origin")
        )
        .select(*(value / share_per_sale for value in features_and_target))
        .toDF("latest", "recent", "steady", "next")
        .filter(col("recent") + col("latest") > 0)
    )
    # Decimal sums are independent of row order, which keeps the fitted weights deterministic.
    moments = [
        F.sum(
            (col(left) * col(right) / (col("recent") + 1)).cast("decimal(38,8)")
        ).cast("double")
        for left, right in product(examples.columns[:-1], examples.columns)
    ]
    moment_matrix = np.array(
        [value or 0.0 for value in examples.agg(*moments).first()]
    ).reshape(len(PRIOR_WEIGHTS), -1)
    prior_precision = PRIOR_SALES * np.eye(len(PRIOR_WEIGHTS))
    weights = np.linalg.solve(
        moment_matrix[:, :-1] + prior_precision,
        moment_matrix[:, -1] + prior_precision @ PRIOR_WEIGHTS,
    )
    terms = [
        feature * float(weight)
        for feature, weight in zip(
            _build_features(lit(0), volumes, periods_per_year), weights
        )
    ]
    return greatest(sum(terms[1:], terms[0]), lit(0.0))
