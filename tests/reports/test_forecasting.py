from datetime import date, timedelta

import numpy as np
import pytest

from tests.support.results import (
    assert_matches_sql,
    collect_as_dict,
    collect_rows,
    copy_with_sales,
)
from tillhouse.definitions import sql_definition
from tillhouse.operators.share_model import forecast_volume
from tillhouse.reports.forecasting.brands import (
    brand_forecast_errors,
    brand_sales_forecast,
)
from tillhouse.reports.forecasting.demand import (
    demand_forecast_errors,
    sop_demand_forecast,
)
from tillhouse.reports.forecasting.planning import abc_reclassification, sop_base
from tillhouse.sources.stored import StoredTable

# Per model: the job, its forecast column, the SQL definition of its other columns, and the holdout start date.
MODELS = [
    pytest.param(
        brand_sales_forecast,
        "forecastsales_usd",
        "held_out_brand_sales",
        "2026-09-01",
        id="brands",
    ),
    pytest.param(
        sop_demand_forecast,
        "forecast_qty",
        "held_out_demand",
        "2026-10-01",
        id="demand",
    ),
]


@pytest.mark.parametrize("tables", ["sample_folder", "rough_folder", "empty_folder"])
@pytest.mark.parametrize(("job", "column", "definition", "held_out"), MODELS)
def test_every_series_has_finite_non_negative_forecast(
    spark, request, tables, job, column, definition, held_out
):
    folder = request.getfixturevalue(tables)
    forecast_df = job(spark, folder)
    assert_matches_sql(forecast_df.drop(column), sql_definition(definition), folder)
    assert all(
        np.isfinite(value) and value >= 0
        for (value,) in collect_rows(forecast_df, column)
    )


@pytest.mark.parametrize(("job", "column", "definition", "held_out"), MODELS)
def test_holdout_sales_do_not_leak_into_forecast(
    spark, sample_folder, tmp_path, job, column, definition, held_out
):
    train_folder = copy_with_sales(
        sample_folder, tmp_path, f"FROM factsales WHERE transdate < '{held_out}'"
    )
    train_only_df, full_df = (
        job(spark, folder).drop("actual_usd", "actual_qty")
        for folder in (train_folder, sample_folder)
    )
    assert collect_rows(train_only_df) == collect_rows(full_df)


def test_brand_model_uses_sales_older_than_two_years(spark, sample_folder, tmp_path):
    two_year_folder = copy_with_sales(
        sample_folder, tmp_path, "FROM factsales WHERE transdate >= '2024-09-03'"
    )
    recent_df, full_df = (
        brand_sales_forecast(spark, folder)
        for folder in (two_year_folder, sample_folder)
    )
    assert collect_rows(recent_df.drop("forecastsales_usd")) == collect_rows(
        full_df.drop("forecastsales_usd")
    )
    assert collect_rows(recent_df) != collect_rows(full_df)


@pytest.mark.parametrize("tables", ["sample_folder", "large_sample_folder"])
def test_models_outperform_baselines(spark, request, tables):
    folder = request.getfixturevalue(tables)
    demand_errors = collect_as_dict(
        demand_forecast_errors(spark, folder), "method", "squared_error"
    )
    assert demand_errors["model"] < min(
        demand_errors["monthly mean"], demand_errors["zero"]
    )
    brand_errors = collect_as_dict(
        brand_forecast_errors(spark, folder), "method", "squared_error"
    )
    assert brand_errors["model"] < min(brand_errors["last year"], brand_errors["zero"])


def test_persisted_brand_forecast_store_totals_are_within_error_bound(
    spark, large_sample_folder, target
):
    brand_sales_forecast(spark, large_sample_folder, target=target)
    store_totals_df = (
        StoredTable(spark, target)
        .read()
        .groupBy("warehouseid")
        .sum("forecastsales_usd", "actual_usd")
    )
    forecast, actual = np.array(
        [row[1:] for row in store_totals_df.collect()], dtype=float
    ).T
    assert np.sum((forecast - actual) ** 2) < 0.5 * np.sum(actual**2)


def test_constant_sales_produce_constant_forecast(spark, folder_of):
    lines = [
        {"transdate": str(date(2026, 10, 31) - timedelta(days))} for days in range(800)
    ]
    folder = folder_of(factsales=lines, dimproduct=[{"ltbrand": "B"}])
    assert [
        value
        for (value,) in collect_rows(
            brand_sales_forecast(spark, folder), "forecastsales_usd"
        )
    ] == pytest.approx([50] * 61)
    assert collect_rows(sop_demand_forecast(spark, folder), "forecast_qty")[0][
        0
    ] == pytest.approx(31, rel=0.03)


def test_volume_forecast_applies_prior_year_seasonality():
    volumes = [20_000.0] * 11 + [15_000.0] + [10_000.0] * 12
    assert forecast_volume(volumes, 12) == pytest.approx(30_000, rel=0.01)
    assert forecast_volume(volumes[:12] + [0.0] * 12, 12) == 20_000


def test_planning_view_respects_as_of_date_and_lookback_windows(spark, folder_of):
    folder = folder_of(
        dimproduct=[{"productname": "Kite"}, {}, {"pgdescription": "DELISTED"}],
        factsales=[
            {"transdate": day, "qty": qty}
            for day, qty in [("2025-11-30", 1), ("2025-12-01", 2), ("2026-02-28", 4)]
        ],
        factstock=[
            {
                "feed": "monthly",
                "finyear": "2025-26",
                "finmonth": "jan",
                "total_stk_qty": 8,
            }
        ],
    )
    sop_base(spark, folder, as_of=date(2026, 2, 28), stock_months=2, sales_months=3)
    planning_df = spark.table("planning_base")
    month_columns = [
        "qtyoh_1m_ago",
        "qtyoh_0m_ago",
        "qtysold_2m_ago",
        "qtysold_1m_ago",
        "qtysold_0m_ago",
    ]
    assert [
        name for name in planning_df.columns if name.endswith("m_ago")
    ] == month_columns
    assert collect_rows(planning_df, "productname", *month_columns) == [
        ("Kite", 8, 0, 2, 0, 4),
        (None,) * 6,
    ]


def test_abc_classes_change_exactly_at_cumulative_share_thresholds(
    spark, folder_of, either_size
):
    sales = [40, 40, 15, 5, -3]
    folder = folder_of(
        dimproduct=[{}] * 6,
        factsales=[
            {"productkey": key, "netsales": amount}
            for key, amount in enumerate(sales, start=1)
        ],
    )
    assert collect_rows(
        abc_reclassification(spark, folder), "productkey", "share_before", "new_flag"
    ) == [
        (1, 0.0, "A"),
        (2, 0.4, "A"),
        (3, 0.8, "B"),
        (4, 0.95, "C"),
        (5, None, "C"),
        (6, None, "C"),
    ]
