"""Test sketch estimates against their error bounds and the column catalog against the source files."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.results import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    copy_with_sales,
)
from tests.support.tables import get_column_types
from tillhouse.definitions import sql_definition
from tillhouse.reports.monitoring.integrity import column_catalog
from tillhouse.reports.sales.receipts import (
    QUANTILE_ACCURACY,
    QUANTILES,
    approx_margin_quantiles,
    approx_transaction_counts,
)
from tillhouse.sources.schemas import SCHEMAS


@pytest.fixture(params=["large_sample_folder", "rough_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_sales_lines(folder, select_list, clauses):
    return (
        connect_duckdb(folder)
        .sql(f"SELECT {select_list} FROM ({sql_definition('sales_lines')}) {clauses}")
        .fetchall()
    )


def test_distinct_counts_are_within_three_percent(spark, folder):
    exact_rows = query_sales_lines(
        folder,
        """CASE grouping(company, department) WHEN 0 THEN 'department' WHEN 1 THEN 'company' ELSE 'year' END,
        finyear, company, department, count(*), count(DISTINCT transactionid), count(DISTINCT custaccount)""",
        "GROUP BY finyear, ROLLUP (company, department)",
    )
    estimates = {
        row[:4]: row[4:]
        for row in collect_rows(approx_transaction_counts(spark, folder))
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:4]][0] == row[4]
        assert estimates[row[:4]][1:] == pytest.approx(row[5:], rel=0.03, abs=1)


def test_duplicates_and_row_order_do_not_change_distinct_counts(
    spark, large_sample_folder, tmp_path
):
    duplicate_query = (
        "FROM (FROM factsales UNION ALL FROM factsales) ORDER BY hash(recid)"
    )
    folders = [
        large_sample_folder,
        copy_with_sales(large_sample_folder, tmp_path, duplicate_query),
    ]
    expected, actual = (
        collect_rows(approx_transaction_counts(spark, folder).drop("line_count"))
        for folder in folders
    )
    assert actual == expected


def test_quantiles_are_within_rank_error_bounds(spark, folder):
    select_list = "company, department, list(margin::DOUBLE / netsales)"
    exact_rows = query_sales_lines(
        folder, select_list, "WHERE netsales > 0 AND margin IS NOT NULL GROUP BY ALL"
    )
    estimates = {
        row[:2]: row[2:] for row in collect_rows(approx_margin_quantiles(spark, folder))
    }
    assert len(estimates) == len(exact_rows)
    for company, department, rates in exact_rows:
        count, *values = estimates[company, department]
        assert count == len(rates) and values == sorted(values)
        rank_tolerance = count / QUANTILE_ACCURACY + 1
        for probability, value in zip(QUANTILES.values(), values):
            assert (
                np.sum(np.array(rates) < value - 1e-6)
                <= probability * count + rank_tolerance
            )
            assert (
                np.sum(np.array(rates) > value + 1e-6)
                <= (1 - probability) * count + rank_tolerance
            )


def test_column_catalog_counts_nulls_and_blanks(spark, folder):
    expected = []
    for name in SCHEMAS:
        table = pq.read_table(f"{folder}/{name}.parquet")
        for ordinal, (column, dtype) in enumerate(
            get_column_types(name).items(), start=1
        ):
            values = table[column]
            blanks = (
                sum(not text.strip(" ") for text in values.drop_null().to_pylist())
                if dtype == "string"
                else 0
            )
            expected.append(
                (
                    name,
                    column,
                    ordinal,
                    dtype.removesuffix("_ntz"),
                    len(values),
                    values.null_count,
                    blanks,
                )
            )
    assert_same_rows(column_catalog(spark, folder).collect(), expected)
