import pytest

from tests.support.results import collect_rows
from tests.support.stops import SimulatedJobFailure, stop_at_commit
from tillhouse.plans.sales_table import base_price_restatement, load_sales_table
from tillhouse.sources.stored import StoredTable

AGREEMENT = {
    "accountcode": "1",
    "accountrelation": "400",
    "todate": "1900-01-01",
    "inventdimid": "D1",
    "price": 30,
}
PRODUCTS = [{"inventdimid": "D1"}, {"inventdimid": "D2"}, {"productid": "P3"}]
LINES = [(1, 1, 10), (2, 1, 0), (2, 1, 0), (3, 2, None), (4, 3, 0), (5, 3, None)]
SALES = [
    {"recid": recid, "productkey": key, "ltbasesalesprice": price, "tax": 25}
    for recid, key, price in LINES
]
RESTATED = [
    (1, 10, 10, "line", 8, 4),
    (2, 0, 30, "agreement", 24, 12),
    (2, 0, 30, "agreement", 24, 12),
    (3, None, 20, "list", 16, 8),
    (4, 0, 0, "none", 0, 0),
    (5, None, None, "none", None, None),
]


def test_backfills_missing_prices_once_and_preserves_other_columns(
    spark, folder_of, target, either_size
):
    folder = folder_of(
        factsales=SALES,
        dimproduct=PRODUCTS,
        itemprice=[AGREEMENT, {"moduletype": 2, "price": 20}],
    )
    loaded_df = load_sales_table(spark, folder, target=target)
    with stop_at_commit(1), pytest.raises(SimulatedJobFailure):
        base_price_restatement(spark, folder, target=target)
    assert collect_rows(StoredTable(spark, target).read()) == collect_rows(loaded_df)

    assert (
        collect_rows(base_price_restatement(spark, folder, target=target)) == RESTATED
    )
    assert collect_rows(spark.table("missing_base_prices")) == [("UAE", 5, 2)]
    unchanged_df = loaded_df.drop("ltbasesalesprice")
    assert collect_rows(
        StoredTable(spark, target).read(), *unchanged_df.columns
    ) == collect_rows(unchanged_df)

    higher_price_folder = folder_of(
        dimproduct=PRODUCTS, itemprice=[{"moduletype": 2, "price": 99}]
    )
    assert (
        collect_rows(base_price_restatement(spark, higher_price_folder, target=target))
        == RESTATED
    )
