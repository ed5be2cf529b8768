import pytest

from tests.support.results import collect_as_dict, collect_rows
from tests.support.stops import SimulatedJobFailure, stop_at_commit
from tillhouse.plans.stock_table import (
    load_stock_table,
    refresh_stock_attributes,
    rtv_stock_labels,
)
from tillhouse.sources.stored import StoredTable


def test_refresh_overwrites_stale_values_even_with_null(spark, folder_of, target):
    folder = folder_of(
        factstock=[
            {"popgradeno": "1", "brand": "kept"},
            {"popgradeno": "1", "storetype": "store"},
            {"popgradeno": "1", "warehouseid": "unknown"},
            {"productkey": None, "warehouseid": None, "storetype": None},
        ],
        dimproduct=[{"productlifecyclestateid": "1"}],
        dimstore=[{"shortname": "MALL"}],
    )
    loaded_df = load_stock_table(spark, folder, target=target)
    with stop_at_commit(1), pytest.raises(SimulatedJobFailure):
        refresh_stock_attributes(spark, folder, target=target)
    assert collect_rows(StoredTable(spark, target).read()) == collect_rows(loaded_df)
    assert collect_rows(refresh_stock_attributes(spark, folder, target=target)) == [
        (1, "MALL", "Store", "1", False),
        (2, "MALL", "Store", "1", True),
        (3, None, None, "1", True),
        (4, None, None, None, False),
    ]
    unchanged_columns = loaded_df.drop("storetype", "popgradeno").columns
    assert collect_rows(
        StoredTable(spark, target).read(), *unchanged_columns
    ) == collect_rows(loaded_df, *unchanged_columns)


def test_rtv_labels_are_persisted_and_out_of_scope_rows_are_retained(
    spark, folder_of, target
):
    folder = folder_of(
        factstock=[
            {"storetype": "Demo", "popgradeno": "3"},
            {"storetype": "Defective"},
            {},
            {"productkey": 2},
        ],
        dimproduct=[{}, {"vendorgroup": "C"}],
        factinventory=[{"sourcemovement": "Purchase", "transdate": "2026-08-02"}],
    )
    for _ in range(2):
        assert rtv_stock_labels(spark, folder, target=target).count() == 3
        labels = collect_as_dict(
            StoredTable(spark, target).read(), "lineid", "rtv_label"
        )
        assert labels == {
            1: "1-NR Demo",
            2: "2-NR Defective",
            3: "4-NR Newness",
            4: None,
        }
