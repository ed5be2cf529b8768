from datetime import date
from decimal import Decimal

from tests.support.results import collect_as_dict, collect_rows
from tests.support.tables import get_column_types
from tillhouse.plans.transaction_fact import build_transaction_fact
from tillhouse.sources.stored import StoredTable

DAYS = ["2026-08-31", "2026-09-09", "2026-09-10 23:59:59", "2026-10-01"]


def sales(netsales, days=DAYS):
    return [
        {"recid": DAYS.index(day), "transdate": day, "netsales": netsales}
        for day in days
    ]


def test_fact_includes_dimension_attributes_and_source_columns(
    spark, folder_of, target
):
    folder = folder_of(
        factsales=[
            {
                "companyid": "kat",
                "netsales": "0.0001",
                "cost": "-0.0002",
                "ltclaimamount": None,
            }
        ]
        * 2,
        dimproduct=[
            {
                "companyid": "KAT",
                "productname": "  Kite ",
                "hir1": "Gaming",
                "hir4": "KITES",
                "ltbrand": "B",
            }
        ],
        dimstore=[{"storename": "Mall"}],
        dimexchangerate=[{"companyid": "KAT", "exchangeratenew": "0.0050"}],
    )
    build_transaction_fact(spark, folder, target=target)
    fact_df = StoredTable(spark, target).read()
    assert set(get_column_types("factsales")) - set(fact_df.columns) == {"companyid"}
    dimension_columns = [
        "country",
        "storename",
        "description",
        "dept2",
        "subclass",
        "brand",
        "fiscalweek",
    ]
    assert (
        collect_rows(fact_df, *dimension_columns)
        == [("OMN", "Mall", "Kite", "TECH", "KITES", "B", 37)] * 2
    )
    assert collect_rows(fact_df, "sales_usd", "cost_usd", "margin_usd")[0] == (
        Decimal("1e-6"),
        Decimal("-1e-6"),
        None,
    )


def test_full_build_overwrites_table(spark, folder_of, target):
    build_transaction_fact(spark, folder_of(factsales=sales(1)), target=target)
    rebuilt_df = build_transaction_fact(
        spark, folder_of(factsales=sales(2, DAYS[:1])), target=target
    )
    assert collect_as_dict(rebuilt_df, "recid", "netsales") == {0: 2}


def test_partial_build_overwrites_only_date_range_and_is_idempotent(
    spark, folder_of, target
):
    build_transaction_fact(spark, folder_of(factsales=sales(1)), target=target)
    corrected_folder = folder_of(factsales=sales(2, DAYS[:3]))
    for _ in range(2):
        fact_df = build_transaction_fact(
            spark, corrected_folder, target=target, first_day=date(2026, 9, 10)
        )
        assert collect_as_dict(fact_df, "recid", "netsales") == {0: 1, 1: 1, 2: 2}
    fact_df = build_transaction_fact(
        spark, corrected_folder, target=target, last_day=date(2026, 9, 8)
    )
    assert collect_as_dict(fact_df, "recid", "netsales") == {0: 2, 1: 1, 2: 2}


def test_last_twelve_months_window_ends_on_reporting_day(spark, folder_of):
    fact_df = build_transaction_fact(
        spark, folder_of(factsales=sales(1)), as_of=date(2027, 9, 10)
    )
    assert collect_as_dict(fact_df, "recid", "isltm") == {0: "", 1: "", 2: "Y", 3: "Y"}
