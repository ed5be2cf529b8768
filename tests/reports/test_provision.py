from decimal import Decimal

from tests.support.results import collect_as_dict, collect_rows
from tillhouse.reports.fifo import provision
from tillhouse.reports.fifo.provision import (
    fifo_categories,
    fifo_provision,
    policy_provision,
)


def test_categories_overwrite_previous_run(spark, folder_of, target):
    cases = {
        "flagged": (
            {"hir1": "Gaming", "hir4": "CONSOLES", "ishardware": 1},
            provision.HARDWARE,
        ),
        "same subclass": (
            {"hir1": "ELECTRONICS", "hir4": "CONSOLES", "ishardware": 0},
            provision.HARDWARE,
        ),
        "no subclass": ({"hir1": "GAMING", "ishardware": 1}, provision.OTHER_TECH),
        "record": ({"hir1": "MUSIC", "hir2": "VINYL"}, provision.MAIN_MUSIC),
        "novel": ({"hir1": "BOOKS", "hir2": "FICTION"}, provision.OTHER_MEDIA),
        "book on vinyl": ({"hir1": "BOOKS", "hir2": "VINYL"}, "BOOKS"),
        "no format": ({"hir1": "MUSIC"}, "MUSIC"),
        "toy": ({}, provision.LIFESTYLE),
    }
    fifo_categories(spark, folder_of(), target=target)
    folder = folder_of(
        dimproduct=[
            {"productid": name, **product} for name, (product, _) in cases.items()
        ]
    )
    category_by_product = collect_as_dict(
        fifo_categories(spark, folder, target=target), "productid", "category"
    )
    assert category_by_product == {
        name: category for name, (_, category) in cases.items()
    }


def test_policy_applies_to_positive_stock_value_and_otherwise_keeps_booked_provision(
    spark, folder_of
):
    line = {
        "feed": "ageing",
        "isdeleted": 0,
        "stockbracket": 2,
        "total_stk": 200,
        "total_prov": 10,
    }
    lines = [
        line,
        {**line, "total_stk": -50, "total_prov": None},
        {**line, "isdeleted": 1},
        {**line, "stockbracket": None},
    ]
    result_df = fifo_provision(
        spark,
        folder_of(factstock=lines),
        percentages={provision.LIFESTYLE: (0, Decimal("12.5"))},
    )
    assert collect_rows(
        result_df,
        "stockbracket",
        "stock_value",
        "provision",
        "adjustment",
        "adjustment_usd",
    ) == [
        (2, 150, 25, 15, Decimal("7.5")),
        (None, 200, 10, 0, 0),
    ]


def test_manual_lookup_tables_determine_category_and_rate(spark, folder_of):
    line = {
        "feed": "ageing",
        "isdeleted": 0,
        "stockbracket": 2,
        "total_stk": 200,
        "total_prov": 10,
    }
    category_rates = [
        (provision.HARDWARE, "0.9"),
        (provision.HARDWARE, "0.125"),
        (provision.OTHER_TECH, "0.5"),
    ]
    category_rates += [
        (provision.OTHER_TECH, None),
        (provision.HARDWARE.lower(), 1),
        (None, 1),
    ]
    folder = folder_of(
        factstock=[line, {**line, "productkey": 2}],
        dimproduct=[
            {"hir1": "GAMING", "hir4": "CONSOLES"},
            {"hir1": "GAMING", "hir4": "PADS", "ishardware": 1},
        ],
        dimhardware=[
            {"subclass": name} for name in ("CONSOLES", "CONSOLES", "pads", None)
        ],
        dimprovision=[
            {"category": name, "stockbracket": 2, "provisionshare": rate}
            for name, rate in category_rates
        ],
    )
    assert collect_rows(
        policy_provision(spark, folder),
        "category",
        "provision_rate",
        "provision",
        "adjustment",
    ) == [
        (provision.HARDWARE, Decimal("0.125"), 25, 15),
        (provision.OTHER_TECH, None, 10, 0),
    ]
