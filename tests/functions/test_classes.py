from pyspark.sql.functions import col

from tests.support.results import frame
from tillhouse.functions import classes


def assert_column_values(spark, column, input_schema, cases):
    """Check ``column`` against each case, given as input values followed by the expected string."""
    for *case, actual in (
        frame(spark, f"{input_schema}, expected string", cases)
        .select("*", column)
        .collect()
    ):
        assert actual == case[-1], case


def test_sales_levels(spark):
    cases = [
        ("490", "TOYS", "X", "N", "L-3"),
        ("399", "SERVICES", "X", "T", "L-3"),
        ("49104", None, None, None, "L-3"),
        ("490 ", "TOYS", "X", "N", "L-1"),
        (None, "SERVICES", "MAGAZINES", "INTERCO", "L-3"),
        ("401", "SERVICES", "MAGAZINES", "T", "L-1"),
        ("401", "SERVICES", "REPAIRS", "N", "L-2"),
        ("401", "SERVICES", None, "D", "L-1"),
        ("401", "SERVICES", None, "T", "L-2"),
        ("401", "TOYS", "MAGAZINES", "D", "L-2"),
        ("401", None, "X", "D", "L-1"),
        ("401", None, "X", "T", "L-2"),
        (None, None, None, None, "L-1"),
    ]
    input_schema = (
        "warehouseid string, department string, subclass string, vendorgroup string"
    )
    assert_column_values(spark, classes.sales_level(), input_schema, cases)


def test_stock_levels(spark):
    cases = [
        ("InterCompany", "N", "L-3"),
        ("intercompany", "h", "L-1"),
        (None, "Consignment", "L-1"),
        ("Store", "D", "L-2"),
        ("Store", None, "L-2"),
    ]
    assert_column_values(
        spark, classes.stock_level(), "storetype string, itemgroupname string", cases
    )


def test_item_group_decoding_is_idempotent(spark):
    cases = [
        ("n", "NORMAL PURCHASE"),
        ("S", "SERVICE"),
        ("service", "SERVICE"),
        (" n", " N"),
        (None, None),
    ]
    assert_column_values(spark, classes.item_group_name("code"), "code string", cases)
    assert_column_values(
        spark,
        classes.item_group_name(classes.item_group_name("code")),
        "code string",
        cases,
    )


def test_division_and_country(spark):
    code = col("code")
    assert_column_values(
        spark,
        classes.division(code),
        "code string",
        [("MUSIC", "TECH"), ("TOYS", "LIFESTYLE"), (None, "LIFESTYLE")],
    )
    assert_column_values(
        spark,
        classes.country(code),
        "code string",
        [("KAT", "OMN"), ("UAE", "UAE"), (None, None)],
    )
