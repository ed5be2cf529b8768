"""Measures shared by all profit reports: sales, cost, claim and margin."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillhouse.functions.money import margin

# Maps each USD column to its local-currency source column.
PROFIT_USD_COLUMNS = {
    "sales_usd": "netsales",
    "cost_usd": "cost",
    "claim_usd": "claim",
    "margin_usd": "margin",
}
PROFIT_COLUMNS = list(PROFIT_USD_COLUMNS.values())


def profit_measures() -> list[Column]:
    """Return the expressions that derive ``PROFIT_COLUMNS`` from a raw sales line."""
    return [
        col("netsales"),
        col("cost"),
        col("ltclaimamount").alias("claim"),
        margin().alias("margin"),
    ]
