"""Stock ageing and issue costs computed from the inventory ledger, independently of the source ageing report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from tillhouse.codes import REPORTING_DAY, TRANSFER_IN, TRANSFER_OUT
from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.money import totals
from tillhouse.operators.costing import compute_fifo_issue_costs, get_remaining_receipts
from tillhouse.sources.warehouse import PRODUCT_KEYS, Warehouse

# Inclusive upper bounds, in days, of age brackets 1, 2 and 3. Older stock is in bracket 4.
BRACKET_LIMITS = (90, 180, 365)


def _get_company_movements(wh: Warehouse) -> DataFrame:
    """Return ledger movements with a product key, excluding inter-store transfers, which do not reset stock age."""
    movement_type = col("sourcemovement")
    is_external = movement_type.isNull() | ~movement_type.isin(
        TRANSFER_OUT, TRANSFER_IN
    )
    return wh.ledger.filter(col("productkey").isNotNull() & is_external)


def fifo_stock_ageing(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Split each product's stock on hand into age brackets, valued at receipt cost.

    Assumes the oldest units are issued first (FIFO). Every movement that adds stock counts as a receipt,
    including customer returns. Products with no stock are omitted.
    """
    movements = _get_company_movements(Warehouse(spark, folder)).filter(
        in_date_range(last=as_of)
    )
    age_days = datediff(lit(as_of), col("transdate").cast("date"))
    bracket = sum(((age_days > limit).cast("int") for limit in BRACKET_LIMITS), lit(1))
    by_bracket = get_remaining_receipts(movements, PRODUCT_KEYS).groupBy(
        *PRODUCT_KEYS, bracket.alias("stockbracket")
    )
    return by_bracket.agg(*totals(qtyoh="qty_left"), F.sum("cost_left").alias("costoh"))


def fifo_issue_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the FIFO cost of each outbound movement, to help detect missing or incorrect booked costs.

    Issues that exceed stock on hand are matched to later receipts. ``qty_covered`` is less than the issued
    quantity only when no receipts remain.
    """
    return compute_fifo_issue_costs(
        _get_company_movements(Warehouse(spark, folder)), PRODUCT_KEYS
    )
