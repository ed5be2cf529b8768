"""Inter-store and intercompany stock transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, when

from tillhouse.codes import REPORTING_DAY, TRANSFER_IN, TRANSFER_OUT
from tillhouse.functions.classes import is_intercompany
from tillhouse.functions.fiscal import fiscal_year, in_date_range
from tillhouse.functions.money import totals
from tillhouse.operators.grouping import once_per_record
from tillhouse.sources.warehouse import Warehouse


def transfers_in_transit(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return transfers whose sent and received quantities differ, with the number of days each has been open."""
    keys = ["company", "referenceid", "productkey"]
    is_transfer = (
        col("sourcemovement").isin(TRANSFER_OUT, TRANSFER_IN)
        & col("referenceid").isNotNull()
    )
    transfers_df = Warehouse(spark, folder).ledger.filter(
        in_date_range(last=as_of) & is_transfer
    )
    is_outbound = col("sourcemovement") == TRANSFER_OUT
    qty = col("netqty")
    return (
        once_per_record(transfers_df, *keys, "sourcemovement", "trans_day", "netqty")
        .groupBy(*keys)
        .agg(
            *totals(
                qty_sent=when(is_outbound, -qty).otherwise(0),
                qty_received=when(is_outbound, 0).otherwise(qty),
            ),
            *totals(qty_open=-qty),
            F.min(when(is_outbound, col("trans_day"))).alias("sent_day"),
        )
        .filter(col("qty_open") != 0)
        .withColumn("days_open", datediff(lit(as_of), "sent_day"))
    )


def intercompany_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate inbound and outbound stock for intercompany warehouses by fiscal year and movement type."""
    wh = Warehouse(spark, folder)
    return (
        wh.ledger.filter(is_intercompany(col("warehouseid")))
        .groupBy(
            "company",
            "warehouseid",
            fiscal_year("trans_day").alias("finyear"),
            "sourcemovement",
        )
        .agg(
            *totals(
                "netcost",
                qty_in=greatest("netqty", lit(0)),
                qty_out=least("netqty", lit(0)),
            )
        )
        .transform(wh.with_usd, netcost_usd="netcost")
        .drop("netcost")
    )
