"""Checking a stored transaction fact against its source, line by line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans.transaction_fact import MEASURE_TYPE
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.stored import StoredTable
from tillhouse.sources.views import publish_view
from tillhouse.sources.warehouse import Warehouse

_DAY_KEYS = ["trans_day", "company"]
_DISCREPANCY_COLUMNS = ["missing_lines", "surplus_lines", "changed_lines"]
_METRIC_TYPES = {
    "source_lines": "bigint",
    "stored_lines": "bigint",
    "source_usd": MEASURE_TYPE,
    "stored_usd": MEASURE_TYPE,
    "source_zero_prices": "bigint",
    "stored_zero_prices": "bigint",
    **dict.fromkeys(_DISCREPANCY_COLUMNS, "bigint"),
}


def audit_transaction_fact(
    spark: SparkSession, folder: str, *, fact: str, target: str | None = None
) -> DataFrame:
    """Compare a stored transaction fact with the sales per day and company, to expose lost, doubled and changed lines.

    ``fact`` is a stored table or a plain Parquet folder, and is only read. The source counts each record once. A
    line stored under another day or company is missing from its own and surplus there.

    Two more results are published, and stored by name if there is a ``target``: ``fact_audit_lines`` has the
    ``recid`` of every faulty line, and ``fact_audit_coverage`` the first and last day of each side.
    """
    wh = Warehouse(spark, folder)
    table = StoredTable(spark, fact)
    stored = table.read() if table.exists else spark.read.parquet(fact)
    metrics = _compute_record_metrics(
        wh.with_usd(wh.sales, sales_usd="netsales"), stored
    )
    is_ok = greatest(*_DISCREPANCY_COLUMNS) == 0
    sum_exprs = [
        zero_if_null(F.sum(name)).cast(dtype).alias(name)
        for name, dtype in _METRIC_TYPES.items()
    ]
    # Aggregate matching records by day and company, so all three results come from a single scan of both tables.
    results = checkpoint(
        metrics.groupBy(*_DAY_KEYS, when(~is_ok, col("recid")).alias("recid")).agg(
            *sum_exprs
        )
    )

    coverage_exprs = [
        agg_func(when(col(f"{side}_lines") > 0, col("trans_day"))).alias(
            f"{side}_{bound}_day"
        )
        for side in ("source", "stored")
        for bound, agg_func in (("first", F.min), ("last", F.max))
    ]
    publish_view(
        results.filter(~is_ok).select("recid", *_DAY_KEYS, *_DISCREPANCY_COLUMNS),
        "fact_audit_lines",
        target,
    )
    publish_view(results.agg(*coverage_exprs), "fact_audit_coverage", target)
    return results.groupBy(*_DAY_KEYS).agg(*sum_exprs).withColumn("is_ok", is_ok)


def _compute_record_metrics(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the ``_METRIC_TYPES`` columns per record. Union + groupBy shuffles once, after a map-side combine."""
    compare_cols = ["qty", "sales_usd", "ltbasesalesprice"]
    measures = [col(name).cast(MEASURE_TYPE).alias(name) for name in compare_cols]
    combined = union_by_name(
        source.select("recid", *_DAY_KEYS, *measures, lit(False).alias("is_stored")),
        stored.select("recid", *_DAY_KEYS, *measures, lit(True).alias("is_stored")),
    )

    def aggregate_by_side(name: str, value: Column) -> list[Column]:
        source_agg = F.max(when(~col("is_stored"), value))
        stored_agg = F.sum(when(col("is_stored"), value))
        return [
            zero_if_null(source_agg).alias(f"source_{name}"),
            zero_if_null(stored_agg).alias(f"stored_{name}"),
        ]

    metrics = combined.groupBy("recid", *_DAY_KEYS).agg(
        *aggregate_by_side("lines", lit(1)),
        *aggregate_by_side("usd", col("sales_usd")),
        *aggregate_by_side("zero_prices", (col("ltbasesalesprice") == 0).cast("int")),
        (F.min(struct(*compare_cols)) != F.max(struct(*compare_cols))).alias("differs"),
    )
    source_count = col("source_lines")
    stored_count = col("stored_lines")
    return metrics.withColumns(
        {
            "missing_lines": (stored_count == 0).cast("int"),
            "surplus_lines": greatest(stored_count - source_count, lit(0)),
            "changed_lines": (
                (source_count > 0) & (stored_count > 0) & col("differs")
            ).cast("int"),
        }
    )
