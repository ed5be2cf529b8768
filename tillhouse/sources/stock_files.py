"""Reader for the monthly stock files: CSV with a header row and the columns of the raw stock table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tillhouse.functions.fiscal import period_start
from tillhouse.sources.schemas import SCHEMAS

LOADED = "loaded"

_CSV_OPTIONS = {
    "header": "true",
    # Fail if the header does not match the schema, rather than loading values into the wrong columns.
    "enforceSchema": "false",
    # Quotes are doubled inside quoted fields, which may span lines.
    "escape": '"',
    "multiLine": "true",
    # An empty field is null and "" is an empty string. Spark distinguishes them only if nullValue is a sentinel.
    "nullValue": "\uffff",
    "columnNameOfCorruptRecord": "unreadable_line",
}


def read_stock_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every row and add its ``outcome``: ``'loaded'`` if it is valid, otherwise the first validation error.

    The errors are ``'bad_quantity'`` (null or unparseable), ``'bad_period'``, ``'missing_key'`` (no warehouse or item)
    and ``'malformed'`` (any other parse failure). ``unreadable_amounts`` and ``unreadable_line`` preserve the input
    that failed to parse. Multiline CSV is not splittable, so deliver a large month as several files.
    """
    schema = StructType.fromDDL(SCHEMAS["factstock"])
    # Read amounts as strings and then cast, because the CSV reader strips commas and would parse 1,5 as 15.
    amounts = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in schema
        if isinstance(field.dataType, DecimalType)
    }
    fields = [
        StructField(field.name, StringType()) if field.name in amounts else field
        for field in schema
    ]
    cast_errors = [
        when(amount.isNull(), concat(lit(f"{name}="), name))
        for name, amount in amounts.items()
    ]
    outcome = (
        when(col("total_stk_qty").isNull(), "bad_quantity")
        .when(period_start(col("finyear"), col("finmonth")).isNull(), "bad_period")
        .when(col("warehouseid").isNull() | col("productid").isNull(), "missing_key")
        .when(
            col("unreadable_line").isNotNull() | (col("unreadable_amounts") != ""),
            "malformed",
        )
        .otherwise(LOADED)
    )
    return (
        spark.read.schema(StructType(fields).add("unreadable_line", StringType()))
        .options(**_CSV_OPTIONS)
        .csv(path)
        .withColumns({**amounts, "unreadable_amounts": concat_ws("; ", *cast_errors)})
        .withColumn("outcome", outcome)
    )
