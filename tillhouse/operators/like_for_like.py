"""Like-for-like flag indicating whether a store's daily sales are comparable between this fiscal year and last."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    trim,
    upper,
    when,
)

from tillhouse.functions.fiscal import in_date_range
from tillhouse.functions.periods import (
    shift_months,
    fiscal_year_end_date,
    fiscal_year_start_date,
)
from tillhouse.operators.lookup import CODE_TABLE_BYTES, lookup

COMPARABLE = "LFL"
NOT_COMPARABLE = "Non LFL"
NOT_COMPARED = ""


def get_comparison_range(as_of: date) -> tuple[date, date]:
    """Return the first day of the previous fiscal year and the last day of the current one."""
    return shift_months(fiscal_year_start_date(as_of), -12), fiscal_year_end_date(as_of)


def get_disrupted_days(events: DataFrame, as_of: date) -> DataFrame:
    """Return one row per ``warehouseid`` and ``trans_day`` in the comparison range disrupted by a store event.

    A closure in one year also disrupts the same days in the other year, so each event produces up to two date
    ranges. Ranges with a null bound and events of unknown types are ignored.
    """
    first_day, last_day = get_comparison_range(as_of)
    ly_start = lit(first_day)
    ly_end = lit(fiscal_year_start_date(as_of) - timedelta(days=1))
    ty_start = lit(fiscal_year_start_date(as_of))
    ty_end = lit(last_day)
    start, end = col("startdate"), col("enddate")
    both_years = [(ly_start, ty_end)]
    ranges_by_event = {
        ("NEW", "TY"): both_years,
        ("NEW", "LY"): [(ly_start, start), (ty_start, add_months(start, 12))],
        ("RENO", "TY"): [(start, end), (add_months(start, -12), add_months(end, -12))],
        ("RENO", "LY"): [(start, end), (add_months(start, 12), add_months(end, 12))],
        ("CLOSURE", "TY"): [(start, ty_end), (add_months(start, -12), ly_end)],
        ("CLOSURE", "LY"): both_years,
        ("TEMPSTORE", None): both_years,
    }

    def matches_event(event_type: str, year: str | None) -> Column:
        matches_type = upper("eventtype") == event_type
        return (
            matches_type
            if year is None
            else matches_type & (upper("typeperiod") == year)
        )

    ranges = [
        struct(
            when(matches_event(*event), range_start).alias("since"),
            range_end.alias("until"),
        )
        for event, bounds in ranges_by_event.items()
        for range_start, range_end in bounds
    ]
    range_start = greatest("since", ly_start)
    range_end = least("until", ty_end)
    return (
        events.select(trim("storecode").alias("warehouseid"), inline(array(*ranges)))
        .dropna()
        .select(
            "warehouseid",
            explode(
                when(range_start <= range_end, sequence(range_start, range_end))
            ).alias("trans_day"),
        )
        .distinct()
    )


def with_like_for_like(rows: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Set ``islfl`` based on ``warehouseid`` and ``trans_day``. It is an empty string outside the comparison range.

    Events are first expanded to distinct days, so this is an equi-join that cannot duplicate rows.
    """
    first_day, last_day = get_comparison_range(as_of)
    disrupted_days = get_disrupted_days(events, as_of).withColumn(
        "islfl", lit(NOT_COMPARABLE)
    )
    # Spark estimates size before the explode, and each event can expand to every day of both years.
    max_bytes = CODE_TABLE_BYTES // (last_day - first_day).days
    flag = when(
        in_date_range(first_day, last_day), coalesce("islfl", lit(COMPARABLE))
    ).otherwise(NOT_COMPARED)
    return lookup(
        rows, disrupted_days, ["warehouseid", "trans_day"], max_bytes=max_bytes
    ).withColumn("islfl", flag)
