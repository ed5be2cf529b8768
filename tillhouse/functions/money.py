"""Exact arithmetic on quantities and monetary amounts.

Amounts stay decimals from source to report, so totals do not depend on row order. Spark reduces the scale
when a product would exceed 38 digits of precision; the casts here keep every step within that limit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    rint,
    signum,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

AMOUNT_TYPE = "decimal(28,4)"
USD_TYPE = "decimal(28,8)"
BOOKED_AMOUNT_TYPE = "decimal(19,4)"

# Source amounts have four decimal places.
_SCALE_FACTOR = 10_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _sum_and_cast(
    data_type: str, cols: tuple[str, ...], aliased_cols: dict[str, Column | str]
) -> list[Column]:
    return [
        F.sum(col).cast(data_type).alias(name)
        for name, col in {**dict(zip(cols, cols)), **aliased_cols}.items()
    ]


def totals(*cols: str, **aliased_cols: Column | str) -> list[Column]:
    """Sum quantities or local-currency amounts, aliased by column name or keyword. All-null inputs sum to null."""
    return _sum_and_cast(AMOUNT_TYPE, cols, aliased_cols)


def usd_totals(*cols: str, **aliased_cols: Column | str) -> list[Column]:
    """Like :func:`totals`, but for USD amounts, which have eight decimal places."""
    return _sum_and_cast(USD_TYPE, cols, aliased_cols)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def usd(amount: Column | str) -> Column:
    """Convert a local-currency amount to USD using the row's ``rate``, without rounding."""
    return (_to_column(amount).cast(AMOUNT_TYPE) * F.col("rate")).cast(USD_TYPE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def margin() -> Column:
    """Return a sales line's net sales minus cost plus the vendor claim, or null if any input is null."""
    return F.col("netsales") - F.col("cost") + F.col("ltclaimamount")


def _price_terms() -> tuple[Column, Column, Column, Column]:
    """Return a sales line's base price, quantity, net sales and sales including tax, as integers scaled by 10,000."""
    price, qty, net, tax = (
        (F.col(name) * _SCALE_FACTOR).cast("decimal(18,0)")
        for name in ("ltbasesalesprice", "qty", "netsales", "tax")
    )
    return price, qty, net, net + tax


def _net_base_sales_by_long_division() -> Column:
    """Compute net base sales truncated to eight places, dividing in two steps as the product can need 54 digits."""
    price, qty, net, gross = _price_terms()
    remainder = (price * qty) % gross
    quotient = try_divide(price * qty - remainder, gross).try_cast("decimal(24,0)")
    truncated = try_add(
        try_multiply(quotient, net), call_function("div", remainder * net, gross)
    )
    return truncated.try_cast("decimal(24,0)") * lit(Decimal("0.00000001"))


def net_base_sales() -> Column:
    """Return a sales line's revenue at its base price, net of the line's implied tax rate.

    Computes ``price * qty * net / (net + tax)``, rounded once, half away from zero, to four places. Returns null if
    the result is undefined or overflows. Spark's decimal division would round twice. Double precision is enough for
    nearly all rows; very large values and those near a rounding tie fall back to exact integer division.
    """
    net = nullif("netsales", lit(0))
    scaled = (
        safe_divide(net, net + F.col("tax"))
        * F.col("ltbasesalesprice")
        * F.col("qty")
        * _SCALE_FACTOR
    )
    is_safe_to_round = (F.abs(scaled) < 1e12) & (F.abs(scaled - rint(scaled)) < 0.49)
    rounded = rint(scaled).cast("bigint") * lit(Decimal("0.0001"))
    return (
        when(is_safe_to_round, rounded)
        .when(scaled.isNotNull(), _net_base_sales_by_long_division())
        .try_cast(BOOKED_AMOUNT_TYPE)
    )


def unit_discount() -> Column:
    """Return the base price minus the price paid, per unit and net of tax, as a double (null if undefined)."""
    net = nullif("netsales", lit(0))
    return F.col("ltbasesalesprice") * safe_divide(
        net, net + F.col("tax")
    ) - safe_divide(net, "qty")


def unit_discount_exceeds(threshold: Decimal) -> Column:
    """Check whether :func:`unit_discount` exceeds ``threshold``.

    Discounts often equal the threshold exactly, where floating-point error can flip the comparison. The fractions
    are therefore cross-multiplied as integers, falling back to doubles only when the products exceed 38 digits.
    """
    price, qty, net, gross = _price_terms()
    paid_plus_threshold = net * _SCALE_FACTOR + qty * int(threshold * _SCALE_FACTOR)
    excess = try_subtract(
        try_multiply(price * qty, net), try_multiply(paid_plus_threshold, gross)
    )
    exact_result = signum(excess) * signum(gross) * signum(qty) > 0
    discount = unit_discount()
    return discount.isNotNull() & coalesce(exact_result, discount > float(threshold))
