import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support.results import frame, settings
from tillhouse.functions.money import net_base_sales, unit_discount_exceeds

SALES_LINE_SCHEMA = "ltbasesalesprice decimal(18,4), qty decimal(18,4), netsales decimal(18,4), tax decimal(18,4)"
MAX_AMOUNT = Decimal("99999999999999.9999")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def lines(spark, request):
    """Yield sales lines with all boundary-value combinations, random values of all magnitudes, and exact and near ties."""
    rng = random.Random(1)
    boundary_values = [
        None,
        *map(Decimal, ("0", "0.0001", "1", "-1", "3", "18", "21")),
        MAX_AMOUNT,
        -MAX_AMOUNT,
    ]
    rows = list(itertools.product(boundary_values, repeat=4))
    for _ in range(3000):
        exponents = rng.choices(range(1, 18), k=4)
        rows.append(
            tuple(
                Decimal(rng.randrange(-(10**exponent), 10**exponent)).scaleb(-4)
                for exponent in exponents
            )
        )
    for price, qty, delta in itertools.product(
        ("0.0001", "0.0003", "1234.5677"), (1, -1), ("0", "0.0001", "-0.0001")
    ):
        rows.append(
            (Decimal(price), Decimal(qty), Decimal(10**9), 10**9 + Decimal(delta))
        )
    rows += [
        (Decimal(price), Decimal(1), Decimal(18), Decimal("0.9"))
        for price in ("21", "21.0001", "20.9999")
    ]
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield frame(spark, SALES_LINE_SCHEMA, rows)


def net_price(price, qty, net_sales, tax):
    if None in (price, qty, net_sales, tax) or net_sales == 0 or tax == -net_sales:
        return None
    return Fraction(price) / (1 + Fraction(tax) / Fraction(net_sales))


def test_net_base_sales_has_no_intermediate_rounding(lines):
    for *line, actual in lines.select("*", net_base_sales()).collect():
        expected = None
        if net_price(*line) is not None:
            exact = net_price(*line) * Fraction(line[1])
            unscaled = int(abs(exact) * 10**4 + Fraction(1, 2))
            expected = (
                Fraction(unscaled if exact > 0 else -unscaled, 10**4)
                if unscaled < 10**19
                else None
            )
        assert actual == expected, line


def test_unit_discount_threshold_is_exclusive(lines):
    in_range_df = lines.filter(
        "coalesce(abs(ltbasesalesprice * double(qty) * netsales), 0) < 1e25 AND abs(netsales) < 1e11"
    )
    for *line, actual in in_range_df.select(
        "*", unit_discount_exceeds(Decimal(2))
    ).collect():
        price, (_, qty, net_sales, _) = net_price(*line), line
        assert actual == (
            price is not None
            and qty != 0
            and price - Fraction(net_sales) / Fraction(qty) > 2
        ), line
