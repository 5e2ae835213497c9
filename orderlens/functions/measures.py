"""Money and ratio expressions.

Money is exact decimal arithmetic end to end: a sum of floating-point
amounts depends on the order in which partitions are combined, which would
move ranks, bands and subtotals from run to run.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def _cent() -> Column:
    return F.lit(Decimal("0.01"))


def _hundred() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_amount(quantity: str | Column = "quantity",
                 unit_price: str | Column = "unit_price") -> Column:
    """quantity x unit_price, decimal(23,2); null if a factor is null."""
    return _col(quantity) * _col(unit_price)


def net_amount(quantity: str | Column = "quantity",
               unit_price: str | Column = "unit_price",
               discount_percent: str | Column = "discount_percent") -> Column:
    """quantity x unit_price x (1 - discount_percent / 100), exactly.

    Written as ``q * p * (100 - d) * 0.01`` with a decimal cent so the
    result stays decimal (scale 6) instead of falling back to double.
    Negative for returns and for discounts above 100.
    """
    return (_col(quantity) * _col(unit_price)
            * (_hundred() - _col(discount_percent)) * _cent())


def discount_amount(quantity: str | Column = "quantity",
                    unit_price: str | Column = "unit_price",
                    discount_percent: str | Column = "discount_percent") -> Column:
    """quantity x unit_price x discount_percent / 100, exactly."""
    return _col(quantity) * _col(unit_price) * _col(discount_percent) * _cent()


def money(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero and fix the type to decimal(38, scale)."""
    return F.round(_col(c), scale).cast(f"decimal(38,{scale})")


def exact_money(c: str | Column) -> Column:
    """An unrounded sum of net amounts, typed decimal(38,6)."""
    return _col(c).cast("decimal(38,6)")


def _millionths(c: str | Column) -> Column:
    return (_col(c).cast("decimal(32,6)") * F.lit(10 ** 6).cast("decimal(7,0)")).cast("decimal(32,0)")


def ratio(numerator: str | Column, denominator: str | Column,
          scale: int = 4) -> Column:
    """numerator / denominator rounded half away from zero, as a double.

    Both are taken as whole millionths and divided as whole numbers, so exact
    ties round the same way at any size (amounts up to 10^25). Null when the
    denominator is 0 or null.
    """
    num, den = _millionths(numerator), _millionths(denominator)
    twice = F.abs(num) * F.lit(2 * 10 ** scale).cast("decimal(10,0)") + F.abs(den)
    steps = F.call_function("div", twice, F.abs(den) * F.lit(2).cast("decimal(1,0)"))
    signed = F.when((num < 0) != (den < 0), -steps).otherwise(steps)
    return F.when(den != 0, signed / F.lit(float(10 ** scale)))


def percent_change(current: str | Column, previous: str | Column,
                   scale: int = 2) -> Column:
    """(current - previous) * 100 / previous, dividing by the signed base.

    Rounded half away from zero; null when the base is 0 or null.
    """
    cur, prev = (_col(c).cast("decimal(32,6)") for c in (current, previous))
    return ratio((cur - prev) * F.lit(100).cast("decimal(3,0)"), prev, scale)


def tile_of_position(position: str | Column, total: str | Column,
                     tiles: int) -> Column:
    """The 1-based tile of a 1-based position among ``total`` rows.

    Positions are cut into ``tiles`` consecutive groups whose sizes differ by
    at most one, the larger groups first (five rows in four tiles: 2, 1, 1,
    1). This is what ``ntile`` computes, written as arithmetic so it can be
    applied to a rank computed without a single-partition window.
    """
    r = _col(position).cast("long")
    n = _col(total).cast("long")
    q = F.floor(n / F.lit(tiles)).cast("long")
    m = (n - q * F.lit(tiles)).cast("long")
    head = m * (q + 1)
    return F.when(r <= head, F.floor((r - 1) / (q + 1)) + 1) \
        .otherwise(m + F.floor((r - head - 1) / q) + 1).cast("int")
