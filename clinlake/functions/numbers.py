"""Amount parsing and exact decimal ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clinlake.functions.text import trim_spaces

AMOUNT_SHAPE = r"\A-?[0-9]+(\.[0-9]+)?\z"
MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str, scale: int = 2) -> Column:
    """Parse an exact amount: optional minus, ASCII digits, optional point and digits.

    Outer spaces are ignored; the value is rounded half away from zero to ``scale`` places.
    Anything else (``'n/a'``, ``'12,345.67'``, ``'Rs. 5'``, ``''``) gives NULL.
    """
    t = trim_spaces(_col(c))
    return F.when(t.rlike(AMOUNT_SHAPE), t.try_cast(DecimalType(18, scale)))


def non_negative(amount: Column) -> Column:
    """The amount when it is at least 0, else NULL (zero is kept)."""
    return F.when(amount >= 0, amount)


def recompute_net(gross: Column, discount: Column, tax: Column, scale: int = 2) -> Column:
    """gross - discount + tax with every missing part counted as 0; NULL only where the sum is too large for the type."""
    zero = F.lit(0).cast(DecimalType(18, scale))
    total = F.coalesce(gross, zero) - F.coalesce(discount, zero) + F.coalesce(tax, zero)
    return total.try_cast(DecimalType(18, scale))


def _as_integer(c: Column, scale: int) -> Column:
    """The value times 10**scale as an exact integer-valued decimal."""
    if scale:
        c = c * F.lit(Decimal(10) ** scale)
    return c.cast(DecimalType(38, 0))


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2,
                numerator_scale: int = 0, denominator_scale: int = 0) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places, exactly.

    Both sides are turned into integers first (``*_scale`` is the number of decimals each may
    carry), the quotient is truncated with an exact remainder and then rounded on the
    remainder, so no binary floating point or intermediate rounding is involved.
    NULL when the denominator is 0 or NULL.
    """
    shift = scale + denominator_scale - numerator_scale
    a = _as_integer(numerator, numerator_scale)
    d = _as_integer(denominator, denominator_scale)
    if shift > 0:
        a = (a * F.lit(Decimal(10) ** shift)).cast(DecimalType(38, 0))
    elif shift < 0:
        d = (d * F.lit(Decimal(10) ** (-shift))).cast(DecimalType(38, 0))
    r = a % d
    q = ((a - r) / d).cast(DecimalType(38, 0))
    away = F.when(F.abs(r) * 2 >= F.abs(d), F.when((a < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    rounded = (q + away).cast(DecimalType(38, 0))
    value = (rounded * F.lit(Decimal(1).scaleb(-scale))).cast(DecimalType(18, scale))
    return F.when(d.isNotNull() & (d != 0), value)
