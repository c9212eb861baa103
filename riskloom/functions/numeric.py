"""Null-safe numeric helpers shared by rules and features.

Spark orders NaN above every number (so ``NaN > 1`` is true) and ANSI mode raises on a zero
divisor. The rules and features instead treat a NaN or null operand as "comparison false" and a
zero divisor as "no value", so every job builds its arithmetic from these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a decimal number: optional sign, digits with an optional point, an
# optional exponent; or the special values NaN and infinity in any case.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_nan(c: Column | str) -> Column:
    """The value with NaN turned into null, so comparisons with it are false."""
    c = col_of(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null for a zero divisor (NaN and infinity propagate as in IEEE arithmetic)."""
    return F.try_divide(num, den)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def is_decimal_text(c: Column) -> Column:
    """True when the text reads as a number (see DECIMAL_PATTERN)."""
    return c.rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column) -> Column:
    """The number held by a text, or null when it holds none."""
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def pmod_int(c: Column, n: int) -> Column:
    """Remainder taking the divisor's sign, so it is never negative for a positive divisor."""
    return F.pmod(c, F.lit(n))
