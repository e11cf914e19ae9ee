"""Exact money arithmetic and rounding rules.

Amounts are 2-decimal dollars stored as doubles.  Sums are taken in exact
cents (``decimal(18,2)`` per value), so totals never drift.  Two rounding
rules coexist: profiles round half away from zero on the exact decimal
value; cost tables round half to even to whole dollars.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(c) -> Column:
    """A 2-decimal amount as an exact decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c) -> Column:
    """Exact sum of amounts; 0 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(cents(c)), F.lit(0).cast(MONEY)).cast("decimal(28,2)")


def money_sum_if(cond: Column, c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.when(cond, cents(c))), F.lit(0).cast(MONEY)).cast("decimal(28,2)")


def as_money(c: Column) -> Column:
    return c.cast(MONEY)


def ratio_round_half_away(num: Column, den: Column, digits: int) -> Column:
    """round(num / den, digits), half away from zero, exact for integer num and den > 0.

    Uses integer arithmetic, so a ratio that lands exactly on a tie is rounded
    by its true decimal value rather than by a binary approximation.
    Null when den is 0 or null.
    """
    scale = 10 ** digits
    top = F.abs(num).cast("decimal(38,0)") * F.lit(2 * scale) + den
    q = F.call_function("div", top, den.cast("decimal(38,0)") * F.lit(2))
    return F.when(den > 0, (F.signum(num) * q / F.lit(float(scale))).cast("double"))


def bankers_dollars(value: Column) -> Column:
    """Round an exact decimal to whole dollars, half to even, as a double."""
    return F.bround(value, 0).cast("double")
