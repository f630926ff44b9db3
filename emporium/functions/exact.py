"""Exact rounding of ratios, half away from zero.

Reports round means and shares to 2 decimals, half away from zero, of the
exact value.  Dividing in floating point and then rounding can land on the
wrong side of a tie (1.005 is stored as 1.00499...), and a decimal division
is itself rounded before the final ``round``.  Here every figure is first made
an integer -- cents for money, hundredths for already rounded scores and day
counts, seconds for time spans -- and the rounded quotient is found with
integer division:

    r_k(num / den) = sign(num) * floor((|num| * 2 * 10^k + den) / (2 * den)) / 10^k

All arithmetic runs on decimal(38, 0) so nothing overflows silently, and the
expression stays a native Catalyst expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals a and positive b."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_rounded(num, den, digits: int = 2) -> Column:
    """num / den rounded half away from zero to ``digits`` decimals, as double.

    ``num`` and ``den`` are integral columns; the result is null when ``den``
    is null or not positive (SQL-style, instead of a division error)."""
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    scale = 10 ** digits
    q = _floor_div(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, F.signum(n) * q / F.lit(float(scale)) + F.lit(0.0))


def r2_ratio(num, den) -> Column:
    """num / den rounded half away from zero to 2 decimals."""
    return ratio_rounded(num, den, 2)


def pct2(part, whole) -> Column:
    """100 * part / whole rounded half away from zero to 2 decimals."""
    return ratio_rounded(_col(part).cast(_WIDE) * F.lit(100), whole, 2)


def pct1(part, whole) -> Column:
    """100 * part / whole rounded half away from zero to 1 decimal."""
    return ratio_rounded(_col(part).cast(_WIDE) * F.lit(100), whole, 1)


def cents(money) -> Column:
    """A decimal money value with 2 decimals as whole cents (exact)."""
    return (_col(money) * F.lit(100)).cast(_WIDE)


def hundredths(value) -> Column:
    """A double already rounded to 2 decimals as a whole number of hundredths."""
    return F.round(_col(value) * F.lit(100.0)).cast("long")


def days2(seconds) -> Column:
    """A span of whole seconds as days rounded half away from zero to 2 decimals."""
    return r2_ratio(seconds, F.lit(86400))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


# -- aggregate forms ---------------------------------------------------------
# Each returns an aggregate expression; use inside ``agg``.  Nulls are skipped
# in both the sum and the count, so the mean is over non-null values.

def mean2_int(c) -> Column:
    """Mean of an integer column, rounded to 2 decimals."""
    x = _col(c)
    return r2_ratio(F.sum(x.cast("long")), F.count(x))


def mean2_money(c) -> Column:
    """Mean of a decimal(_, 2) money column, rounded to 2 decimals."""
    x = _col(c)
    return r2_ratio(F.sum(cents(x)), F.count(x) * F.lit(100))


def mean2_hundredths(c) -> Column:
    """Mean of a column holding 2-decimal doubles (scores, day counts)."""
    x = _col(c)
    return r2_ratio(F.sum(hundredths(x)), F.count(x) * F.lit(100))


def money_sum(c) -> Column:
    """Exact sum of a money column as decimal(18,2)."""
    return F.sum(_col(c)).cast("decimal(18,2)")
