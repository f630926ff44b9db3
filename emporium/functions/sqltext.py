"""SQL text fragments for the independent reference statements.

The reference statements (``*_SQL`` constants next to the operators) restate
each result in plain SQL over the raw tables, for DuckDB.  They use the same
exact rounding rule as :mod:`emporium.functions.exact`, written out here once.
"""

from __future__ import annotations


def r2(num: str, den: str, digits: int = 2) -> str:
    """SQL for num/den rounded half away from zero (integral num and den)."""
    scale = 10 ** digits
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * "
            f"((abs(({num})::HUGEINT) * {2 * scale} + ({den})) // (2 * ({den})))::DOUBLE "
            f"/ {scale} END)")


def pct2(part: str, whole: str) -> str:
    return r2(f"100 * ({part})::HUGEINT", whole)


def pct1(part: str, whole: str) -> str:
    return r2(f"100 * ({part})::HUGEINT", whole, 1)


def mean_int(col: str) -> str:
    return r2(f"sum({col})", f"count({col})")


def mean_money(col: str) -> str:
    return r2(f"sum(({col}) * 100)::HUGEINT", f"100 * count({col})")


def mean_2dp(col: str) -> str:
    """Mean of a column of 2-decimal doubles."""
    return r2(f"sum(round(({col}) * 100)::BIGINT)::HUGEINT", f"100 * count({col})")


def money(expr: str) -> str:
    return f"({expr})::DECIMAL(18,2)"
