"""Numeric column expressions with the report's exact semantics.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")

# Doubles at or beyond 2**52 (after scaling) have no fractional part left to round, and
# ``floor`` would clamp them to the long range, so they pass through untouched.
_EXACT_LIMIT = float(2 ** 52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r_round(c, digits: int = 0) -> Column:
    """Round a double to ``digits`` places the way R 4 does.

    The candidates are ``lo = floor(x * 10^d) / 10^d`` and ``hi = ceil(x * 10^d) / 10^d``;
    the one nearer to ``x`` (compared in doubles) wins and an exact tie goes to the even
    last digit. So 0.15 -> 0.1, 0.25 -> 0.2, 0.35 -> 0.3, -0.15 -> -0.1, 302.5 -> 302.
    NULL, NaN and infinities are returned unchanged.
    """
    x = _col(c).cast("double")
    scale = float(10 ** digits)
    scaled = x * F.lit(scale)
    lo_units = F.floor(scaled)
    hi_units = F.ceil(scaled)
    lo = lo_units.cast("double") / F.lit(scale)
    hi = hi_units.cast("double") / F.lit(scale)
    below = x - lo
    above = hi - x
    rounded = (
        F.when(below < above, lo)
        .when(above < below, hi)
        .when(F.pmod(lo_units, F.lit(2)) == 0, lo)
        .otherwise(hi)
    )
    untouched = x.isNull() | F.isnan(x) | (F.abs(scaled) >= F.lit(_EXACT_LIMIT))
    return F.when(untouched, x).otherwise(rounded)


def divide(numerator, denominator) -> Column:
    """IEEE division of doubles: a zero divisor gives +-Infinity, or NaN for 0/0 and NaN/0.

    Spark's ANSI mode raises on ``x / 0``; this keeps the floating-point answer instead.
    NULL in either operand gives NULL.
    """
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    # Spark orders NaN above every number, so NaN is tested before the sign.
    on_zero = (F.when(num.isNull(), F.lit(None).cast("double"))
                .when(F.isnan(num) | (num == 0), F.lit(float("nan")))
                .when(num > 0, F.lit(POS_INF))
                .otherwise(F.lit(NEG_INF)))
    return F.when(den == 0, on_zero).otherwise(num / den)


def percent_of(part, whole) -> Column:
    """``part / whole * 100`` with IEEE results on a zero ``whole``."""
    return divide(part, whole) * F.lit(100.0)


def percent_change(current, previous, base: str = "current") -> Column:
    """Change from ``previous`` to ``current`` in percent.

    ``base="current"`` divides by the current value, as the fleet report does
    (100 -> 200 is +50%); ``base="previous"`` is the usual definition (100 -> 200 is +100%).
    """
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    if base == "current":
        return divide(cur - prev, cur) * F.lit(100.0)
    if base == "previous":
        return divide(cur - prev, prev) * F.lit(100.0)
    raise ValueError(f"base must be 'current' or 'previous', not {base!r}")


def zero_if_missing(c) -> Column:
    """Replace NULL and NaN with 0, keeping infinities (R's ``replace_na`` after a division)."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def difference(a, b) -> Column:
    """``a - b``; used for car age and absolute cost change. May be negative."""
    return _col(a) - _col(b)
