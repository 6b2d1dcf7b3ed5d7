"""Column expressions used by validation, features and models.

All of them are compositions of ``pyspark.sql.functions``; none is a Python
UDF. Divisions go through ``try_divide`` so that a zero divisor gives NULL
instead of an error under ANSI mode, and NaN is turned into NULL on entry so
that comparisons behave as in the source data's tools (a NaN test is false).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative margin for "strictly greater": sums of equal doubles taken over
# different frame lengths may differ in the last bit, which must not count.
STRICT_MARGIN = 1e-12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def any_null(cols: Iterable[str | Column]) -> Column:
    """True when any of the columns is NULL."""
    out = None
    for c in cols:
        test = _col(c).isNull()
        out = test if out is None else out | test
    return out


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when ``den`` is zero or either side is NULL."""
    return F.try_divide(_col(num), _col(den))


def pct_change(now: str | Column, before: str | Column) -> Column:
    """``now / before - 1``, a fraction."""
    return safe_div(now, before) - F.lit(1.0)


def strictly_greater(left: str | Column, right: str | Column) -> Column:
    """1 when ``left`` exceeds ``right`` by more than a relative 1e-12, else 0.

    Equal values, flat prices, rounding noise and missing inputs all give 0.
    """
    left, right = _col(left), _col(right)
    test = (left - right) > F.lit(STRICT_MARGIN) * F.abs(right)
    return F.when(test, F.lit(1)).otherwise(F.lit(0)).cast("int")


def sample_std3(a: str | Column, b: str | Column, c: str | Column) -> Column:
    """Sample standard deviation (divisor 2) of three values in one row."""
    a, b, c = _col(a), _col(b), _col(c)
    m = (a + b + c) / F.lit(3.0)
    return F.sqrt(((a - m) * (a - m) + (b - m) * (b - m) + (c - m) * (c - m)) / F.lit(2.0))


def gap_of_means(short: list[str], long: list[str], base: str | Column) -> Column:
    """mean(short) / base - mean(long) / base."""
    s = sum((_col(x) for x in short), F.lit(0.0)) / F.lit(float(len(short)))
    lo = sum((_col(x) for x in long), F.lit(0.0)) / F.lit(float(len(long)))
    return safe_div(s, base) - safe_div(lo, base)


def drawdown(high: str | Column, close: str | Column) -> Column:
    """(high - close) / high: how far the close sits below the high."""
    return safe_div(_col(high) - _col(close), high)


def relative_volume(volume: str | Column, mean_volume: str | Column) -> Column:
    """volume / mean volume; NULL when either is NULL or the mean is 0."""
    return safe_div(_col(volume).cast("double"), mean_volume)


def stochastic(close: str | Column, low: str | Column, high: str | Column) -> Column:
    """(close - low) / (high - low); NULL for a flat range."""
    return safe_div(_col(close) - _col(low), _col(high) - _col(low))


def bias_ratio(close: str | Column, average: str | Column) -> Column:
    """(close - average) / average."""
    return safe_div(_col(close) - _col(average), average)


def zero_if_null(c: str | Column) -> Column:
    """A double feature with NULL or NaN replaced by 0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def ticker(code: str | Column, market: str | Column) -> Column:
    """Download ticker: the code and its market joined by a dot, e.g. 1234.TW."""
    return F.concat_ws(".", _col(code), _col(market))


def audit_json(fields: dict[str, Column]) -> Column:
    """A JSON object of the given members, NULL values written as JSON null."""
    return F.to_json(
        F.struct(*[v.alias(k) for k, v in fields.items()]),
        {"ignoreNullFields": "false"},
    )
