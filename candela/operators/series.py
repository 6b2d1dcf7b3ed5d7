"""Per-stock time-series operators over the price table.

Windows count bars, not days: ``rowsBetween`` over each stock's bars ordered
by ``Date``, with gaps left unfilled. All of them share the window
``partitionBy("Stock_ID").orderBy("Date")``, so a chain of them costs one
shuffle and one sort. A stock's partition holds at most one bar per trading
day, which bounds every window group by the length of its history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candela.functions import pct_change
from candela.schemas import MA_WINDOWS, PRICE_COLUMNS, SERIES


def by_stock(descending: bool = False) -> WindowSpec:
    """Each stock's bars ordered by date, oldest first unless ``descending``."""
    order = F.col("Date").desc() if descending else F.col("Date").asc()
    return Window.partitionBy("Stock_ID").orderBy(order)


def moving_average(df: DataFrame, n: int, value: str = "Close") -> DataFrame:
    """Adds ``MA_n``: the mean of the last ``n`` values, the current one included.

    With fewer than ``n`` bars so far, the mean of those available.
    """
    return df.withColumn(f"MA_{n}", F.avg(value).over(by_stock().rowsBetween(1 - n, 0)))


def moving_averages(df: DataFrame, ns: Sequence[int] = MA_WINDOWS, value: str = "Close") -> DataFrame:
    """Adds ``MA_n`` for every length in ``ns`` in one window pass."""
    w = by_stock()
    return df.withColumns({f"MA_{n}": F.avg(value).over(w.rowsBetween(1 - n, 0)) for n in ns})


def with_pct_changes(df: DataFrame, cols: Iterable[str] = SERIES, suffix: str = "_delta_pct") -> DataFrame:
    """Adds ``c + suffix = c / c(previous bar) - 1`` for each column; NULL on a first bar."""
    w = by_stock()
    return df.withColumns({f"{c}{suffix}": pct_change(F.col(c), F.lag(c, 1).over(w)) for c in cols})


def sort_bars(df: DataFrame, by: Sequence[str] = ("Stock_ID", "Date"), ascending: bool = True) -> DataFrame:
    """Rows ordered by ``by``; a range-partitioned global sort."""
    cols = [F.col(c).asc() if ascending else F.col(c).desc() for c in by]
    return df.orderBy(*cols)


def latest_bars(df: DataFrame, k: int = 20) -> DataFrame:
    """Each stock's ``k`` newest bars with ``recency`` 1 for the newest.

    The filter on a row number becomes a per-group limit, so each task keeps
    at most ``k`` rows per stock before the final window.
    """
    rank = F.row_number().over(by_stock(descending=True))
    return df.withColumn("recency", rank).where(F.col("recency") <= k)


def bars_by_recency(df: DataFrame, start: int = 1, stop: int = 3) -> DataFrame:
    """A zero-based, half-open slice of each stock's newest-first bars, with ``position``.

    ``(1, 3)`` gives the second and third newest bars.
    """
    position = F.row_number().over(by_stock(descending=True)) - 1
    return (
        df.withColumn("position", position.cast("int"))
        .where((F.col("position") >= start) & (F.col("position") < stop))
    )


def filter_dates(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Bars with ``start <= Date <= end``."""
    return df.where(F.col("Date").between(F.lit(start), F.lit(end)))


def lookback(df: DataFrame, pred_date: dt.date, days: int = 365) -> DataFrame:
    """The bars a prediction for ``pred_date`` may see.

    ``Date`` from ``pred_date - days`` to ``pred_date - 1``, both included,
    so the prediction day itself is never seen.
    """
    return filter_dates(df, pred_date - dt.timedelta(days=days), pred_date - dt.timedelta(days=1))


def stock_history(df: DataFrame, stock_id: str, end: dt.date, days: int = 1825) -> DataFrame:
    """One stock's bars dated ``end - days`` to ``end``, both included.

    Apply it after the moving averages: the stock filter passes below the
    window (it is the partition key), while the date cut stays above it, so
    early rows carry averages over bars before the cut.
    """
    return df.where(F.col("Stock_ID") == stock_id).where(
        F.col("Date").between(F.lit(end - dt.timedelta(days=days)), F.lit(end))
    )


def price_series_long(df: DataFrame, series: Sequence[str] = SERIES, keys: Sequence[str] = ("Stock_ID", "Date")) -> DataFrame:
    """One row per bar and series: ``keys``, ``series`` and ``value``."""
    return df.unpivot(list(keys), list(series), "series", "value")


def distinct_stocks(df: DataFrame) -> DataFrame:
    """The distinct stock codes."""
    return df.select("Stock_ID").distinct()


def max_history_length(df: DataFrame) -> DataFrame:
    """One row: the largest number of bars any one stock has."""
    return (
        df.groupBy("Stock_ID")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.max("n").cast("bigint").alias("max_bars"))
    )


def latest_moves(prices: DataFrame) -> DataFrame:
    """Per stock with two bars or more: its latest bar over the full history.

    Columns: ``Stock_ID``, ``Date``, the seven series at that bar and their
    one-bar changes.
    """
    w = by_stock()
    # Only the newest max(ns) + 1 bars feed the averages at the last two bars,
    # so older history is cut first; the cut uses the same window ordering
    # as the averages, so it costs no extra sort.
    keep = max(MA_WINDOWS) + 1
    df = prices.select("Stock_ID", "Date", "Close").withColumns(
        {
            "_rn": F.row_number().over(w),
            "_n": F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    )
    df = with_pct_changes(moving_averages(df.where(F.col("_rn") > F.col("_n") - keep)))
    return df.where((F.col("_rn") == F.col("_n")) & (F.col("_n") >= 2)).select(
        "Stock_ID", "Date", *SERIES, *[f"{s}_delta_pct" for s in SERIES]
    )


def with_ma_table(prices: DataFrame) -> DataFrame:
    """The price table's eight columns plus the six moving averages."""
    return moving_averages(prices.select(PRICE_COLUMNS))
