"""The feature snapshot of many prediction dates in one pass.

A snapshot looks at a stock's bars in the year before its date. Most of what it
needs, such as the mean of the last 20 closes, is the same for every date that
sees the same latest bar, so it is computed once per bar. Only where the year
holds fewer bars than an average spans does the date matter: the average is
then that of the whole year's bars, which a second window over days gives.
Both windows are keyed by stock, so the work needs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.features import RANGE_BARS, finished_features
from candela.operators.series import by_stock, moving_averages
from candela.schemas import MA_WINDOWS, SERIES, SNAPSHOT_COLUMNS

_RECENT = ["avg_volume_20", "max_close_20", "min_close_20"]


def _bar_states(prices: DataFrame) -> DataFrame:
    """Each bar with ``state``, the values a later date sees if this is its latest bar, and the ``before`` state."""
    w = by_stock()
    recent = w.rowsBetween(1 - RANGE_BARS, 0)
    df = moving_averages(prices.select("Stock_ID", "Date", "Close", "Volume"))
    df = df.withColumns(
        {f"{s}_prev{k}": F.lag(s, n).over(w) for s in SERIES for k, n in (("", 1), ("2", 2))}
        | {
            "Volume_prev": F.lag("Volume", 1).over(w),
            "avg_volume_20": F.avg("Volume").over(recent),
            "max_close_20": F.max("Close").over(recent),
            "min_close_20": F.min("Close").over(recent),
        }
    )
    state = F.struct(*[F.col(c) for c in df.columns if c != "Stock_ID"])
    return df.select("Stock_ID", "Date", "Close", "Volume", state.alias("state")).withColumns(
        {"before": F.lag("state", 1).over(w), "next": F.lead("Date", 1).over(w)}
    )


def states_by_date(prices: DataFrame, dates: DataFrame, days: int = 365) -> DataFrame:
    """What ``latest_state`` gives for the lookback of every ``pred_date`` in ``dates``.

    One row per date and stock with three bars or more in the ``days`` before it, and ``next_close``, the
    close on the date itself, null without a bar that day. ``dates`` holds distinct
    dates, at most one a calendar day, so every task gets them all: bars with their wide states stay
    where they are, sorted by stock.
    """
    bars = _bar_states(prices)
    # A bar is the latest one for the days after it, up to its successor or until it leaves the lookback.
    last = F.least(F.coalesce(F.date_sub("next", 1), F.date_add("Date", days)), F.date_add("Date", days))
    on_bar = F.col("pred_date") == F.col("Date")
    seen = (
        bars.withColumn("pred_date", F.explode(F.sequence("Date", last)))
        .join(F.broadcast(dates.select("pred_date", F.lit(True).alias("wanted"))), "pred_date", "left")
        .where(F.col("wanted") | on_bar)
        .select(
            "Stock_ID", "pred_date", "wanted",
            # Other days only count in the year's totals; without their wide state they are cheap to sort.
            F.when(F.col("wanted"), F.when(on_bar, F.col("before")).otherwise(F.col("state"))).alias("state"),
            F.when(on_bar, F.col("Close")).alias("bar_close"),
            F.when(on_bar, F.col("Volume")).alias("bar_volume"),
        )
    )
    year = Window.partitionBy("Stock_ID").orderBy(F.unix_date("pred_date")).rangeBetween(-days, -1)
    seen = seen.withColumns(
        {
            "n_bars": F.count("bar_close").over(year),
            "total": F.sum("bar_close").over(year),
            "max_Close": F.max("bar_close").over(year),
            "min_Close": F.min("bar_close").over(year),
            "avg_Volume": F.avg("bar_volume").over(year),
        }
    ).where(F.col("wanted") & (F.col("n_bars") >= 3))
    rows = seen.select(
        "Stock_ID", "pred_date", F.col("bar_close").alias("next_close"),
        "n_bars", "total", "max_Close", "min_Close", "avg_Volume", "state.*",
    )
    n, total = F.col("n_bars"), F.col("total")
    exact = {}
    # Bars and their sum up to the latest bar, the one before it and the one before that.
    for suffix, count, over in (
        ("", n, total),
        ("_prev", n - 1, total - F.col("Close")),
        ("_prev2", n - 2, total - F.col("Close") - F.col("Close_prev")),
    ):
        for size in MA_WINDOWS:
            name = f"MA_{size}{suffix}"
            exact[name] = F.when(count >= size, F.col(name)).otherwise(over / count)
    for name, whole in zip(_RECENT, ("avg_Volume", "max_Close", "min_Close")):
        exact[name] = F.when(n >= RANGE_BARS, F.col(name)).otherwise(F.col(whole))
    return rows.withColumns(exact).drop("total", "min_Close", "avg_Volume")


def feature_snapshots(prices: DataFrame, dates: DataFrame, days: int = 365, also: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``feature_snapshot`` for every ``pred_date`` in ``dates``.

    ``also`` can name ``next_close``, the stock's close on ``pred_date``, which then needs no join.
    """
    found = finished_features(states_by_date(prices, dates, days), ("pred_date", "Stock_ID", *also))
    return found.select("pred_date", *SNAPSHOT_COLUMNS, *also)


def trading_days(prices: DataFrame) -> DataFrame:
    """Every distinct date of the price table, as ``pred_date``."""
    return prices.select(F.col("Date").alias("pred_date")).distinct()


def first_days_of_months(prices: DataFrame) -> DataFrame:
    """The earliest date of each calendar month of the price table, as ``pred_date``."""
    return prices.groupBy(F.trunc("Date", "month").alias("month")).agg(F.min("Date").alias("pred_date")).select("pred_date")
