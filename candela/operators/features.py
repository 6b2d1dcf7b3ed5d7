"""Technical features of each stock at its latest bar in a lookback.

``latest_state`` computes, in one chain of windows over each stock's bars,
every intermediate value the features need and keeps the stock's latest bar
``t``. The feature operators are projections of that one row per stock, so
computing any subset of them costs a single shuffle by ``Stock_ID`` and a
single sort; Spark prunes the window expressions a projection does not use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import (
    bias_ratio,
    drawdown,
    gap_of_means,
    pct_change,
    relative_volume,
    sample_std3,
    stochastic,
    strictly_greater,
    zero_if_null,
)
from candela.operators.series import by_stock, lookback, moving_averages, with_pct_changes
from candela.schemas import (
    ACC,
    DELTA_PCT,
    DELTA_PCT_2,
    MA_COLUMNS,
    SERIES,
    SNAPSHOT_COLUMNS,
    TREND_FLAGS,
)

RANGE_BARS = 20


def latest_state(bars: DataFrame, range_bars: int = RANGE_BARS) -> DataFrame:
    """One row per stock: its latest bar ``t`` with the values before it.

    Columns: ``Stock_ID``, ``Date``, ``Close``, ``Volume``, the six moving
    averages, each series at ``t-1`` (``s_prev``) and ``t-2``
    (``s_prev2``), ``Volume_prev``, ``n_bars``, ``max_Close`` (the highest
    close of all bars), and ``avg_volume_20``, ``max_close_20`` and
    ``min_close_20`` over the latest ``range_bars`` bars (fewer if the
    history is shorter; NULL volumes are skipped).
    """
    w = by_stock()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    recent = w.rowsBetween(1 - range_bars, 0)
    df = moving_averages(bars.select("Stock_ID", "Date", "Close", "Volume"))
    exprs: dict[str, Column] = {}
    for s in SERIES:
        exprs[f"{s}_prev"] = F.lag(s, 1).over(w)
        exprs[f"{s}_prev2"] = F.lag(s, 2).over(w)
    exprs["Volume_prev"] = F.lag("Volume", 1).over(w)
    exprs["n_bars"] = F.count(F.lit(1)).over(whole)
    exprs["max_Close"] = F.max("Close").over(whole)
    exprs["avg_volume_20"] = F.avg("Volume").over(recent)
    exprs["max_close_20"] = F.max("Close").over(recent)
    exprs["min_close_20"] = F.min("Close").over(recent)
    exprs["_next"] = F.lead("Date", 1).over(w)
    return df.withColumns(exprs).where(F.col("_next").isNull()).drop("_next")


def lookback_state(prices: DataFrame, pred_date: dt.date, days: int = 365) -> DataFrame:
    """``latest_state`` of the bars in the lookback of ``pred_date``."""
    return latest_state(lookback(prices, pred_date, days))


# Projections of latest_state, one per feature group. Each returns Stock_ID
# and its columns for the stocks that have enough bars.


def latest_pct_change(state: DataFrame) -> DataFrame:
    """``s_delta_pct = s[t] / s[t-1] - 1`` for the seven series; two bars or more."""
    return state.where(F.col("n_bars") >= 2).select(
        "Stock_ID", *[pct_change(s, f"{s}_prev").alias(f"{s}_delta_pct") for s in SERIES]
    )


def _previous_changes() -> list[Column]:
    return [pct_change(f"{s}_prev", f"{s}_prev2").alias(f"{s}_delta_pct_2") for s in SERIES]


def previous_pct_change(state: DataFrame) -> DataFrame:
    """``s_delta_pct_2 = s[t-1] / s[t-2] - 1``, the change before the latest; three bars or more."""
    return state.where(F.col("n_bars") >= 3).select("Stock_ID", *_previous_changes())


def _volume_delta() -> Column:
    return (F.col("Volume") - F.col("Volume_prev")).alias("Volume_delta")


def _has_volumes() -> Column:
    return F.col("Volume").isNotNull() & F.col("Volume_prev").isNotNull()


def volume_change(state: DataFrame) -> DataFrame:
    """``Volume_delta = Volume[t] - Volume[t-1]``, signed; both volumes present."""
    return state.where((F.col("n_bars") >= 2) & _has_volumes()).select("Stock_ID", _volume_delta())


def acceleration(state: DataFrame) -> DataFrame:
    """``s_acc = s_delta_pct - s_delta_pct_2`` for the seven series; three bars or more."""
    return state.where(F.col("n_bars") >= 3).select("Stock_ID", *_accelerations())


def _accelerations() -> list[Column]:
    out = []
    for name in ACC:
        s = name[: -len("_acc")]
        now = pct_change(s, f"{s}_prev")
        before = pct_change(f"{s}_prev", f"{s}_prev2")
        out.append((now - before).alias(name))
    return out


def _trend_flags() -> list[Column]:
    return [
        strictly_greater("MA_5", "MA_10").alias("ma5_gt_ma10"),
        strictly_greater("MA_5", "MA_20").alias("ma5_gt_ma20"),
        strictly_greater("MA_10", "MA_20").alias("ma10_gt_ma20"),
        strictly_greater("Close", "MA_120").alias("close_gt_ma120"),
    ]


def trend_flags(state: DataFrame) -> DataFrame:
    """Four 0/1 flags at ``t``: short averages above longer ones, close above MA_120."""
    return state.select("Stock_ID", *_trend_flags())


def period_high(state: DataFrame) -> DataFrame:
    """``max_Close``: the highest close (not high) over the whole lookback."""
    return state.select("Stock_ID", "max_Close")


def drawdown_from_high(state: DataFrame) -> DataFrame:
    """``delta_max = (max_Close - Close[t]) / max_Close``; never negative."""
    return state.select("Stock_ID", drawdown("max_Close", "Close").alias("delta_max"))


def _dispersion() -> list[Column]:
    low = sample_std3("MA_5", "MA_10", "MA_20")
    high = sample_std3("MA_60", "MA_120", "MA_240")
    low_rel = F.try_divide(low, F.col("Close"))
    high_rel = F.try_divide(high, F.col("Close"))
    return [
        low_rel.alias("Std_Low_MA"),
        high_rel.alias("Std_High_MA"),
        (low_rel - high_rel).alias("Diff_Std"),
    ]


def ma_dispersion(state: DataFrame) -> DataFrame:
    """Sample standard deviation of the short and of the long averages, over the close."""
    return state.select("Stock_ID", *_dispersion())


def _gap() -> Column:
    return gap_of_means(["MA_5", "MA_10", "MA_20"], ["MA_60", "MA_120", "MA_240"], "Close").alias("Diff_MA")


def ma_gap(state: DataFrame) -> DataFrame:
    """``Diff_MA``: mean of the short averages over the close minus that of the long ones."""
    return state.select("Stock_ID", _gap())


def average_volume(state: DataFrame) -> DataFrame:
    """``avg_volume_20``: mean non-null volume of the latest 20 bars."""
    return state.select("Stock_ID", "avg_volume_20")


def relative_volume_of(state: DataFrame) -> DataFrame:
    """``Diff_Volume = Volume[t] / avg_volume_20``; NULL for a missing or zero mean."""
    return state.select("Stock_ID", relative_volume("Volume", "avg_volume_20").alias("Diff_Volume"))


def close_range(state: DataFrame) -> DataFrame:
    """Highest and lowest close of the latest 20 bars."""
    return state.select("Stock_ID", "max_close_20", "min_close_20")


def stochastic_position(state: DataFrame) -> DataFrame:
    """Where the latest close sits in its 20-bar range, 0 to 1; NULL for a flat range."""
    return state.select(
        "Stock_ID", stochastic("Close", "min_close_20", "max_close_20").alias("Stochastic_Position")
    )


def bias_ratio_of(state: DataFrame) -> DataFrame:
    """``Bias_Ratio = (Close - MA_20) / MA_20`` at ``t``."""
    return state.select("Stock_ID", bias_ratio("Close", "MA_20").alias("Bias_Ratio"))


def bias_and_trend(state: DataFrame) -> DataFrame:
    """Date, close, 20-bar average, bias ratio and whether MA_5 is above MA_20, at ``t``."""
    return state.select(
        "Stock_ID",
        "Date",
        "Close",
        "MA_20",
        bias_ratio("Close", "MA_20").alias("Bias_Ratio"),
        strictly_greater("MA_5", "MA_20").alias("ma5_gt_ma20"),
    )


def change_blocks(state: DataFrame) -> DataFrame:
    """Latest and previous changes of the seven series and the volume change.

    Only stocks with three bars or more and both latest volumes present.
    """
    return state.where((F.col("n_bars") >= 3) & _has_volumes()).select(
        "Stock_ID",
        *[pct_change(s, f"{s}_prev").alias(f"{s}_delta_pct") for s in SERIES],
        *_previous_changes(),
        _volume_delta(),
    )


def stock_stats(state: DataFrame) -> DataFrame:
    """Lookback high, 20-bar mean volume and 20-bar close range side by side."""
    return state.select("Stock_ID", "max_Close", "avg_volume_20", "max_close_20", "min_close_20")


def raw_features(state: DataFrame, keys: Sequence[str] = ("Stock_ID",)) -> DataFrame:
    """Every snapshot feature except the bias ratio, before missing values are filled.

    Only stocks with three bars or more and both latest volumes present get
    a row. Helper columns (the moving averages at ``t``, ``max_Close``) are
    kept beside the features.
    """
    return state.where((F.col("n_bars") >= 3) & _has_volumes()).select(
        *keys,
        "Date",
        "Close",
        "Volume",
        *MA_COLUMNS,
        "max_Close",
        "avg_volume_20",
        relative_volume("Volume", "avg_volume_20").alias("Diff_Volume"),
        *[pct_change(s, f"{s}_prev").alias(f"{s}_delta_pct") for s in SERIES],
        _volume_delta(),
        *_accelerations(),
        *_trend_flags(),
        drawdown("max_Close", "Close").alias("delta_max"),
        *_dispersion(),
        _gap(),
        "max_close_20",
        "min_close_20",
        stochastic("Close", "min_close_20", "max_close_20").alias("Stochastic_Position"),
    )


_DOUBLE_FEATURES = [
    "avg_volume_20",
    "Diff_Volume",
    *DELTA_PCT,
    *ACC,
    "delta_max",
    "Std_Low_MA",
    "Std_High_MA",
    "Diff_Std",
    "Diff_MA",
    "max_close_20",
    "min_close_20",
    "Stochastic_Position",
]


def fill_features(features: DataFrame) -> DataFrame:
    """Undefined features (NULL, NaN, a zero division) become 0."""
    filled = {c: zero_if_null(c) for c in _DOUBLE_FEATURES if c in features.columns}
    if "Volume_delta" in features.columns:
        filled["Volume_delta"] = F.coalesce(F.col("Volume_delta"), F.lit(0).cast("bigint"))
    return features.withColumns(filled)


def add_bias_ratio(features: DataFrame) -> DataFrame:
    """Adds ``Bias_Ratio`` after filling, 0 where it is undefined."""
    return features.withColumn("Bias_Ratio", zero_if_null(bias_ratio("Close", "MA_20")))


def select_features(features: DataFrame) -> DataFrame:
    """The snapshot's 33 columns under their final names, in order."""
    return features.select(SNAPSHOT_COLUMNS)


def finished_features(state: DataFrame, keys: Sequence[str] = ("Stock_ID",)) -> DataFrame:
    """All snapshot features of each state row, undefined ones as 0, beside ``keys`` and helper columns."""
    return add_bias_ratio(fill_features(raw_features(state, keys)))


def feature_snapshot(prices: DataFrame, pred_date: dt.date, days: int = 365) -> DataFrame:
    """One row of 32 technical features per stock for ``pred_date``.

    Built from the stock's bars in the ``days`` before ``pred_date``; bars
    on or after ``pred_date`` never change it. A stock needs three bars in
    the lookback and volumes on its last two bars.
    """
    return select_features(finished_features(lookback_state(prices, pred_date, days)))


def bar_changes(prices: DataFrame, pred_date: dt.date, days: int = 365) -> DataFrame:
    """Each lookback bar with its moving averages (within the lookback) and one-bar changes."""
    df = moving_averages(lookback(prices, pred_date, days).select("Stock_ID", "Date", "Close"))
    return with_pct_changes(df).select("Stock_ID", "Date", *SERIES, *DELTA_PCT)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows whose listed changes are all defined (each stock's first bar goes)."""
    return df.dropna(subset=cols or ["Close_delta_pct"])


__all__ = [
    "DELTA_PCT_2",
    "TREND_FLAGS",
    "acceleration",
    "add_bias_ratio",
    "average_volume",
    "bar_changes",
    "bias_and_trend",
    "bias_ratio_of",
    "change_blocks",
    "close_range",
    "drawdown_from_high",
    "drop_incomplete",
    "feature_snapshot",
    "fill_features",
    "finished_features",
    "latest_pct_change",
    "latest_state",
    "lookback_state",
    "ma_dispersion",
    "ma_gap",
    "period_high",
    "previous_pct_change",
    "raw_features",
    "relative_volume_of",
    "select_features",
    "stochastic_position",
    "stock_stats",
    "trend_flags",
    "volume_change",
]
