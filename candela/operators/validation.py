"""Validation of landed bars.

A bar is judged within its download request (``fetch_id``), by the first rule
it fails:

1. no ``Date``, or dated after the moment the request was answered: dropped,
   with no audit row;
2. ``Open``, ``High``, ``Low`` or ``Close`` missing (NULL or NaN):
   ``Missing Values (NaN)``;
3. a price ``<= 0``, ``High`` below ``Open``, ``Low`` or ``Close``, or ``Low``
   above ``Open`` or ``Close`` (equality is valid):
   ``Logic Error (Zero or H/L invalid)``;
4. ``abs(Close / C - 1) > threshold`` (0.5 by default), ``C`` being the close
   of the request's latest earlier-dated bar that passed rules 1-3, whether or
   not that bar fails rule 4 itself: ``Extreme Volatility (>50%)``. A
   request's earliest valid date is never flagged, and copies of one date are
   judged alike.

Rules 1-3 are one ``when`` chain. For rule 4, each request's closes are first
aggregated to one lowest and highest value a day, which Spark combines before
any shuffle, and only the days with a move beyond the threshold are joined back
to the bars. So a request's window holds one small row per day of its history
however often a bar was landed, and copies never gather in one place: the
join's large side keeps its rows as they are, and Spark splits a hot key there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import any_null, audit_json, nan_to_null
from candela.schemas import (
    OUTCOME_CLEAN,
    OUTCOME_DROPPED,
    PRICE_COLUMNS,
    PRICE_FIELDS,
    REASON_EXTREME,
    REASON_LOGIC,
    REASON_MISSING,
    REASONS,
)

EXTREME_THRESHOLD = 0.5

_NUMERIC = [*PRICE_FIELDS, "Adj_Close"]


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Bars with a trading day: ``Date`` as a calendar date, NaN prices as NULL.

    Rows without ``Date`` are dropped; everything else, repeats included, is
    kept, and no output value is NaN.
    """
    return _normalized(raw).where(F.col("_ts").isNotNull()).drop("_ts")


def drop_future_bars(raw: DataFrame) -> DataFrame:
    """Bars dated no later than the moment their request was answered.

    Timestamps are compared, so a bar dated midnight of the request day
    passes. Rows without ``Date`` are dropped too; nothing is logged.
    """
    return raw.where(F.col("Date").isNotNull() & (F.col("Date") <= F.col("fetched_at")))


def _normalized(raw: DataFrame) -> DataFrame:
    cols = []
    for name in raw.columns:
        if name == "Date":
            cols.append(F.col("Date").alias("_ts"))
            cols.append(F.to_date("Date").alias("Date"))
        elif name in _NUMERIC:
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(cols)


def _missing() -> Column:
    return any_null(PRICE_FIELDS)


def _nonpositive() -> Column:
    return F.least(*[F.col(c) for c in PRICE_FIELDS]) <= 0


def _inconsistent() -> Column:
    o, h, lo, c = (F.col(x) for x in PRICE_FIELDS)
    return (h < o) | (h < lo) | (h < c) | (lo > o) | (lo > c)


def _move(close: str) -> Column:
    return F.abs(F.try_divide(F.col(close), F.col("_prev_close")) - F.lit(1.0))


def _moved(close: str, threshold: float) -> Column:
    return F.coalesce(_move(close) > F.lit(threshold), F.lit(False))


def _extreme_days(valid: DataFrame, threshold: float) -> DataFrame:
    """``(fetch_id, Date, _prev_close)`` of the days with a close that moved too far since the request's day before.

    Copies of one date may differ; the greatest close of the day before
    counts, which keeps the result independent of row order.
    """
    days = valid.groupBy("fetch_id", "Date").agg(F.min("Close").alias("_low"), F.max("Close").alias("_high"))
    before = F.lag("_high").over(Window.partitionBy("fetch_id").orderBy("Date"))
    # No close between the two can move further than both.
    moved = _moved("_low", threshold) | _moved("_high", threshold)
    return days.withColumn("_prev_close", before).where(moved).select("fetch_id", "Date", "_prev_close")


def requests_with(raw: DataFrame, stock_id: str) -> DataFrame:
    """All bars of the requests that returned a bar of one stock.

    A bar is judged within its request, so these are the rows that stock's validation needs.
    The search for the requests reads one column behind a filter that reaches the scan.
    """
    return raw.join(raw.where(F.col("Stock_ID") == stock_id).select("fetch_id").distinct(), "fetch_id", "left_semi")


def classify_bars(raw: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """Each landed row with ``outcome``: ``clean``, ``dropped`` or a reason.

    Columns: the raw columns (``Date`` as a calendar date, NaN as NULL),
    ``outcome`` and ``pct_change`` (the move, on extreme rows only). Repeats
    are kept. The result does not depend on row order or partitioning.
    """
    df = _normalized(raw)
    dropped = F.col("_ts").isNull() | (F.col("_ts") > F.col("fetched_at"))
    base = (
        F.when(dropped, F.lit(OUTCOME_DROPPED))
        .when(_missing(), F.lit(REASON_MISSING))
        .when(_nonpositive() | _inconsistent(), F.lit(REASON_LOGIC))
    )
    df = df.withColumn("_base", base)
    valid = F.col("_base").isNull()
    days = _extreme_days(df.where(valid), threshold)
    df = df.join(days, ["fetch_id", "Date"], "left")
    extreme = valid & _moved("Close", threshold)
    return df.select(
        *raw.columns,
        F.when(~valid, F.col("_base"))
        .when(extreme, F.lit(REASON_EXTREME))
        .otherwise(F.lit(OUTCOME_CLEAN))
        .alias("outcome"),
        F.when(extreme, _move("Close")).alias("pct_change"),
    )


def _valid_rows(raw: DataFrame) -> DataFrame:
    return drop_future_bars(raw)


def flag_missing_prices(raw: DataFrame) -> DataFrame:
    """Dated, non-future bars lacking any of the four prices.

    Volume and the adjusted close are not checked. Output: ``fetch_id``,
    ``Stock_ID``, ``Type``, ``Date`` and ``Reason``; repeats kept.
    """
    df = _normalized(_valid_rows(raw))
    return df.where(_missing()).select(
        "fetch_id", "Stock_ID", "Type", "Date", F.lit(REASON_MISSING).alias("Reason")
    )


def flag_nonpositive_prices(raw: DataFrame) -> DataFrame:
    """Bars with all four prices present and one of them zero or negative."""
    df = _normalized(_valid_rows(raw))
    return df.where(~_missing() & _nonpositive()).select(
        "fetch_id", "Stock_ID", "Type", "Date", F.lit(REASON_LOGIC).alias("Reason")
    )


def flag_inconsistent_bars(raw: DataFrame) -> DataFrame:
    """Bars whose high is not the day's highest price or whose low is not the lowest.

    Only bars with all four prices are judged; equality is valid, and the
    sign of prices is not looked at here.
    """
    df = _normalized(_valid_rows(raw))
    return df.where(~_missing() & _inconsistent()).select(
        "fetch_id", "Stock_ID", "Type", "Date", F.lit(REASON_LOGIC).alias("Reason")
    )


def flag_extreme_moves(raw: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """Bars whose close moves more than ``threshold`` from the request's previous valid close.

    Output: ``fetch_id``, ``Stock_ID``, ``Type``, ``Date``, ``Reason``,
    ``Close`` and ``pct_change``; repeats kept.
    """
    df = classify_bars(raw, threshold)
    return df.where(F.col("outcome") == REASON_EXTREME).select(
        "fetch_id",
        "Stock_ID",
        "Type",
        "Date",
        F.col("outcome").alias("Reason"),
        "Close",
        "pct_change",
    )


def validate_bars(classified: DataFrame) -> DataFrame:
    """The outcome of each landed bar: ``fetch_id``, ``Stock_ID``, ``Type``, ``Date``, ``outcome``.

    One row per landed row, repeats included.
    """
    return classified.select("fetch_id", "Stock_ID", "Type", "Date", "outcome")


def rejected_bars(classified: DataFrame) -> DataFrame:
    """Rows that got a reason, as one set with ``Reason`` and ``pct_change``.

    ``pct_change`` is set for extreme moves and NULL for the other reasons.
    Repeats are kept.
    """
    return classified.where(F.col("outcome").isin(*REASONS)).select(
        "fetch_id",
        "Stock_ID",
        "Type",
        "Date",
        *_NUMERIC,
        "Volume",
        F.col("outcome").alias("Reason"),
        "pct_change",
        "fetched_at",
    )


def union_rejects(*frames: DataFrame) -> DataFrame:
    """Union-all of reject sets aligned by column name; absent columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform_prices(classified: DataFrame) -> DataFrame:
    """Clean bars shaped to the eight price-table columns, repeats kept."""
    return classified.where(F.col("outcome") == OUTCOME_CLEAN).select(PRICE_COLUMNS)


def audit_payload(rejects: DataFrame) -> DataFrame:
    """Adds ``Raw_Data``: the rejected row and its reason as one JSON object.

    Members: ``Date`` (``yyyy-MM-dd``), the prices, ``Adj_Close``,
    ``Volume``, ``Reason`` and ``pct_change``; a missing value is written as
    JSON null rather than left out, so a missing price stays visible.
    """
    payload = audit_json(
        {
            "Date": F.date_format("Date", "yyyy-MM-dd"),
            "Open": F.col("Open"),
            "High": F.col("High"),
            "Low": F.col("Low"),
            "Close": F.col("Close"),
            "Adj_Close": F.col("Adj_Close"),
            "Volume": F.col("Volume"),
            "Reason": F.col("Reason"),
            "pct_change": F.col("pct_change"),
        }
    )
    return rejects.withColumn("Raw_Data", payload)
