"""Labels for the snapshot: the close on, or as of, the prediction date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import safe_div


def label_exact(snapshot: DataFrame, prices: DataFrame, pred_date: dt.date) -> DataFrame:
    """``y``: each snapshot stock's close on ``pred_date`` itself, NULL if it did not trade.

    The date test reaches the scan of a stored price table; the price side
    has at most one row per stock, so the join never multiplies rows.
    """
    on_day = prices.where(F.col("Date") == F.lit(pred_date)).select("Stock_ID", F.col("Close").alias("y"))
    return snapshot.select("Stock_ID").join(on_day, "Stock_ID", "left")


def label_asof(
    snapshot: DataFrame, prices: DataFrame, pred_date: dt.date, days: int = 365
) -> DataFrame:
    """``y_Close`` and ``label_date``: the latest close on or before ``pred_date``.

    A snapshot stock has a bar in the ``days`` before ``pred_date``, so its
    label lies in ``[pred_date - days, pred_date]``; only those dates are
    scanned. One aggregate row per stock, built partially before the shuffle.
    """
    window = prices.where(
        F.col("Date").between(F.lit(pred_date - dt.timedelta(days=days)), F.lit(pred_date))
    )
    latest = window.groupBy("Stock_ID").agg(
        F.max_by("Close", "Date").alias("y_Close"), F.max("Date").alias("label_date")
    )
    return snapshot.select("Stock_ID").join(latest, "Stock_ID", "left")


def return_label(snapshot: DataFrame, asof: DataFrame) -> DataFrame:
    """``actual = (y_Close - Close) / Close``, from the snapshot close to the as-of label."""
    return (
        snapshot.select("Stock_ID", "Close")
        .join(asof.select("Stock_ID", "y_Close", "label_date"), "Stock_ID", "left")
        .withColumn("actual", safe_div(F.col("y_Close") - F.col("Close"), F.col("Close")))
    )
