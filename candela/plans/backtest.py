"""Tests of the models on past dates, each fitted on what was known then, and the forecast for the next day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators.dated_features import feature_snapshots, first_days_of_months
from candela.operators.features import feature_snapshot, finished_features, lookback_state
from candela.operators.labels import label_asof, return_label
from candela.operators.models import fit_least_squares, predict, price_errors, running_fits
from candela.operators.ranking import global_rank
from candela.schemas import FEATURE_COLUMNS, PRICE_MODEL_INPUTS, RETURN_MODEL_INPUTS
from candela.session import written


def score_walk_forward(spark: SparkSession, rows: DataFrame, inputs: Sequence[str], label: str) -> DataFrame:
    """Each row of a ``pred_date`` with ``predict``, from a fit on the rows of all earlier dates, and ``n_train``.

    Rows of the first date have no earlier ones and are left out. Rows
    without a label are scored but not fitted.
    """
    dates = [r["pred_date"] for r in rows.select("pred_date").distinct().collect()]
    fits = running_fits(rows, inputs, label, F.col("pred_date"), dates)
    models = spark.createDataFrame(
        [(date, fit.n_rows, fit.intercept, list(fit.coefficients)) for date, fit in fits],
        "pred_date date, n_train bigint, intercept double, coefficients array<double>",
    )
    values = F.array(*[F.col(c).cast("double") for c in inputs])
    products = F.zip_with(values, "coefficients", lambda x, b: x * b)
    fitted = F.aggregate(products, F.col("intercept"), lambda total, x: total + x)
    return rows.join(models, "pred_date").withColumn("predict", fitted).drop("intercept", "coefficients")


def rolling_backtest(spark: SparkSession, prices: DataFrame, output: str, days: int = 365) -> DataFrame:
    """The close model's error on the first trading day of each month, fitted on the months before.

    Every scored row is written below ``output``, with ``actual``, ``predict``,
    ``residual`` and ``percent_error``. Returned is one row per date with the
    numbers of rows fitted and scored and their mean errors.
    """
    snapshots = feature_snapshots(prices, first_days_of_months(prices), days, also=("next_close",))
    rows = written(snapshots.where("next_close IS NOT NULL").withColumnRenamed("next_close", "actual"), "rows")
    scored = price_errors(score_walk_forward(spark, rows, PRICE_MODEL_INPUTS, "actual"))
    scored.select(
        "pred_date", "Stock_ID", "Close", "actual", "predict", "residual", "percent_error", "n_train"
    ).write.parquet(f"{output}/scores")
    return (
        spark.read.parquet(f"{output}/scores")
        .groupBy("pred_date", "n_train")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.avg(F.abs("residual")).alias("mean_abs_error"),
            F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
            F.avg(F.abs("percent_error")).alias("mean_abs_percent_error"),
        )
    )


def _month_returns(prices: DataFrame, rows: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``rows`` with ``actual``, the return from the latest close before their date to the latest before the next date.

    A stock without a bar between the two dates returns 0. The last date has no next one, so its return is null.
    """
    first = F.lit(None).cast("date")
    for date in dates:  # one a month
        first = F.when(F.col("Date") >= F.lit(date), F.lit(date)).otherwise(first)
    last_close = (
        prices.withColumn("pred_date", first).groupBy("pred_date", "Stock_ID").agg(F.max_by("Close", "Date").alias("end"))
    )
    change = F.coalesce("end", "Close") / F.col("Close") - 1
    known = F.col("pred_date") < F.lit(dates[-1]) if dates else F.lit(False)
    return rows.join(last_close, ["pred_date", "Stock_ID"], "left").withColumn("actual", F.when(known, change)).drop("end")


def stock_choice_backtest(spark: SparkSession, prices: DataFrame, output: str, days: int = 365) -> DataFrame:
    """What the tenth of stocks with the best forecast return earned each month, beside all stocks.

    Every pick is written below ``output`` with its forecast and its return.
    """
    months = first_days_of_months(prices)
    dates = sorted(r["pred_date"] for r in months.collect())
    rows = written(_month_returns(prices, feature_snapshots(prices, months, days), dates), "rows")
    scored = score_walk_forward(spark, rows, RETURN_MODEL_INPUTS, "actual")
    # At most one row a stock and date, so a date's rows fit a task.
    date = Window.partitionBy("pred_date")
    place = F.row_number().over(date.orderBy(F.col("predict").desc(), "Stock_ID"))
    ranked = scored.withColumns({"rank": place, "n_stocks": F.count(F.lit(1)).over(date)})
    picked = F.col("rank") <= F.ceil(F.col("n_stocks") / 10)
    ranked.select("pred_date", "Stock_ID", "Close", "predict", "actual", "rank", "n_train", picked.alias("picked")).write.parquet(
        f"{output}/forecasts"
    )
    stored = spark.read.parquet(f"{output}/forecasts")
    stored.where("picked").drop("picked", "n_train").write.parquet(f"{output}/picks")
    return stored.groupBy("pred_date", "n_train").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.count(F.when(F.col("picked"), 1)).alias("n_picks"),
        F.avg(F.when(F.col("picked"), F.col("actual"))).alias("picks_return"),
        F.avg("actual").alias("all_return"),
    )


def forecast_next_day(spark: SparkSession, prices: DataFrame, days: int = 365) -> DataFrame:
    """Every stock's forecast return for the day after the last stored bar, the highest first.

    The return model is fitted on all stocks with the last stored day as
    prediction date, so it uses only labels known by then.
    """
    last = prices.agg(F.max("Date")).first()[0]
    if last is None:
        raise ValueError("the price table is empty")
    known = feature_snapshot(prices, last, days)
    labels = return_label(known, label_asof(known, prices, last, days)).select("Stock_ID", "actual")
    fit = fit_least_squares(known.join(labels, "Stock_ID"), RETURN_MODEL_INPUTS, "actual")
    now = finished_features(lookback_state(prices, last + dt.timedelta(days=1), days))
    scored = predict(fit, now).select(
        "Stock_ID", F.col("Date").alias("last_date"), "Close", "predict",
        (F.col("Close") + F.col("Close") * F.col("predict")).alias("Predict_Close"),
    )
    ranked = global_rank(scored, [-F.col("predict"), F.col("Stock_ID")])
    return ranked.select("Stock_ID", "last_date", "Close", "predict", "Predict_Close", F.col("rank").cast("int").alias("rank"))


def feature_signal(snapshots: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """How each feature goes with the return to the close on the prediction date, over all dates.

    One row a feature: the number of dates with a correlation across stocks,
    their mean and their standard deviation. A date counts for a feature when it has three rows or
    more and neither the feature nor the return is the same in all of them.
    ``prices`` are only needed for snapshots without ``next_close``, and joining them moves every snapshot.
    """
    if prices is not None:
        closes = prices.select("Stock_ID", F.col("Date").alias("pred_date"), F.col("Close").alias("next_close"))
        snapshots = snapshots.join(closes, ["pred_date", "Stock_ID"])
    rows = snapshots.where("next_close IS NOT NULL").select(
        "pred_date", (F.col("next_close") / F.col("Close") - 1).alias("gain"),
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
    )

    def varies(c: str) -> F.Column:
        return F.max(c) - F.min(c) >= 1e-9

    def correlation(c: str) -> F.Column:
        return F.try_divide(F.covar_pop(c, "gain"), F.stddev_pop(c) * F.stddev_pop("gain"))

    enough = (F.count(F.lit(1)) >= 3) & varies("gain")
    by_date = rows.groupBy("pred_date").agg(
        *[F.when(enough & varies(c), correlation(c)).alias(c) for c in FEATURE_COLUMNS]
    )
    return by_date.unpivot("pred_date", FEATURE_COLUMNS, "feature", "r").groupBy("feature").agg(
        F.count("r").alias("n_dates"), F.avg("r").alias("mean_r"), F.stddev_samp("r").alias("std_r")
    )
