"""The forecast job: snapshot, labels, split, two linear models and their scores.

Both models are cross-sectional: one row per stock for a single prediction
date. The close model predicts the close on that date from all 31 inputs
(``Close`` included); the return model predicts the return from the last
lookback close to the as-of close from 30 inputs (``Close`` left out).
``Diff_Std`` is left out of both, being the difference of two other inputs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.features import feature_snapshot
from candela.operators.labels import label_asof, label_exact, return_label
from candela.operators.models import (
    LinearFit,
    fit_least_squares,
    model_coefficients,
    predict,
    price_errors,
    return_errors,
)
from candela.operators.ranking import split_train_test
from candela.schemas import FEATURE_COLUMNS, PRICE_MODEL_INPUTS, RETURN_MODEL_INPUTS
from candela.session import checkpoint_root


def _features_as_double(snapshot: DataFrame) -> list[F.Column]:
    return [F.col("Stock_ID"), *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]]


def price_training_set(snapshot: DataFrame, prices: DataFrame, pred_date: dt.date, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Snapshot features as doubles, ``y`` (the close on ``pred_date``) and ``is_test``.

    Stocks without a bar on ``pred_date`` are dropped before the split.
    """
    labelled = snapshot.join(label_exact(snapshot, prices, pred_date), "Stock_ID", "left").where(
        F.col("y").isNotNull()
    )
    table = labelled.select(*_features_as_double(snapshot), F.col("y").cast("double").alias("y"))
    return split_train_test(table, test_size, seed)


def return_training_set(snapshot: DataFrame, prices: DataFrame, pred_date: dt.date, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Snapshot features as doubles, the as-of label, ``actual`` and ``is_test``.

    Every snapshot stock takes part; one that did not trade on ``pred_date``
    is labelled with an earlier close, so ``label_date`` says which.
    """
    labels = return_label(snapshot, label_asof(snapshot, prices, pred_date)).select(
        "Stock_ID", "y_Close", "label_date", "actual"
    )
    table = snapshot.select(*_features_as_double(snapshot)).join(labels, "Stock_ID", "left")
    return split_train_test(table, test_size, seed)


def fit_price_model(training: DataFrame, use_split: bool = True) -> LinearFit:
    """The close model, fitted on training rows (or all rows without the split)."""
    rows = training.where(~F.col("is_test")) if use_split else training
    return fit_least_squares(rows, PRICE_MODEL_INPUTS, "y")


def fit_return_model(training: DataFrame) -> LinearFit:
    """The return model, fitted on training rows."""
    return fit_least_squares(training.where(~F.col("is_test")), RETURN_MODEL_INPUTS, "actual")


def score_price_model(fit: LinearFit, training: DataFrame) -> DataFrame:
    """Held-out stocks with ``actual``, ``predict``, ``residual`` and ``percent_error``."""
    test = training.where(F.col("is_test")).withColumn("actual", F.col("y"))
    return price_errors(predict(fit, test)).select(
        "Stock_ID", "Close", "actual", "predict", "residual", "percent_error"
    )


def score_return_model(fit: LinearFit, training: DataFrame) -> DataFrame:
    """Held-out stocks with ``actual``, ``predict``, ``Predict_Close`` and ``residual``."""
    test = training.where(F.col("is_test"))
    return return_errors(predict(fit, test)).select(
        "Stock_ID", "Close", "actual", "predict", "Predict_Close", "residual"
    )


def score_snapshot(fit: LinearFit, snapshot: DataFrame) -> DataFrame:
    """Every snapshot stock, labelled or not, scored with the close model."""
    return predict(fit, snapshot).select("Stock_ID", "Close", "predict")


@dataclass
class ForecastResult:
    """Scored held-out stocks of both models, and their coefficient tables."""

    scores: DataFrame
    price_coefficients: DataFrame
    return_coefficients: DataFrame


def forecast_run(
    spark: SparkSession,
    prices: DataFrame,
    pred_date: dt.date,
    output: str | None = None,
    days: int = 365,
) -> ForecastResult:
    """Build the snapshot once, fit and score both models.

    The snapshot is checkpointed so both models read it instead of
    recomputing the windows. With ``output``, the two coefficient tables are
    written below it as Parquet. The returned scores have one row per
    ``(model, Stock_ID)``: ``model`` is ``close`` or ``return``.
    """
    checkpoint_root(spark)
    snapshot = feature_snapshot(prices, pred_date, days).checkpoint()
    price_set = price_training_set(snapshot, prices, pred_date)
    return_set = return_training_set(snapshot, prices, pred_date)
    price_fit = fit_price_model(price_set)
    return_fit = fit_return_model(return_set)
    close_scores = score_price_model(price_fit, price_set).select(
        F.lit("close").alias("model"), "Stock_ID", "Close", "actual", "predict", "residual"
    )
    return_scores = score_return_model(return_fit, return_set).select(
        F.lit("return").alias("model"), "Stock_ID", "Close", "actual", "predict", "residual"
    )
    price_coef = model_coefficients(spark, price_fit)
    return_coef = model_coefficients(spark, return_fit)
    if output is not None:
        price_coef.coalesce(1).write.mode("overwrite").parquet(f"{output}/price_model_coefficients")
        return_coef.coalesce(1).write.mode("overwrite").parquet(f"{output}/return_model_coefficients")
    return ForecastResult(close_scores.unionByName(return_scores), price_coef, return_coef)
