"""Label, split, model and forecast jobs for the default prediction date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.jobs import common
from candela.operators import labels as lab
from candela.operators.dated_features import feature_snapshots, trading_days
from candela.operators.features import feature_snapshot
from candela.operators.models import model_coefficients
from candela.operators.ranking import split_train_test as split_rows
from candela.plans import backtest as bt
from candela.plans import forecast as fc
from candela.session import checkpoint_root, new_location
from candela.sources import read_price_table


def _snapshot_and_prices(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """The price table and its snapshot, each materialised once for reuse."""
    checkpoint_root(spark)
    prices = common.prices(spark, sf_dir).checkpoint()
    snapshot = feature_snapshot(prices, common.PRED_DATE, common.LOOKBACK_DAYS).checkpoint()
    return snapshot, prices


def label_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Close on the prediction date for each snapshot stock."""
    snapshot, prices = _snapshot_and_prices(spark, sf_dir)
    return lab.label_exact(snapshot, prices, common.PRED_DATE)


def label_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest close on or before the prediction date for each snapshot stock."""
    snapshot, prices = _snapshot_and_prices(spark, sf_dir)
    return lab.label_asof(snapshot, prices, common.PRED_DATE, common.LOOKBACK_DAYS)


def return_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return from the last lookback close to the as-of close."""
    snapshot, prices = _snapshot_and_prices(spark, sf_dir)
    asof = lab.label_asof(snapshot, prices, common.PRED_DATE, common.LOOKBACK_DAYS)
    return lab.return_label(snapshot, asof)


def split_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seeded 80/20 split of the snapshot stocks with an exact-date label."""
    snapshot, prices = _snapshot_and_prices(spark, sf_dir)
    labelled = lab.label_exact(snapshot, prices, common.PRED_DATE).where("y IS NOT NULL")
    return split_rows(labelled.select("Stock_ID")).select("Stock_ID", "is_test")


def price_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled, split table of the close model."""
    snapshot, prices = _snapshot_and_prices(spark, sf_dir)
    return fc.price_training_set(snapshot, prices, common.PRED_DATE)


def return_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled, split table of the return model."""
    snapshot, prices = _snapshot_and_prices(spark, sf_dir)
    return fc.return_training_set(snapshot, prices, common.PRED_DATE)


def train_linear_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Close model fitted on every labelled stock, as its terms."""
    training = price_training_set(spark, sf_dir)
    return model_coefficients(spark, fc.fit_price_model(training, use_split=False))


def price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Close model scored on the held-out stocks."""
    training = price_training_set(spark, sf_dir)
    return fc.score_price_model(fc.fit_price_model(training), training)


def return_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return model scored on the held-out stocks."""
    training = return_training_set(spark, sf_dir)
    return fc.score_return_model(fc.fit_return_model(training), training)


def price_model_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Terms of the close model."""
    return model_coefficients(spark, fc.fit_price_model(price_training_set(spark, sf_dir)))


def return_model_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Terms of the return model."""
    return model_coefficients(spark, fc.fit_return_model(return_training_set(spark, sf_dir)))


def score_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every snapshot stock scored with the close model."""
    snapshot, prices = _snapshot_and_prices(spark, sf_dir)
    fit = fc.fit_price_model(fc.price_training_set(snapshot, prices, common.PRED_DATE))
    return fc.score_snapshot(fit, snapshot)


def forecast_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest, store the price table, then run the forecast from the stored table.

    The price table and the two coefficient tables are written below the
    session's checkpoint folder.
    """
    location = new_location(spark, "forecast")
    common.prices(spark, sf_dir).write.mode("overwrite").parquet(f"{location}/prices")
    stored = read_price_table(spark, f"{location}/prices")
    result = fc.forecast_run(spark, stored, common.PRED_DATE, output=location, days=common.LOOKBACK_DAYS)
    return result.scores


def _stored_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The price table, written once because several steps read it."""
    location = new_location(spark, "prices")
    common.prices(spark, sf_dir).write.parquet(location)
    return read_price_table(spark, location)


def feature_snapshot_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The feature snapshot for every trading day, each with its own one-year lookback."""
    prices = _stored_prices(spark, sf_dir)
    return feature_snapshots(prices, trading_days(prices), common.LOOKBACK_DAYS)


def feature_signal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How strongly each feature goes with the next return, over all trading days."""
    prices = _stored_prices(spark, sf_dir)
    return bt.feature_signal(feature_snapshots(prices, trading_days(prices), common.LOOKBACK_DAYS, also=("next_close",)))


def rolling_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error of the close model month by month, each fitted on the months before."""
    return bt.rolling_backtest(spark, _stored_prices(spark, sf_dir), new_location(spark, "backtest"), common.LOOKBACK_DAYS)


def stock_choice_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly return of the stocks with the best forecasts, beside that of all stocks."""
    return bt.stock_choice_backtest(spark, _stored_prices(spark, sf_dir), new_location(spark, "choices"), common.LOOKBACK_DAYS)


def forecast_next_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stocks ranked by their forecast return for the day after the last stored bar."""
    return bt.forecast_next_day(spark, _stored_prices(spark, sf_dir), common.LOOKBACK_DAYS)
