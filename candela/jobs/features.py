"""Per-stock feature jobs for the default prediction date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.jobs import common
from candela.operators import features as feat


def _state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feat.lookback_state(common.prices(spark, sf_dir), common.PRED_DATE, common.LOOKBACK_DAYS)


def latest_pct_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest one-bar change of the close and each average."""
    return feat.latest_pct_change(_state(spark, sf_dir))


def previous_pct_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The one-bar change before the latest one."""
    return feat.previous_pct_change(_state(spark, sf_dir))


def volume_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signed volume change to the latest bar."""
    return feat.volume_change(_state(spark, sf_dir))


def close_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Highest and lowest close of the latest twenty bars."""
    return feat.close_range(_state(spark, sf_dir))


def period_high(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Highest close of the lookback year."""
    return feat.period_high(_state(spark, sf_dir))


def average_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean volume of the latest twenty bars."""
    return feat.average_volume(_state(spark, sf_dir))


def acceleration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest minus previous one-bar change."""
    return feat.acceleration(_state(spark, sf_dir))


def trend_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four trend flags at the latest bar."""
    return feat.trend_flags(_state(spark, sf_dir))


def drawdown_from_high(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distance of the latest close below the lookback high."""
    return feat.drawdown_from_high(_state(spark, sf_dir))


def ma_dispersion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread of the short and the long averages."""
    return feat.ma_dispersion(_state(spark, sf_dir))


def ma_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gap between short and long average means."""
    return feat.ma_gap(_state(spark, sf_dir))


def relative_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest volume over the twenty-bar mean."""
    return feat.relative_volume_of(_state(spark, sf_dir))


def stochastic_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Position of the latest close in its twenty-bar range."""
    return feat.stochastic_position(_state(spark, sf_dir))


def bias_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relative distance of the close from its 20-bar average."""
    return feat.bias_ratio_of(_state(spark, sf_dir))


def change_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest and previous changes plus the volume change."""
    return feat.change_blocks(_state(spark, sf_dir))


def stock_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookback high, mean volume and close range side by side."""
    return feat.stock_stats(_state(spark, sf_dir))


def fill_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot features with undefined values as 0, before the bias ratio."""
    return feat.fill_features(feat.raw_features(_state(spark, sf_dir)))


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The snapshot's 33 final columns."""
    filled = feat.add_bias_ratio(feat.fill_features(feat.raw_features(_state(spark, sf_dir))))
    return feat.select_features(filled)


def feature_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row of 32 features per stock for the default prediction date."""
    return feat.feature_snapshot(common.prices(spark, sf_dir), common.PRED_DATE, common.LOOKBACK_DAYS)


def bias_and_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bias ratio and the 5-over-20 flag on each stock's last lookback day."""
    return feat.bias_and_trend(_state(spark, sf_dir))
