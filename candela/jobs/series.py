"""Jobs over the price table: loading, slicing and moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.jobs import common
from candela.operators import series as ser
from candela.operators.features import bar_changes as bar_changes_of
from candela.operators.features import drop_incomplete as drop_incomplete_of
from candela.sources import load_prices as load_prices_of
from candela.schemas import PRICE_COLUMNS


def load_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The price table with numeric stock ids added."""
    return load_prices_of(common.prices(spark, sf_dir), numeric_id=True)


def distinct_stocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct stock codes in the price table."""
    return ser.distinct_stocks(common.prices(spark, sf_dir))


def max_history_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The largest number of bars any one stock has."""
    return ser.max_history_length(common.prices(spark, sf_dir))


def sort_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The price table ordered by stock, then date."""
    return ser.sort_bars(common.prices(spark, sf_dir))


def filter_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Price-table bars within the default date range."""
    return ser.filter_dates(common.prices(spark, sf_dir), common.RANGE_START, common.RANGE_END)


def moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20-bar moving average on every stored bar."""
    df = common.prices(spark, sf_dir).select("Stock_ID", "Date", "Close")
    return ser.moving_average(df, 20)


def moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six moving averages on every stored bar."""
    return ser.with_ma_table(common.prices(spark, sf_dir))


def stock_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One stock's last five years with averages over its full history."""
    table = ser.with_ma_table(common.prices_of(spark, sf_dir, common.CHART_STOCK))
    return ser.stock_history(table, common.CHART_STOCK, common.CHART_END, common.HISTORY_DAYS)


def price_series_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Close and moving averages in long form, every stock and bar."""
    return ser.price_series_long(ser.with_ma_table(common.prices(spark, sf_dir)))


def price_chart_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chart data of one stock over the last year, in long form."""
    table = ser.with_ma_table(common.prices_of(spark, sf_dir, common.CHART_STOCK))
    one = ser.stock_history(table, common.CHART_STOCK, common.CHART_END, common.CHART_DAYS)
    return ser.price_series_long(one, keys=("Date",))


def latest_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stock's latest bar over full history with its one-bar changes."""
    return ser.latest_moves(common.prices(spark, sf_dir))


def latest_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest twenty bars of each stock."""
    return ser.latest_bars(common.prices(spark, sf_dir).select(PRICE_COLUMNS), 20)


def bars_by_recency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stock's second and third newest bars."""
    return ser.bars_by_recency(common.prices(spark, sf_dir).select(PRICE_COLUMNS), 1, 3)


def lookback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bars a prediction for the default date may see."""
    return ser.lookback(common.prices(spark, sf_dir), common.PRED_DATE, common.LOOKBACK_DAYS)


def bar_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookback bars with averages and one-bar changes."""
    return bar_changes_of(common.prices(spark, sf_dir), common.PRED_DATE, common.LOOKBACK_DAYS)


def drop_incomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookback bars whose one-bar change is defined."""
    df = bar_changes_of(common.prices(spark, sf_dir), common.PRED_DATE, common.LOOKBACK_DAYS)
    return drop_incomplete_of(df)
