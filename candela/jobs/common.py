"""Inputs and default parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.validation import EXTREME_THRESHOLD, requests_with
from candela.plans.ingest import classify_universe_bars, price_table
from candela.sources import read_fetches, read_listings, read_raw_bars

# Defaults of the analysis: the prediction date, its lookback in days, the
# as-of date of the history request and its length in years, the default
# date range of the price filter, and the stock and end date of the charts.
PRED_DATE = dt.date(2025, 12, 1)
LOOKBACK_DAYS = 365
AS_OF = dt.date(2025, 12, 5)
HISTORY_YEARS = 5
RANGE_START = dt.date(2020, 12, 24)
RANGE_END = dt.date(2025, 12, 5)
CHART_STOCK = "2599"
CHART_END = dt.date(2025, 12, 5)
HISTORY_DAYS = 1825
CHART_DAYS = 365
# Requests answered before this moment form the stored tables of the
# incremental-append jobs; later ones are the appended batch.
APPEND_CUT = dt.datetime(2025, 12, 5, 18, 30)


def listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_listings(spark, f"{sf_dir}/listings.parquet")


def fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_fetches(spark, f"{sf_dir}/fetches.parquet")


def raw_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw_bars(spark, f"{sf_dir}/raw_bars.parquet")


def classified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Universe bars with their validation outcome."""
    return classify_universe_bars(listings(spark, sf_dir), raw_bars(spark, sf_dir), EXTREME_THRESHOLD)


def prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The price table an ingest of every landed request builds."""
    return price_table(classified(spark, sf_dir))


def prices_of(spark: SparkSession, sf_dir: str, stock_id: str) -> DataFrame:
    """One stock's rows of the price table, from the requests that returned the stock."""
    wanted = requests_with(raw_bars(spark, sf_dir), stock_id)
    classified = classify_universe_bars(listings(spark, sf_dir), wanted, EXTREME_THRESHOLD)
    return price_table(classified.where(F.col("Stock_ID") == stock_id))
