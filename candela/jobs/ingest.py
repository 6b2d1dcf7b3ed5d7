"""Ingest jobs: universe, validation steps, the price and audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.jobs import common
from candela.operators import universe as uni
from candela.operators import validation as val
from candela.plans import ingest as plan
from candela.plans import merge
from candela.schemas import PRICE_COLUMNS
from candela.session import new_location
from candela.sources import read_raw_bars, store


def read_raw_bars_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed bars with five years of history before the as-of date."""
    return read_raw_bars(
        spark, f"{sf_dir}/raw_bars.parquet", as_of=common.AS_OF, years=common.HISTORY_YEARS
    )


def union_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One market per registry code, the listed market winning."""
    return uni.union_markets(common.listings(spark, sf_dir))


def filter_symbol_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry rows with four-character codes."""
    return uni.filter_symbol_codes(common.listings(spark, sf_dir))


def ticker_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download tickers of the universe codes."""
    return uni.ticker_symbol(uni.universe(common.listings(spark, sf_dir)))


def restrict_to_universe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed bars of universe tickers under their universe market."""
    symbols = uni.universe(common.listings(spark, sf_dir))
    return uni.restrict_to_universe(common.raw_bars(spark, sf_dir), symbols)


def normalize_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars with a calendar date and NaN prices as NULL."""
    return val.normalize_bars(common.raw_bars(spark, sf_dir))


def drop_future_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars dated no later than their request's answer."""
    return val.drop_future_bars(common.raw_bars(spark, sf_dir))


def flag_missing_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars lacking a price."""
    return val.flag_missing_prices(common.raw_bars(spark, sf_dir))


def flag_nonpositive_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars with a zero or negative price."""
    return val.flag_nonpositive_prices(common.raw_bars(spark, sf_dir))


def flag_inconsistent_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars whose high or low is not the day's extreme."""
    return val.flag_inconsistent_bars(common.raw_bars(spark, sf_dir))


def flag_extreme_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars moving more than 50% from the request's previous valid close."""
    return val.flag_extreme_moves(common.raw_bars(spark, sf_dir))


def validate_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outcome of every universe bar: clean, dropped or a reason."""
    return val.validate_bars(common.classified(spark, sf_dir))


def union_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All rejected universe bars with their reason and move."""
    return val.rejected_bars(common.classified(spark, sf_dir)).drop("fetched_at")


def conform_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean universe bars as the eight price-table columns."""
    return val.conform_prices(common.classified(spark, sf_dir))


def audit_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected bars with their JSON payload."""
    rejects = val.rejected_bars(common.classified(spark, sf_dir))
    return val.audit_payload(rejects).select("fetch_id", "Stock_ID", "Date", "Reason", "Raw_Data")


def ingested(spark: SparkSession, sf_dir: str, on_conflict: str = "skip_rows") -> str:
    """Validate every landed request and append it to new price and audit tables; return their location."""
    location = new_location(spark, "ingest")
    store.append_batch(spark, location, common.classified(spark, sf_dir), "landed", on_conflict)
    return location


def ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both tables from every landed request, and report per ticker what was stored or why it failed."""
    location = ingested(spark, sf_dir)
    symbols = uni.universe(common.listings(spark, sf_dir))
    tables = store.read_prices(spark, location), store.read_audit(spark, location)
    return plan.ingest_report(symbols, common.raw_bars(spark, sf_dir), *tables)


def ingest_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both tables from every landed request; the stored price table."""
    return store.read_prices(spark, ingested(spark, sf_dir))


def ingest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both tables from every landed request; the stored audit table."""
    return store.read_audit(spark, ingested(spark, sf_dir))


def ingest_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Universe tickers without usable landed data."""
    return plan.ingest_failures(
        common.listings(spark, sf_dir), common.raw_bars(spark, sf_dir), common.fetches(spark, sf_dir)
    )


def ingest_skip_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both tables by the rule that a conflicting request adds no bars; the stored price table."""
    return store.read_prices(spark, ingested(spark, sf_dir, "skip_symbol"))


def upsert_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge every landed request, later ones replacing stored rows, and log rejected bars; the stored price table."""
    location = new_location(spark, "upsert")
    classified = common.classified(spark, sf_dir).persist()
    merge.merge_prices(spark, location, classified)
    merge.log_audit(spark, location, classified)
    classified.unpersist()
    return merge.merged_prices(spark, location).read().select(PRICE_COLUMNS)


def upsert_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the rejected bars of every landed request, later payloads replacing logged ones; the stored log."""
    location = new_location(spark, "upsert-audit")
    merge.merge_audit(spark, location, common.classified(spark, sf_dir))
    return merge.merged_audit(spark, location).read().drop("fetch_id")


def audit_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected bars per market and reason."""
    symbols = uni.universe(common.listings(spark, sf_dir))
    return plan.audit_summary(plan.audit_table(common.classified(spark, sf_dir)), symbols)


def request_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per download request: metadata and the count of each validation outcome."""
    return plan.request_quality(common.classified(spark, sf_dir), common.fetches(spark, sf_dir))
