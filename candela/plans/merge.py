"""Merges of validated requests into stored tables, where the latest answer wins.

A request answered during the session returns that day's bar partly formed; a
later request corrects it. The merged tables are kept by year
(``candela.sources.yearly``), so a correction rewrites one year, not the table.
Merge batches in the order they were answered: a stored bar remembers the
request that its values came from, not those that confirmed it since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candela.plans.ingest import (
    audit_rows,
    clean_candidates,
    first_audit_per_key,
    latest_audit_per_key,
    latest_clean_per_key,
)
from candela.schemas import AUDIT_SCHEMA, PRICE_COLUMNS, PRICES_SCHEMA
from candela.sources.yearly import YearlyTable, merge_rows

_ORDER = [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("fetch_id", T.LongType())]
_KEYS = ["Stock_ID", "Date"]


def merged_prices(spark: SparkSession, location: str) -> YearlyTable:
    """The merged price table at ``location``, with the request each bar came from."""
    return YearlyTable(spark, f"{location}/merged_prices", T.StructType([*PRICES_SCHEMA.fields, *_ORDER]))


def merged_audit(spark: SparkSession, location: str) -> YearlyTable:
    """The merged audit table at ``location``, with the request each row came from."""
    return YearlyTable(spark, f"{location}/merged_audit", T.StructType([*AUDIT_SCHEMA.fields, *_ORDER]))


def logged_audit(spark: SparkSession, location: str) -> YearlyTable:
    """The audit table beside merged prices in which a logged row stays as it is."""
    return YearlyTable(spark, f"{location}/audit", AUDIT_SCHEMA)


def merge_prices(spark: SparkSession, location: str, classified: DataFrame) -> DataFrame:
    """Merge clean bars into the price table; return the bars added or corrected.

    One row per ``(Stock_ID, Date)`` whose stored values are new or differ:
    the price columns, ``change`` (``insert`` or ``update``) and the values before.
    """
    table = merged_prices(spark, location)
    latest = latest_clean_per_key(clean_candidates(classified), table.schema.names)
    values = [c for c in PRICE_COLUMNS if c not in _KEYS]
    return merge_rows(table, latest, _KEYS, values, order=["fetched_at", "fetch_id"])


def merge_audit(spark: SparkSession, location: str, classified: DataFrame) -> DataFrame:
    """Merge rejected bars into the audit table, each ``(Date, Stock_ID, Reason)`` with its latest payload."""
    latest = latest_audit_per_key(audit_rows(classified))
    return merge_rows(
        merged_audit(spark, location), latest, ["Date", "Stock_ID", "Reason"], ["Raw_Data", "fetched_at"],
        order=["fetched_at", "fetch_id"],
    )


def log_audit(spark: SparkSession, location: str, classified: DataFrame) -> DataFrame:
    """Add the rejected bars whose ``(Date, Stock_ID, Reason)`` is not logged yet, each with its first payload."""
    first = first_audit_per_key(audit_rows(classified))
    return merge_rows(logged_audit(spark, location), first, ["Date", "Stock_ID", "Reason"], ["Raw_Data"], order=None)
