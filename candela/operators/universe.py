"""The symbol universe: which codes are ingested, and under which market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import ticker
from candela.schemas import MARKET_LISTED, MARKET_OTC


def filter_symbol_codes(listings: DataFrame, length: int = 4) -> DataFrame:
    """Registry rows whose code is exactly ``length`` characters long.

    Characters are counted, not bytes; whether they are digits is not checked.
    Rows are kept as they are, repeats included.
    """
    return listings.where(F.length("Stock_ID") == length)


def union_markets(listings: DataFrame) -> DataFrame:
    """One row per code: ``TW`` if the code is listed there at all, else ``TWO``.

    Repeated registry rows collapse; codes compare exactly as stored. This is a
    partial-then-final aggregate on ``Stock_ID``, so repeated rows are merged
    before the shuffle.
    """
    return listings.groupBy("Stock_ID").agg(
        F.when(F.bool_or(F.col("Type") == MARKET_LISTED), F.lit(MARKET_LISTED))
        .otherwise(F.lit(MARKET_OTC))
        .alias("Type")
    )


def universe(listings: DataFrame, length: int = 4) -> DataFrame:
    """The ingest universe: codes of ``length`` characters, one market each."""
    return union_markets(filter_symbol_codes(listings, length).select("Stock_ID", "Type"))


def ticker_symbol(symbols: DataFrame) -> DataFrame:
    """Adds ``ticker``, the code and market joined by a dot, e.g. ``1234.TW``."""
    return symbols.select("Stock_ID", "Type", ticker("Stock_ID", "Type").alias("ticker"))


def restrict_to_universe(raw: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars of universe tickers only, requested under the universe market.

    A semi join on ``(Stock_ID, Type)``: bar rows are never multiplied, and
    repeated rows stay repeated. The universe is a registry-sized table, so
    Spark broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffled join when it is not.
    """
    keys = symbols.select("Stock_ID", "Type")
    return raw.join(keys, on=["Stock_ID", "Type"], how="left_semi").select(raw.columns)
