"""Scans of landed files and of the stored tables."""

from candela.sources.tables import (
    load_prices,
    read_fetches,
    read_listings,
    read_price_table,
    read_raw_bars,
    read_table,
)

__all__ = [
    "load_prices",
    "read_fetches",
    "read_listings",
    "read_price_table",
    "read_raw_bars",
    "read_table",
]
