"""Versions, gaps and dividend adjustment on small hand-made histories."""

from __future__ import annotations

import datetime as dt

import pytest

from candela.operators.history import adjust_prices, history_gaps
from candela.plans.ingest import classify_universe_bars
from candela.schemas import AUDIT_SCHEMA, PRICES_SCHEMA, RAW_BARS_SCHEMA
from tests.conftest import listing_rows, midnight, raw_rows

MONDAY = dt.date(2025, 3, 3)


def day(n: int) -> dt.date:
    return MONDAY + dt.timedelta(days=n)


def price_rows(spark, days: dict[str, list[int]], close: float = 10.0):
    rows = [(day(n), s, close, close, close, close, 5, "TW") for s, ns in days.items() for n in ns]
    return spark.createDataFrame(rows, PRICES_SCHEMA)


def test_gaps_count_trading_days_only(spark):
    # Day 5 is no trading day, since no stock has a bar on it.
    prices = price_rows(spark, {"A": [0, 1, 2, 3, 4, 6, 7], "B": [1, 4], "C": [7]})
    audit = spark.createDataFrame(
        [(day(2), "B", "r1", "{}"), (day(2), "B", "r2", "{}"), (day(0), "B", "r1", "{}"), (day(4), "B", "r1", "{}"),
         (day(5), "B", "r1", "{}"), (day(7), "B", "r1", "{}"), (day(3), "D", "r1", "{}")],
        AUDIT_SCHEMA,
    )
    found = {tuple(r) for r in history_gaps(prices, audit).collect()}
    assert found == {("B", "TW", day(2), day(3), 2, 1, False), ("B", "TW", day(6), day(7), 2, 1, True)}


def test_no_prices_have_no_gaps(spark):
    empty = spark.createDataFrame([], PRICES_SCHEMA)
    assert history_gaps(empty, spark.createDataFrame([], AUDIT_SCHEMA)).count() == 0
    assert adjust_prices(empty, spark.createDataFrame([], RAW_BARS_SCHEMA)).count() == 0


def test_dividend_steps_come_from_the_latest_request_with_both_days(spark):
    def bar(fetch, n, adjusted, at):
        return (fetch, "A", "TW", midnight(day(n)), 10.0, 10.0, 10.0, 10.0, adjusted, 5, midnight(day(at)))

    raw = spark.createDataFrame(
        [
            bar(1, 0, 10.0, 20), bar(1, 1, 10.0, 20),
            bar(2, 0, 8.0, 21), bar(2, 1, 10.0, 21), bar(2, 1, 10.0, 21),  # a dividend before day 1
            bar(3, 1, 2.0, 22), bar(3, 2, float("nan"), 22), bar(3, 3, 4.0, 22),  # day 2 is not stored
            bar(4, 4, 1.0, 23),  # no request has days 3 and 4
            bar(5, 3, 1.0, 2), bar(5, 4, 9.0, 2),  # dated after the answer
        ],
        RAW_BARS_SCHEMA,
    )
    got = {r["Date"]: (r["factor"], r["Close"]) for r in adjust_prices(price_rows(spark, {"A": [0, 1, 3, 4]}), raw).collect()}
    assert got == {
        day(0): pytest.approx((0.4, 4.0)), day(1): pytest.approx((0.5, 5.0)), day(3): (1.0, 10.0), day(4): (1.0, 10.0)
    }


def _answers(spark, rows):
    """Validated bars of one day from (fetch_id, close, volume, hour of the answer)."""
    raw = raw_rows(spark, [
        (fetch, "1234", "TW", MONDAY, 10.0, 12.0, 9.0, close, volume, midnight(MONDAY) + dt.timedelta(hours=hour))
        for fetch, close, volume, hour in rows
    ])
    return classify_universe_bars(listing_rows(spark, [("1234", "TW")]), raw)
