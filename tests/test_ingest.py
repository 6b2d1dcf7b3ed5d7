"""Ingest rules on built requests, checked against a one-request-at-a-time replay."""

from __future__ import annotations

import datetime as dt
import json
import random

from candela.operators.validation import classify_bars
from candela.plans.ingest import (
    audit_table,
    ingest_failures,
    price_table,
    price_table_skip_symbol,
    upsert_price_table,
)
from candela.schemas import FETCHES_SCHEMA
from tests.conftest import listing_rows, raw_rows

D0 = dt.date(2025, 1, 1)


def _requests(seed: int, n_requests: int = 25):
    """Random overlapping requests of three stocks, some repeating their last bar."""
    rng = random.Random(seed)
    rows = []
    for fid in range(1, n_requests + 1):
        stock = rng.choice(["1001", "1002", "1003"])
        at = dt.datetime(2025, 6, 1) + dt.timedelta(hours=rng.randrange(0, 2000))
        start = rng.randrange(0, 40)
        length = rng.randrange(1, 12)
        for k in range(length):
            c = 100.0 + rng.randrange(-3, 4)
            rows.append((fid, stock, "TW", D0 + dt.timedelta(days=start + k), c, c + 1, c - 1, c, rng.randrange(1, 9), at))
        if rng.random() < 0.3:
            rows.append(rows[-1])
    return rows


def _replay(rows, rule: str):
    """The tables applying requests one by one in (fetched_at, fetch_id) order."""
    by_request = {}
    for r in rows:
        by_request.setdefault((r[9], r[0]), []).append(r)
    stored = {}
    for _, req in sorted(by_request.items()):
        keys = [(r[1], r[3]) for r in req]
        if rule == "skip_symbol":
            if len(set(keys)) < len(keys) or any(k in stored for k in keys):
                continue
            for r in req:
                stored[(r[1], r[3])] = r
        elif rule == "skip_rows":
            for r in sorted(req, key=lambda r: (r[4], r[5], r[6], r[7], r[8])):
                stored.setdefault((r[1], r[3]), r)
        else:
            for r in sorted(req, key=lambda r: (r[4], r[5], r[6], r[7], r[8])):
                stored[(r[1], r[3])] = r
    return {k: (r[4], r[5], r[6], r[7], r[8]) for k, r in stored.items()}


def _table(df):
    return {(r.Stock_ID, r.Date): (r.Open, r.High, r.Low, r.Close, r.Volume) for r in df.collect()}


def test_rules_match_replay(spark):
    for seed in (1, 2, 3):
        rows = _requests(seed)
        classified = classify_bars(raw_rows(spark, rows))
        assert _table(price_table(classified)) == _replay(rows, "skip_rows")
        assert _table(upsert_price_table(classified)) == _replay(rows, "upsert")
        assert _table(price_table_skip_symbol(spark, classified)) == _replay(rows, "skip_symbol")


def _mixed_requests(seed: int):
    """Made-up requests of several stocks and answer times, some with a rejected bar answered first."""
    rng = random.Random(seed)
    rows = []
    for fid in range(1, 40):
        first = dt.datetime(2025, 6, 1) + dt.timedelta(hours=rng.randrange(0, 900))
        for stock in rng.sample(["1001", "1002", "1003", "1004"], rng.randrange(1, 3)):
            start = rng.randrange(0, 25)
            for day in range(start, start + rng.randrange(1, 4)):
                at = first + dt.timedelta(hours=rng.randrange(0, 400))
                rows.append((fid, stock, "TW", D0 + dt.timedelta(days=day), 100.0, 101.0, 99.0, 100.0, fid, at))
        if rng.random() < 0.4:
            early = first - dt.timedelta(hours=rng.randrange(0, 600))
            rows.append((fid, "1001", "TW", D0, 100.0, 1.0, 99.0, 100.0, fid, early))
        if rng.random() < 0.2:
            rows.append(rows[-1])
    return rows


def test_skip_symbol_with_several_stocks_and_answers_in_a_request(spark):
    for seed in range(4):
        rows = _mixed_requests(seed)
        requests = {}
        for r in rows:
            requests.setdefault(r[0], []).append(r)
        stored = {}
        for _, request in sorted(requests.items(), key=lambda q: (min(r[9] for r in q[1]), q[0])):
            keys = [(r[1], r[3]) for r in request if r[5] >= r[4]]
            if len(set(keys)) == len(keys) and not any(k in stored for k in keys):
                stored.update(dict.fromkeys(keys, request[0][0]))
        got = price_table_skip_symbol(spark, classify_bars(raw_rows(spark, rows))).collect()
        assert len(got) == len(stored)
        assert {(r.Stock_ID, r.Date): r.Volume for r in got} == stored


def test_skip_symbol_with_stored_keys(spark):
    rows = _requests(5)
    classified = classify_bars(raw_rows(spark, rows))
    stored = spark.createDataFrame([("1001", D0 + dt.timedelta(days=d)) for d in range(0, 50, 7)], "Stock_ID string, Date date")
    got = _table(price_table_skip_symbol(spark, classified, stored=stored))
    assert not set(got) & {(r.Stock_ID, r.Date) for r in stored.collect()}


def test_audit_logged_once_with_earliest_payload(spark):
    early = dt.datetime(2025, 2, 1)
    late = dt.datetime(2025, 3, 1)
    rows = [
        (1, "1001", "TW", dt.date(2025, 1, 2), 10.0, 9.0, 8.0, 10.0, 5, early),
        (2, "1001", "TW", dt.date(2025, 1, 2), 11.0, 9.0, 8.0, 11.0, 5, late),
        (2, "1001", "TW", dt.date(2025, 1, 3), None, 9.0, 8.0, 9.0, None, late),
    ]
    audit = audit_table(classify_bars(raw_rows(spark, rows))).collect()
    assert len(audit) == 2
    logic = [r for r in audit if r.Reason.startswith("Logic")][0]
    payload = json.loads(logic.Raw_Data)
    assert payload["Open"] == 10.0 and payload["Date"] == "2025-01-02"
    missing = json.loads([r for r in audit if r.Reason.startswith("Missing")][0].Raw_Data)
    assert missing["Open"] is None and missing["Volume"] is None and "Adj_Close" in missing


def test_failures(spark):
    listings = listing_rows(spark, [("1001", "TW"), ("1002", "TWO"), ("1003", "TW"), ("1003", "TWO"), ("12345", "TW")])
    at = dt.datetime(2025, 6, 2, 19, 40)
    raw = raw_rows(
        spark,
        [
            (1, "1001", "TW", dt.date(2025, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, at),
            (2, "1002", "TWO", None, 1.0, 1.0, 1.0, 1.0, 1, at),
            (3, "1003", "TWO", dt.date(2025, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, at),
        ],
    )
    fetches = spark.createDataFrame(
        [
            (1, "1001.TW", "run-1", "5y", at, "ok", None),
            (2, "1002.TWO", "run-1", "5y", at, "error", "boom"),
            (4, "1002.TWO", "run-1", "5y", at + dt.timedelta(minutes=30), "ok", None),
            (3, "1003.TWO", "run-1", "5y", at, "ok", None),
        ],
        FETCHES_SCHEMA,
    )
    got = {r.Stock_ID: (r.Type, r.status, r.n_requests, r.last_status) for r in ingest_failures(listings, raw, fetches).collect()}
    assert got == {"1002": ("TWO", "malformed", 2, "ok"), "1003": ("TW", "no_data", 0, None)}
