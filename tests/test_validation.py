"""Validation rules on hand-built bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candela.operators.validation import (
    classify_bars,
    drop_future_bars,
    flag_extreme_moves,
    flag_inconsistent_bars,
    flag_missing_prices,
    flag_nonpositive_prices,
    normalize_bars,
)
from candela.schemas import REASON_EXTREME, REASON_LOGIC, REASON_MISSING
from tests.conftest import raw_rows

NAN = float("nan")
AT = dt.datetime(2025, 1, 31, 12, 0)

# One request of one stock, answered 2025-01-31 12:00: each row tests one rule.
CASE = [
    (1, "1111", "TW", dt.date(2025, 1, 2), 100.0, 101.0, 99.0, 100.0, 1000, AT),  # clean, first bar
    (1, "1111", "TW", dt.date(2025, 1, 3), 100.0, 101.0, 99.0, None, 1000, AT),  # missing close
    (1, "1111", "TW", dt.date(2025, 1, 6), 100.0, 101.0, 0.0, 100.0, 1000, AT),  # zero price
    (1, "1111", "TW", dt.date(2025, 1, 7), 100.0, 99.0, 98.0, 100.0, 1000, AT),  # high below open
    (1, "1111", "TW", dt.date(2025, 1, 8), 150.0, 150.0, 150.0, 150.0, 1000, AT),  # exactly +50%
    (1, "1111", "TW", dt.date(2025, 1, 9), 450.0, 450.0, 450.0, 450.0, 1000, AT),  # +200%
    (1, "1111", "TW", dt.date(2025, 1, 10), 150.0, 150.0, 150.0, 150.0, 1000, AT),  # -66.7% on the spike
    (1, "1111", "TW", dt.date(2025, 1, 13), 150.0, 150.0, 150.0, 150.0, None, AT),  # volume not checked
    (1, "1111", "TW", dt.date(2025, 1, 14), NAN, 150.0, -1.0, 150.0, 1000, AT),  # NaN wins over -1
    (1, "1111", "TW", dt.date(2025, 2, 3), 150.0, 150.0, 150.0, 150.0, 1000, AT),  # after the answer
    (1, "1111", "TW", None, 150.0, 150.0, 150.0, 150.0, 1000, AT),  # no date
]
EXPECTED = [
    "clean",
    REASON_MISSING,
    REASON_LOGIC,
    REASON_LOGIC,
    "clean",
    REASON_EXTREME,
    REASON_EXTREME,
    "clean",
    REASON_MISSING,
    "dropped",
    "dropped",
]


def test_first_failing_rule_decides(spark):
    df = raw_rows(spark, CASE)
    got = classify_bars(df).select("Date", "outcome").collect()
    by_date = {r.Date: r.outcome for r in got if r.Date is not None}
    for row, want in zip(CASE, EXPECTED):
        if row[3] is not None:
            assert by_date[row[3]] == want, row
    assert [r.outcome for r in got if r.Date is None] == ["dropped"]


def test_extreme_move_value(spark):
    df = raw_rows(spark, CASE)
    rows = flag_extreme_moves(df).orderBy("Date").collect()
    assert [r.Date for r in rows] == [dt.date(2025, 1, 9), dt.date(2025, 1, 10)]
    assert abs(rows[0].pct_change - 2.0) < 1e-12
    assert abs(rows[1].pct_change - 2.0 / 3.0) < 1e-12


def test_flags_one_rule_each(spark):
    df = raw_rows(spark, CASE)
    assert flag_missing_prices(df).count() == 2
    assert flag_nonpositive_prices(df).count() == 1
    assert flag_inconsistent_bars(df).count() == 1
    assert drop_future_bars(df).count() == 9


def test_normalize_turns_nan_to_null(spark):
    out = normalize_bars(raw_rows(spark, CASE))
    assert out.count() == 10
    assert out.where(F.isnan("Open")).count() == 0
    assert out.where(F.col("Open").isNull()).count() == 1


def test_copies_of_a_date_are_judged_alike(spark):
    at = dt.datetime(2025, 3, 1)
    rows = [
        (7, "2222", "TW", dt.date(2025, 2, 3), 10.0, 10.0, 10.0, 10.0, 5, at),
        (7, "2222", "TW", dt.date(2025, 2, 4), 20.0, 20.0, 20.0, 20.0, 5, at),
        (7, "2222", "TW", dt.date(2025, 2, 4), 20.0, 20.0, 20.0, 20.0, 5, at),
        (7, "2222", "TW", dt.date(2025, 2, 5), 21.0, 21.0, 21.0, 21.0, 5, at),
    ]
    got = classify_bars(raw_rows(spark, rows)).orderBy("Date").collect()
    assert [r.outcome for r in got] == ["clean", REASON_EXTREME, REASON_EXTREME, "clean"]


def test_requests_are_judged_apart(spark):
    at = dt.datetime(2025, 3, 1)
    rows = [
        (1, "3333", "TW", dt.date(2025, 2, 3), 10.0, 10.0, 10.0, 10.0, 5, at),
        (2, "3333", "TW", dt.date(2025, 2, 4), 30.0, 30.0, 30.0, 30.0, 5, at),
    ]
    got = classify_bars(raw_rows(spark, rows)).collect()
    assert {r.outcome for r in got} == {"clean"}


def test_outcomes_ignore_partitioning(spark):
    df = raw_rows(spark, CASE)
    a = sorted((str(r.Date), r.outcome) for r in classify_bars(df).collect())
    b = sorted(
        (str(r.Date), r.outcome)
        for r in classify_bars(df.repartition(5).sortWithinPartitions(F.rand(1))).collect()
    )
    assert a == b


def test_copies_keep_their_number_and_never_meet_in_a_window(spark):
    at = dt.datetime(2025, 3, 1)
    base = [(9, "5555", "TW", dt.date(2025, 2, 3), 10.0, 10.0, 10.0, 10.0, 5, at)]
    spike = [(9, "5555", "TW", dt.date(2025, 2, 4), 30.0, 30.0, 30.0, 30.0, 5, at)] * 10_000
    classified = classify_bars(raw_rows(spark, base + spike))
    assert classified.count() == 10_001
    assert classified.where(F.col("outcome") == REASON_EXTREME).count() == 10_000
    # Below the window, bars are already down to one row for each request and day.
    plan = classified._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [fetch_id" in plan[plan.index("Window [") :]


def test_differing_copies_of_a_date_are_judged_by_their_own_close(spark):
    at = dt.datetime(2025, 3, 1)
    rows = [(9, "5555", "TW", dt.date(2025, 2, d), c, c, c, c, 5, at) for d, c in ((3, 10.0), (4, 12.0), (4, 30.0), (5, 29.0), (6, 9.0))]
    got = {(r.Date.day, r.Close): r.outcome for r in classify_bars(raw_rows(spark, rows)).collect()}
    assert got == {(3, 10.0): "clean", (4, 12.0): "clean", (4, 30.0): REASON_EXTREME, (5, 29.0): "clean", (6, 9.0): REASON_EXTREME}


def test_zone_less_timestamps_keep_their_wall_clock(spark, sf01):
    from candela.sources import read_raw_bars

    path = f"{sf01}/raw_bars.parquet"
    want = read_raw_bars(spark, path).agg(F.min("Date"), F.max("fetched_at")).collect()[0]
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = read_raw_bars(spark, path).agg(F.min("Date"), F.max("fetched_at")).collect()[0]
    finally:
        spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert got == want
