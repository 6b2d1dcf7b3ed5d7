"""Feature snapshot on hand-computed stocks."""

from __future__ import annotations

import datetime as dt

import pytest

from candela.operators.features import (
    feature_snapshot,
    lookback_state,
    relative_volume_of,
    stochastic_position,
    volume_change,
)
from candela.operators.series import lookback
from candela.schemas import PRICES_SCHEMA, SNAPSHOT_COLUMNS

PRED = dt.date(2025, 12, 1)
LAST = dt.date(2025, 11, 30)


def bars(stock, closes, volumes):
    n = len(closes)
    return [
        (LAST - dt.timedelta(days=n - 1 - i), stock, c, c, c, c, v, "TW")
        for i, (c, v) in enumerate(zip(closes, volumes))
    ]


def prices(spark, rows):
    return spark.createDataFrame(rows, PRICES_SCHEMA)


SHORT = bars("0001", [10.0, 12.0, 15.0], [100, 200, 600])
RAMP = bars("0002", [float(i) for i in range(1, 251)], [1000 * i for i in range(1, 251)])
FLAT = bars("0003", [10.1] * 30, [0] * 30)

EXPECTED = {
    "0001": {
        "Close_delta_pct": 0.25, "Close_acc": 0.05, "MA_5_delta_pct": 0.121212, "MA_240_delta_pct": 0.121212,
        "MA_240_acc": 0.021212, "Volume_delta": 400, "avg_volume_20": 300, "Diff_Volume": 2,
        "ma5_gt_ma10": 0, "ma5_gt_ma20": 0, "ma10_gt_ma20": 0, "close_gt_ma120": 1, "delta_max": 0,
        "Std_Low_MA": 0, "Std_High_MA": 0, "Diff_Std": 0, "Diff_MA": 0, "max_close_20": 15,
        "min_close_20": 10, "Stochastic_Position": 1, "Bias_Ratio": 0.216216,
    },
    "0002": {
        "Close_delta_pct": 0.004016, "Close_acc": -0.000016, "MA_5_delta_pct": 0.004049,
        "MA_240_delta_pct": 0.007722, "MA_240_acc": -0.000060, "Volume_delta": 1000, "avg_volume_20": 240500,
        "Diff_Volume": 1.039501, "ma5_gt_ma10": 1, "ma5_gt_ma20": 1, "ma10_gt_ma20": 1, "close_gt_ma120": 1,
        "delta_max": 0, "Std_Low_MA": 0.015275, "Std_High_MA": 0.183303, "Diff_Std": -0.168028,
        "Diff_MA": 0.256667, "max_close_20": 250, "min_close_20": 231, "Stochastic_Position": 1,
        "Bias_Ratio": 0.039501,
    },
    "0003": {
        "Close_delta_pct": 0, "Close_acc": 0, "MA_5_delta_pct": 0, "MA_240_delta_pct": 0, "MA_240_acc": 0,
        "Volume_delta": 0, "avg_volume_20": 0, "Diff_Volume": 0, "ma5_gt_ma10": 0, "ma5_gt_ma20": 0,
        "ma10_gt_ma20": 0, "close_gt_ma120": 0, "delta_max": 0, "Std_Low_MA": 0, "Std_High_MA": 0,
        "Diff_Std": 0, "Diff_MA": 0, "max_close_20": 10.1, "min_close_20": 10.1, "Stochastic_Position": 0,
        "Bias_Ratio": 0,
    },
}


def test_snapshot_matches_hand_values(spark):
    df = feature_snapshot(prices(spark, SHORT + RAMP + FLAT), PRED)
    assert df.columns == SNAPSHOT_COLUMNS
    got = {r.Stock_ID: r.asDict() for r in df.collect()}
    assert set(got) == set(EXPECTED)
    for stock, values in EXPECTED.items():
        for col, want in values.items():
            assert got[stock][col] == pytest.approx(want, abs=1e-6), (stock, col)


def test_moving_averages_at_latest_bar(spark):
    state = {r.Stock_ID: r for r in lookback_state(prices(spark, SHORT + RAMP + FLAT), PRED).collect()}
    assert state["0001"].MA_5 == pytest.approx(12.333333, abs=1e-6)
    assert state["0001"].MA_240 == pytest.approx(12.333333, abs=1e-6)
    assert state["0002"].MA_5 == pytest.approx(248)
    assert state["0002"].MA_240 == pytest.approx(130.5)
    assert state["0003"].MA_240 == pytest.approx(10.1)


def test_pullback(spark):
    df = feature_snapshot(prices(spark, bars("0004", [10.0, 14.0, 11.0], [1, 1, 1])), PRED)
    row = df.collect()[0]
    assert row.delta_max == pytest.approx(3 / 14)
    assert row.Stochastic_Position == pytest.approx(0.25)


def test_lookback_edges(spark):
    rows = [
        (d, "0005", 1.0, 1.0, 1.0, 1.0, 1, "TW")
        for d in (dt.date(2024, 11, 30), dt.date(2024, 12, 1), dt.date(2025, 11, 30), dt.date(2025, 12, 1))
    ]
    kept = sorted(r.Date for r in lookback(prices(spark, rows), PRED).collect())
    assert kept == [dt.date(2024, 12, 1), dt.date(2025, 11, 30)]


def test_short_histories_and_null_volume_are_absent(spark):
    one = bars("0006", [10.0], [1])
    two = bars("0007", [10.0, 11.0], [1, 1])
    null_volume = bars("0008", [10.0, 12.0, 15.0], [100, None, 600])
    df = feature_snapshot(prices(spark, one + two + null_volume + SHORT), PRED)
    assert [r.Stock_ID for r in df.collect()] == ["0001"]


def test_bars_on_or_after_the_prediction_date_change_nothing(spark):
    base = prices(spark, SHORT + RAMP)
    later = prices(spark, SHORT + RAMP + [(PRED, "0001", 99.0, 99.0, 99.0, 99.0, 5, "TW")])
    a = sorted(tuple(r) for r in feature_snapshot(base, PRED).collect())
    b = sorted(tuple(r) for r in feature_snapshot(later, PRED).collect())
    assert a == b


def test_undefined_intermediate_values_stay_null(spark):
    state = lookback_state(prices(spark, FLAT + bars("0009", [5.0, 6.0, 7.0], [1, None, None])), PRED)
    stoch = {r.Stock_ID: r.Stochastic_Position for r in stochastic_position(state).collect()}
    rel = {r.Stock_ID: r.Diff_Volume for r in relative_volume_of(state).collect()}
    assert stoch["0003"] is None
    assert rel["0003"] is None and rel["0009"] is None
    assert {r.Stock_ID for r in volume_change(state).collect()} == {"0003"}
