"""Snapshots of many dates against single ones, and the backtests against separate NumPy fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from candela.jobs import common
from candela.jobs import models as mod
from candela.operators.dated_features import feature_snapshots, trading_days
from candela.operators.features import feature_snapshot
from candela.plans import backtest as bt
from candela.schemas import FEATURE_COLUMNS, PRICE_MODEL_INPUTS, PRICES_SCHEMA, RETURN_MODEL_INPUTS
from tests.compare import compare


@pytest.fixture(scope="module")
def stored(spark, data_root):
    """The price table of the smallest folder, and its snapshots of every trading day as pandas."""
    prices = common.prices(spark, f"{data_root}/sf0.01").checkpoint()
    return prices, feature_snapshots(prices, trading_days(prices)).toPandas()


def _assert_same_snapshots(spark, prices, found, dates):
    for day in dates:
        one = found[found.pred_date == day].drop(columns="pred_date")
        assert compare(one, feature_snapshot(prices, day).toPandas(), tol=1e-9) is None, day


def test_each_date_equals_its_own_snapshot(spark, stored):
    prices, found = stored
    days = sorted({r["Date"] for r in prices.select("Date").distinct().collect()})
    assert set(found.pred_date) <= set(days)
    _assert_same_snapshots(spark, prices, found, [*days[2:6], *days[15:420:45], *days[430::250], days[-1]])


def test_snapshots_of_broken_histories(spark):
    # Made-up stocks: one stops, one pauses for more than a year, one trades once a month, one has flat prices.
    start, rng = dt.date(2022, 1, 3), np.random.default_rng(4)
    histories = {"STOP": range(40), "WAIT": [*range(9), *range(380, 420)], "RARE": range(0, 700, 30), "FLAT": range(0, 600, 2)}
    rows = []
    for code, days in histories.items():
        for i in days:
            c = 7.3 if code == "FLAT" else float(rng.integers(50, 90))
            volume = None if rng.random() < 0.05 else int(rng.integers(0, 9))
            rows.append((start + dt.timedelta(days=i), code, c, c, c, c, volume, "TW"))
    prices = spark.createDataFrame(rows, PRICES_SCHEMA).repartition(3).checkpoint()
    found = feature_snapshots(prices, trading_days(prices)).toPandas()
    days = sorted({r[0] for r in rows})
    _assert_same_snapshots(spark, prices, found, [*days[:3], *days[12:300:35], *days[300::40]])


def _fit(train, inputs, label):
    x, y = train[inputs].to_numpy(float), train[label].to_numpy(float)
    mean, spread = x.mean(axis=0), x.std(axis=0)
    # Least squares on inputs of equal spread, then the shortest of all equal solutions.
    scale = np.where(spread > 1e-10, spread, 1.0)
    centred = np.where(spread > 1e-10, (x - mean) / scale, 0.0)
    u, s, vt = np.linalg.svd(centred, full_matrices=True)
    rank = int((s > 1e-12 * s[0]).sum())
    beta = vt[:rank].T @ ((u[:, :rank].T @ (y - y.mean())) / s[:rank]) / scale
    free = np.linalg.qr((vt[rank:] / scale).T)[0]
    beta -= free @ (free.T @ beta)
    return lambda rows: y.mean() + (rows[inputs].to_numpy(float) - mean) @ beta


def _months(found):
    firsts = pd.Series(sorted(found)).groupby(lambda i: sorted(found)[i].strftime("%Y-%m")).min()
    return sorted(firsts)


def test_rolling_backtest_equals_separate_fits(spark, stored, scratch):
    prices, found = stored
    closes = prices.toPandas()
    months = _months(set(closes.Date))
    rows = found[found.pred_date.isin(months)].merge(
        closes[["Stock_ID", "Date", "Close"]].rename(columns={"Date": "pred_date", "Close": "y"}), on=["pred_date", "Stock_ID"]
    )
    got = {r["pred_date"]: r for r in bt.rolling_backtest(spark, prices, scratch).collect()}
    dates = sorted(set(rows.pred_date))
    assert sorted(got) == dates[1:]
    for day in dates[1:]:
        train, test = rows[rows.pred_date < day], rows[rows.pred_date == day]
        assert (got[day]["n_train"], got[day]["n_scored"]) == (len(train), len(test))
        if len(train) < 200:  # too few rows for the many inputs: any rounding shows
            continue
        residual = test.y - _fit(train, PRICE_MODEL_INPUTS, "y")(test)
        assert got[day]["mean_abs_error"] == pytest.approx(residual.abs().mean(), rel=1e-5)
        assert got[day]["rmse"] == pytest.approx(np.sqrt((residual**2).mean()), rel=1e-5)
        assert got[day]["mean_abs_percent_error"] == pytest.approx((residual / test.y).abs().mean(), rel=1e-5)
    assert spark.read.parquet(f"{scratch}/scores").count() == sum(r["n_scored"] for r in got.values())


def test_stock_choices_equal_separate_fits(spark, stored, scratch):
    prices, found = stored
    closes = prices.toPandas().sort_values("Date")
    months = _months(set(closes.Date))
    rows = found[found.pred_date.isin(months)].copy()
    ends = dict(zip(months, [*months[1:], None]))

    def month_return(r):
        if ends[r.pred_date] is None:
            return np.nan
        return closes[(closes.Stock_ID == r.Stock_ID) & (closes.Date < ends[r.pred_date])].Close.iloc[-1] / r.Close - 1

    rows["actual"] = rows.apply(month_return, axis=1)
    got = {r["pred_date"]: r for r in bt.stock_choice_backtest(spark, prices, scratch).collect()}
    dates = sorted(set(rows.pred_date))
    assert sorted(got) == dates[1:]
    for day in dates[1:]:
        train, test = rows[rows.pred_date < day], rows[rows.pred_date == day]
        n_picks = -(-len(test) // 10)
        assert (got[day]["n_train"], got[day]["n_stocks"], got[day]["n_picks"]) == (len(train), len(test), n_picks)
        if day == months[-1]:
            assert got[day]["picks_return"] is None and got[day]["all_return"] is None
        elif len(train) >= 200:
            best = np.argsort(-_fit(train, RETURN_MODEL_INPUTS, "actual")(test))[:n_picks]
            assert got[day]["picks_return"] == pytest.approx(test.actual.iloc[best].mean())
            assert got[day]["all_return"] == pytest.approx(test.actual.mean())


def test_feature_signal_equals_correlations_by_date(spark, stored):
    prices, found = stored
    closes = prices.toPandas()[["Stock_ID", "Date", "Close"]].rename(columns={"Date": "pred_date", "Close": "end"})
    rows = found.merge(closes, on=["pred_date", "Stock_ID"])
    rows["gain"] = rows.end / rows.Close - 1
    values = {c: [] for c in FEATURE_COLUMNS}
    for _, day in rows.groupby("pred_date"):
        for c in FEATURE_COLUMNS:
            if len(day) >= 3 and np.ptp(day[c].astype(float)) >= 1e-9 and np.ptp(day.gain) >= 1e-9:
                values[c].append(np.corrcoef(day[c].astype(float), day.gain)[0, 1])
    snapshots = spark.createDataFrame(found)
    got = {r["feature"]: r for r in bt.feature_signal(snapshots, prices).collect()}
    assert set(got) == set(FEATURE_COLUMNS)
    for c, r in values.items():
        assert got[c]["n_dates"] == len(r)
        assert got[c]["mean_r"] == pytest.approx(np.mean(r), abs=1e-8)
        assert got[c]["std_r"] == pytest.approx(np.std(r, ddof=1), abs=1e-8)


def test_next_day_forecast_equals_numpy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = mod.forecast_next_day(spark, folder).toPandas().set_index("Stock_ID")
    prices = common.prices(spark, folder).checkpoint()
    last = max(r["Date"] for r in prices.select("Date").distinct().collect())
    train = feature_snapshot(prices, last).toPandas()
    closes = prices.toPandas().sort_values("Date")
    train["actual"] = closes.groupby("Stock_ID").Close.last().loc[train.Stock_ID].to_numpy() / train.Close - 1
    now = feature_snapshot(prices, last + dt.timedelta(days=1)).toPandas()
    want = pd.Series(_fit(train, RETURN_MODEL_INPUTS, "actual")(now), index=now.Stock_ID)
    assert sorted(got.index) == sorted(now.Stock_ID)
    assert np.allclose(got.predict, want.loc[got.index], atol=1e-7)
    assert np.allclose(got.Predict_Close, got.Close * (1 + got.predict))
    assert list(got.sort_values("rank").predict) == sorted(got.predict, reverse=True)
    assert sorted(got["rank"]) == list(range(1, len(got) + 1))
    assert (got.last_date == closes.groupby("Stock_ID").Date.last().loc[got.index]).all()
