"""Least squares, labels and the split."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators.labels import label_asof, label_exact, return_label
from candela.operators.models import fit_least_squares, price_errors, return_errors
from candela.operators.ranking import global_rank, split_train_test
from candela.schemas import PRICES_SCHEMA


def test_exact_fit(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 1.0), (1.0, 0.0, 3.0), (0.0, 1.0, -2.0), (1.0, 1.0, 0.0), (2.0, 1.0, 2.0)], "a double, b double, y double"
    )
    fit = fit_least_squares(df, ["a", "b"], "y")
    assert fit.intercept == pytest.approx(1.0)
    assert fit.coefficients == pytest.approx((2.0, -3.0))


def _min_norm(x, y):
    xc = x - x.mean(axis=0)
    beta = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    return y.mean() - x.mean(axis=0) @ beta, beta


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_rank_deficient_fit_is_minimum_norm(spark, partitions):
    rng = np.random.default_rng(7)
    n, p = 40, 6
    x = rng.normal(size=(n, p)) * np.array([1.0, 1e3, 1e-3, 5.0, 1.0, 1.0])
    x[:, 4] = x[:, 0] + 2 * x[:, 3]  # dependent column
    x[:, 5] = x[:, 0]  # duplicate column
    y = x @ rng.normal(size=p) + rng.normal(size=n)
    cols = [f"x{i}" for i in range(p)]
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], [*cols, "y"])
    fit = fit_least_squares(df.repartition(partitions), cols, "y")
    b0, beta = _min_norm(x, y)
    assert fit.rank == 4
    assert fit.intercept == pytest.approx(b0, rel=1e-7, abs=1e-9)
    assert np.allclose(fit.coefficients, beta, rtol=1e-7, atol=1e-9)


def test_more_inputs_than_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(8, 12))
    y = rng.normal(size=8)
    cols = [f"x{i}" for i in range(12)]
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], [*cols, "y"])
    fit = fit_least_squares(df, cols, "y")
    b0, beta = _min_norm(x, y)
    assert np.allclose(fit.coefficients, beta, atol=1e-9)
    assert fit.intercept == pytest.approx(b0, abs=1e-9)


def test_error_columns(spark):
    price = price_errors(spark.createDataFrame([(100.0, 110.0)], "actual double, predict double")).collect()[0]
    assert price.residual == pytest.approx(-10) and price.percent_error == pytest.approx(-0.1)
    ret = return_errors(spark.createDataFrame([(50.0, 0.02, 0.1)], "Close double, actual double, predict double")).collect()[0]
    assert ret.Predict_Close == pytest.approx(55) and ret.residual == pytest.approx(-0.08)


def test_labels(spark):
    pred = dt.date(2025, 12, 1)
    rows = [(dt.date(2025, 11, 28 + i), s, c, c, c, c, 1, "TW") for s in ("0001", "0002") for i, c in enumerate([10.0, 12.0, 15.0])]
    rows.append((pred, "0001", 18.0, 18.0, 18.0, 18.0, 1, "TW"))
    prices = spark.createDataFrame(rows, PRICES_SCHEMA)
    snapshot = spark.createDataFrame([("0001", 15.0), ("0002", 15.0)], "Stock_ID string, Close double")
    exact = {r.Stock_ID: r.y for r in label_exact(snapshot, prices, pred).collect()}
    assert exact == {"0001": 18.0, "0002": None}
    asof = label_asof(snapshot, prices, pred)
    ret = {r.Stock_ID: r for r in return_label(snapshot, asof).collect()}
    assert ret["0001"].y_Close == 18.0 and ret["0001"].actual == pytest.approx(0.2)
    assert ret["0002"].y_Close == 15.0 and ret["0002"].actual == 0.0
    assert ret["0002"].label_date == dt.date(2025, 11, 30)


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_split_sizes_and_membership(spark, partitions):
    ids = [f"{i:04d}" for i in range(94)]
    df = spark.createDataFrame([(i,) for i in ids], "Stock_ID string").repartition(partitions)
    got = {r.Stock_ID: r.is_test for r in split_train_test(df).collect()}
    assert sum(got.values()) == 19 and len(got) == 94
    order = sorted(ids, key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s))
    assert {s for s, t in got.items() if t} == set(order[: math.ceil(0.2 * 94)])


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(9)
    ranks = sorted((r.k, r.rank) for r in global_rank(df, [F.col("k")]).collect())
    assert [r for _, r in ranks] == list(range(1, 1001))


def test_repeated_rows_leave_the_fit_unchanged(spark):
    """Inputs of very different sizes keep their rank however many rows there are."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((40, 4)) * [1e-3, 1.0, 1e4, 1e7]
    y = x @ [2e3, -1.0, 3e-4, 1e-7] + rng.standard_normal(40)
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], [*names, "y"])
    many = df.crossJoin(spark.range(20_000).select()).repartition(8)
    once, again = fit_least_squares(df, names, "y"), fit_least_squares(many, names, "y")
    assert once.rank == again.rank == 4
    assert np.allclose(once.coefficients, again.coefficients, rtol=1e-6)
