"""The model jobs on the landed tables, against NumPy on the same training rows."""

from __future__ import annotations

import numpy as np
import pytest

from candela.jobs import models as mod
from candela.schemas import PRICE_MODEL_INPUTS, RETURN_MODEL_INPUTS


def _min_norm_predict(train, test, inputs, label):
    x = train[inputs].to_numpy(float)
    y = train[label].to_numpy(float)
    mean = x.mean(axis=0)
    beta = np.linalg.lstsq(x - mean, y - y.mean(), rcond=None)[0]
    b0 = y.mean() - mean @ beta
    return b0 + test[inputs].to_numpy(float) @ beta, b0, beta


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_model_matches_numpy(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    training = mod.price_training_set(spark, folder).toPandas()
    train, test = training[~training.is_test], training[training.is_test]
    want, b0, beta = _min_norm_predict(train, test, PRICE_MODEL_INPUTS, "y")
    got = mod.price_model(spark, folder).toPandas().set_index("Stock_ID").loc[test.Stock_ID]
    assert np.allclose(got.predict.to_numpy(), want, rtol=1e-6, atol=1e-6 * np.abs(want).max())
    assert np.allclose(got.residual.to_numpy(), test.y.to_numpy() - got.predict.to_numpy())
    terms = mod.price_model_coefficients(spark, folder).toPandas().set_index("term").coefficient
    assert list(terms.index) == ["intercept", *PRICE_MODEL_INPUTS]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_model_matches_numpy(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    training = mod.return_training_set(spark, folder).toPandas()
    train, test = training[~training.is_test], training[training.is_test]
    want, _, _ = _min_norm_predict(train, test, RETURN_MODEL_INPUTS, "actual")
    got = mod.return_model(spark, folder).toPandas().set_index("Stock_ID").loc[test.Stock_ID]
    assert np.allclose(got.predict.to_numpy(), want, rtol=1e-6, atol=1e-9)
    assert np.allclose(got.Predict_Close.to_numpy(), test.Close.to_numpy() * (1 + want), rtol=1e-6)


def test_split_sizes_of_training_sets(spark, data_root):
    folder = f"{data_root}/sf0.1"
    price = mod.price_training_set(spark, folder).toPandas()
    ret = mod.return_training_set(spark, folder).toPandas()
    assert price.is_test.sum() == int(np.ceil(0.2 * len(price) - 1e-9))
    assert ret.is_test.sum() == int(np.ceil(0.2 * len(ret) - 1e-9))
    assert price.y.notna().all()
