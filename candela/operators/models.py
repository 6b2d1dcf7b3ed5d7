"""Linear models fitted by distributed least squares.

The fit is ordinary least squares with an intercept and no penalty. When
inputs are linearly dependent it returns the least-squares solution whose
coefficients, the intercept excluded, have the smallest Euclidean norm.

It runs as a tall-skinny QR: each partition factors its block of rows
``[1, X, y]`` with NumPy inside a ``mapInPandas`` task and emits only the
small triangular factor (at most ``p + 2`` rows). Executors stack the factors
of 256 partitions and factor them again, and then those results, so the driver
gets one factor however many partitions there are. It solves a ``p``-by-``p`` system
with an SVD. The QR route keeps the precision of the data, where normal
equations would square its condition number.

Rows can be factored by group, such as the month of a backtest. Factors of
groups merge like those of partitions, which gives the fit of all rows up to
each month without reading a row twice (``running_fits``).

Scoring is a column expression, ``intercept + sum(coef * x)``, so it stays in
generated code on the executors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LinearFit:
    """Intercept and coefficients of a fitted linear model."""

    inputs: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    n_rows: int
    rank: int

    def predict(self) -> Column:
        """The fitted value as a column expression over the input columns."""
        out = F.lit(self.intercept)
        for name, coef in zip(self.inputs, self.coefficients):
            out = out + F.lit(float(coef)) * F.col(name).cast("double")
        return out

    def terms(self) -> list[tuple[str, float]]:
        """``('intercept', b0)`` followed by one pair per input."""
        return [("intercept", float(self.intercept))] + [
            (n, float(c)) for n, c in zip(self.inputs, self.coefficients)
        ]


def design_matrix(df: DataFrame, inputs: Sequence[str], label: str, keep: Sequence[str] = ("Stock_ID",)) -> DataFrame:
    """Key columns, the inputs cast to double and the label; rows with a NULL dropped."""
    cols = [*keep, *[F.col(c).cast("double").alias(c) for c in inputs], F.col(label).cast("double").alias(label)]
    return df.select(cols).dropna(subset=[*inputs, label])


# Partitions whose factors one executor task merges.
_MERGED_AT_ONCE = 256


def _factor(*blocks: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(blocks), mode="r")


def _partition_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One factor for each group of a partition; a task holds a batch and one small matrix a group."""
    factors: dict[object, np.ndarray] = {}
    sizes: Counter = Counter()
    for batch in batches:
        for group, rows in batch.groupby("group"):
            block = np.hstack([np.ones((len(rows), 1)), rows.drop(columns="group").to_numpy(dtype=np.float64)])
            factors[group] = _factor(factors[group], block) if group in factors else _factor(block)
            sizes[group] += len(rows)
    if not factors:
        return
    part = TaskContext.get().partitionId() // _MERGED_AT_ONCE
    yield pd.DataFrame(
        {"group": list(factors), "part": part, "n": [sizes[g] for g in factors], "r": [r.ravel() for r in factors.values()]}
    )


def group_factors(df: DataFrame, inputs: Sequence[str], label: str, group: Column) -> DataFrame:
    """``(group, n, r)``: the rows of each group and their triangular factor, written row by row.

    Rows with a NULL input or label are left out. The number of groups is taken to be small, some thousands.
    """
    width = len(inputs) + 2
    data = design_matrix(df.withColumn("group", group), inputs, label, keep=("group",))
    kind = data.schema["group"].dataType
    schema = T.StructType(
        [T.StructField("group", kind), T.StructField("part", T.LongType()), T.StructField("n", T.LongType()),
         T.StructField("r", T.ArrayType(T.DoubleType()))]
    )

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole = _factor(*[np.reshape(r, (-1, width)) for r in rows["r"]])
        return pd.DataFrame({"group": rows["group"][:1], "part": 0, "n": rows["n"].sum(), "r": [whole.ravel()]})

    parts = data.mapInPandas(_partition_factors, schema)
    some = parts.groupBy("group", "part").applyInPandas(merge, schema)
    return some.groupBy("group").applyInPandas(merge, schema).drop("part")


def fit_least_squares(df: DataFrame, inputs: Sequence[str], label: str) -> LinearFit:
    """Minimum-norm least squares of ``label`` on ``inputs`` with an intercept."""
    inputs = list(inputs)
    rows = group_factors(df, inputs, label, F.lit(0)).collect()
    if not rows:
        raise ValueError("no complete rows to fit")
    return _solve(np.reshape(rows[0]["r"], (-1, len(inputs) + 2)), inputs, rows[0]["n"])


def running_fits(
    df: DataFrame, inputs: Sequence[str], label: str, group: Column, ends: Iterable[object]
) -> list[tuple[object, LinearFit]]:
    """For each of ``ends``, the fit of the rows of all groups before it; none where there are no such rows.

    The driver gets one factor a group and merges them one after another.
    """
    inputs = list(inputs)
    factors = sorted(group_factors(df, inputs, label, group).collect(), key=lambda r: r["group"], reverse=True)
    fits, before, n = [], np.zeros((0, len(inputs) + 2)), 0
    for end in sorted(ends):
        while factors and factors[-1]["group"] < end:
            row = factors.pop()
            before, n = _factor(before, np.reshape(row["r"], (-1, len(inputs) + 2))), n + row["n"]
        if n:
            fits.append((end, _solve(before, inputs, n)))
    return fits


# Singular values of the scaled inputs below this part of the largest come from
# inputs that depend on one another.
_DEPENDENT = 1e-12
# An input whose values deviate less than this from their mean is constant but for rounding.
_CONSTANT = 1e-10


def _solve(r: np.ndarray, inputs: list[str], n_rows: int) -> LinearFit:
    p = len(inputs)
    r = np.vstack([r, np.zeros((max(0, p + 2 - len(r)), p + 2))])  # fewer rows than inputs
    r11 = r[0, 0]
    r1x = r[0, 1 : p + 1]
    r1y = r[0, p + 1]
    rxx = r[1 : p + 1, 1 : p + 1]
    rxy = r[1 : p + 1, p + 1]
    # rxx' rxx is the centred Gram matrix, so the intercept is left out of the
    # norm that breaks ties between solutions of a rank-deficient system.
    # Dependence is judged on columns of unit length and doesn't change with
    # the number of rows.
    length = np.linalg.norm(rxx, axis=0)
    constant = length <= _CONSTANT * np.sqrt(n_rows)
    rxx = np.where(constant, 0.0, rxx)
    length[constant] = 1.0
    u, s, vt = np.linalg.svd(rxx / length)
    rank = int((s > _DEPENDENT * (s.max() if s.size else 0.0)).sum())
    beta = vt[:rank].T @ ((u[:, :rank].T @ rxy) / s[:rank]) / length
    if rank < p:
        # Take out what changes no fitted value; the shortest solution is left.
        free, _ = np.linalg.qr((vt[rank:] / length).T)
        beta -= free @ (free.T @ beta)
    intercept = (r1y - r1x @ beta) / r11
    return LinearFit(tuple(inputs), float(intercept), tuple(float(b) for b in beta), n_rows, rank)


def model_coefficients(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """The model's terms as a table ``(term, coefficient)``."""
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(fit.terms(), schema)


def predict(fit: LinearFit, df: DataFrame, name: str = "predict") -> DataFrame:
    """Adds the fitted value as ``name``."""
    return df.withColumn(name, fit.predict())


def price_errors(scored: DataFrame) -> DataFrame:
    """``residual = actual - predict`` and ``percent_error = residual / actual``."""
    residual = F.col("actual") - F.col("predict")
    return scored.withColumn("residual", residual).withColumn(
        "percent_error", F.try_divide(F.col("residual"), F.col("actual"))
    )


def return_errors(scored: DataFrame) -> DataFrame:
    """``Predict_Close = Close + Close * predict`` and ``residual = actual - predict``."""
    return scored.withColumn(
        "Predict_Close", F.col("Close") + F.col("Close") * F.col("predict")
    ).withColumn("residual", F.col("actual") - F.col("predict"))
