"""Scalar column expressions: built-in Spark functions only, so they stay in generated code."""

from candela.functions.columns import (
    any_null,
    audit_json,
    bias_ratio,
    drawdown,
    gap_of_means,
    nan_to_null,
    pct_change,
    relative_volume,
    sample_std3,
    safe_div,
    stochastic,
    strictly_greater,
    ticker,
    zero_if_null,
)

__all__ = [
    "any_null",
    "audit_json",
    "bias_ratio",
    "drawdown",
    "gap_of_means",
    "nan_to_null",
    "pct_change",
    "relative_volume",
    "sample_std3",
    "safe_div",
    "stochastic",
    "strictly_greater",
    "ticker",
    "zero_if_null",
]
