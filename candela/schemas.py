"""Declared schemas, column lists and fixed strings shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed bars, one row per bar returned by a download request.
RAW_BARS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("Stock_ID", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj_Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Symbol registries of both markets.
LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("Stock_ID", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]
)

# One row per download request.
FETCHES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# The stored daily price table, unique on (Stock_ID, Date).
PRICES_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Stock_ID", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Type", T.StringType()),
    ]
)
PRICE_COLUMNS = [f.name for f in PRICES_SCHEMA.fields]

# The audit log of rejected bars.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Stock_ID", T.StringType()),
        T.StructField("Reason", T.StringType()),
        T.StructField("Raw_Data", T.StringType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

PRICE_FIELDS = ["Open", "High", "Low", "Close"]

# Reject reasons, written to the audit log exactly as shown.
REASON_MISSING = "Missing Values (NaN)"
REASON_LOGIC = "Logic Error (Zero or H/L invalid)"
REASON_EXTREME = "Extreme Volatility (>50%)"
REASONS = (REASON_MISSING, REASON_LOGIC, REASON_EXTREME)

# Outcomes of validation besides the three reasons.
OUTCOME_CLEAN = "clean"
OUTCOME_DROPPED = "dropped"

# Markets: listed first, so it wins a code listed in both.
MARKET_LISTED = "TW"
MARKET_OTC = "TWO"

# Moving-average lengths in bars, and the series the features are built on.
MA_WINDOWS = (5, 10, 20, 60, 120, 240)
MA_COLUMNS = [f"MA_{n}" for n in MA_WINDOWS]
SERIES = ["Close", *MA_COLUMNS]

# Feature snapshot columns, in output order.
DELTA_PCT = [f"{s}_delta_pct" for s in SERIES]
DELTA_PCT_2 = [f"{s}_delta_pct_2" for s in SERIES]
ACC = [f"{s}_acc" for s in [*MA_COLUMNS, "Close"]]
TREND_FLAGS = ["ma5_gt_ma10", "ma5_gt_ma20", "ma10_gt_ma20", "close_gt_ma120"]
SNAPSHOT_COLUMNS = [
    "Stock_ID",
    "Close",
    "Volume",
    "avg_volume_20",
    "Diff_Volume",
    *DELTA_PCT,
    "Volume_delta",
    *ACC,
    *TREND_FLAGS,
    "delta_max",
    "Std_Low_MA",
    "Std_High_MA",
    "Diff_Std",
    "Diff_MA",
    "max_close_20",
    "min_close_20",
    "Stochastic_Position",
    "Bias_Ratio",
]
FEATURE_COLUMNS = SNAPSHOT_COLUMNS[1:]

# Model inputs: Diff_Std is an exact linear combination of two other features.
PRICE_MODEL_INPUTS = [c for c in FEATURE_COLUMNS if c != "Diff_Std"]
RETURN_MODEL_INPUTS = [c for c in PRICE_MODEL_INPUTS if c != "Close"]
