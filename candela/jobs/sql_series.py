"""Reference SQL (DuckDB dialect) for the price-table, feature and label jobs.

Built on the price table of ``sql_ingest``. Divisions go through ``_div`` so
a zero divisor gives NULL, as ``try_divide`` does in Spark. The split uses
the same MD5 digest as the Spark job, which both engines compute alike.
"""

from __future__ import annotations

from candela.jobs.sql_ingest import PRICE_TABLE_CTE


def _div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END)"


def _pct(now: str, before: str) -> str:
    return f"({_div(now, before)} - 1)"


_SERIES = ["Close", "MA_5", "MA_10", "MA_20", "MA_60", "MA_120", "MA_240"]
_MAS = [(5, "MA_5"), (10, "MA_10"), (20, "MA_20"), (60, "MA_60"), (120, "MA_120"), (240, "MA_240")]


def _ma_select(source: str, cols: str) -> str:
    mas = ",\n       ".join(
        f"avg(Close) OVER (PARTITION BY Stock_ID ORDER BY Date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {name}"
        for n, name in _MAS
    )
    return f"SELECT {cols},\n       {mas}\nFROM {source}"


_WITH_PRICES = "WITH " + PRICE_TABLE_CTE

# Full-history moving averages over the price table.
MA_TABLE_CTE = (
    PRICE_TABLE_CTE
    + ",\nma_table AS (\n"
    + _ma_select("prices", "Date, Stock_ID, Open, High, Low, Close, Volume, Type")
    + "\n)\n"
)

MOVING_AVERAGES_SQL = "WITH " + MA_TABLE_CTE + "SELECT * FROM ma_table"

MOVING_AVERAGE_SQL = (
    _WITH_PRICES
    + """SELECT Stock_ID, Date, Close,
       avg(Close) OVER (PARTITION BY Stock_ID ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS MA_20
FROM prices"""
)

STOCK_HISTORY_SQL = (
    "WITH "
    + MA_TABLE_CTE
    + "SELECT * FROM ma_table WHERE Stock_ID = '2599' AND Date BETWEEN DATE '2020-12-06' AND DATE '2025-12-05'"
)


def _long(source: str, keys: str) -> str:
    parts = [f"SELECT {keys}, '{s}' AS series, {s} AS value FROM {source}" for s in _SERIES]
    return "\nUNION ALL\n".join(parts)


PRICE_SERIES_LONG_SQL = "WITH " + MA_TABLE_CTE + _long("ma_table", "Stock_ID, Date")

PRICE_CHART_SERIES_SQL = (
    "WITH "
    + MA_TABLE_CTE
    + ", chart AS (SELECT * FROM ma_table WHERE Stock_ID = '2599'"
    + " AND Date BETWEEN DATE '2024-12-05' AND DATE '2025-12-05')\n"
    + _long("chart", "Date")
)

LATEST_MOVES_SQL = (
    "WITH "
    + MA_TABLE_CTE
    + """, moves AS (
  SELECT Stock_ID, Date, """
    + ", ".join(_SERIES)
    + ",\n         "
    + ",\n         ".join(
        f"{_pct(s, f'lag({s}) OVER (PARTITION BY Stock_ID ORDER BY Date)')} AS {s}_delta_pct" for s in _SERIES
    )
    + """,
         row_number() OVER (PARTITION BY Stock_ID ORDER BY Date DESC) AS rk,
         count(*) OVER (PARTITION BY Stock_ID) AS n
  FROM ma_table
)
SELECT Stock_ID, Date, """
    + ", ".join(_SERIES)
    + ", "
    + ", ".join(f"{s}_delta_pct" for s in _SERIES)
    + "\nFROM moves WHERE rk = 1 AND n >= 2"
)

LATEST_BARS_SQL = (
    _WITH_PRICES
    + """SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Stock_ID ORDER BY Date DESC) AS INTEGER) AS recency
  FROM prices) WHERE recency <= 20"""
)

BARS_BY_RECENCY_SQL = (
    _WITH_PRICES
    + """SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Stock_ID ORDER BY Date DESC) - 1 AS INTEGER) AS position
  FROM prices) WHERE position >= 1 AND position < 3"""
)

LOAD_PRICES_SQL = (
    _WITH_PRICES
    + """SELECT *, CASE WHEN regexp_full_match(Stock_ID, '[0-9]+') THEN TRY_CAST(Stock_ID AS INTEGER) END AS Stock_ID_num
FROM prices"""
)

DISTINCT_STOCKS_SQL = _WITH_PRICES + "SELECT DISTINCT Stock_ID FROM prices"

MAX_HISTORY_LENGTH_SQL = (
    _WITH_PRICES + "SELECT CAST(max(n) AS BIGINT) AS max_bars FROM (SELECT count(*) AS n FROM prices GROUP BY Stock_ID)"
)

SORT_BARS_SQL = _WITH_PRICES + "SELECT * FROM prices ORDER BY Stock_ID, Date"

FILTER_DATES_SQL = _WITH_PRICES + "SELECT * FROM prices WHERE Date BETWEEN DATE '2020-12-24' AND DATE '2025-12-05'"

LOOKBACK_SQL = _WITH_PRICES + "SELECT * FROM prices WHERE Date BETWEEN DATE '2024-12-01' AND DATE '2025-11-30'"

# Moving averages and one-bar changes within the lookback of 2025-12-01.
BAR_CHANGES_CTE = (
    PRICE_TABLE_CTE
    + ",\nlb AS (SELECT Stock_ID, Date, Close, Volume FROM prices"
    + " WHERE Date BETWEEN DATE '2024-12-01' AND DATE '2025-11-30'),\n"
    + "lb_ma AS (\n"
    + _ma_select("lb", "Stock_ID, Date, Close, Volume")
    + "\n),\nbar_changes AS (\n  SELECT Stock_ID, Date, "
    + ", ".join(_SERIES)
    + ",\n         "
    + ",\n         ".join(
        f"{_pct(s, f'lag({s}) OVER (PARTITION BY Stock_ID ORDER BY Date)')} AS {s}_delta_pct" for s in _SERIES
    )
    + "\n  FROM lb_ma\n)\n"
)

BAR_CHANGES_SQL = "WITH " + BAR_CHANGES_CTE + "SELECT * FROM bar_changes"

DROP_INCOMPLETE_SQL = "WITH " + BAR_CHANGES_CTE + "SELECT * FROM bar_changes WHERE Close_delta_pct IS NOT NULL"

# Each stock's latest lookback bar with the values before it.
STATE_CTE = (
    BAR_CHANGES_CTE
    + """, st AS (
  SELECT *,
"""
    + "".join(
        f"         lag({s}, 1) OVER w AS {s}_prev, lag({s}, 2) OVER w AS {s}_prev2,\n" for s in _SERIES
    )
    + """         lag(Volume, 1) OVER w AS Volume_prev,
         count(*) OVER (PARTITION BY Stock_ID) AS n_bars,
         max(Close) OVER (PARTITION BY Stock_ID) AS max_Close,
         avg(Volume) OVER w20 AS avg_volume_20,
         max(Close) OVER w20 AS max_close_20,
         min(Close) OVER w20 AS min_close_20,
         row_number() OVER (PARTITION BY Stock_ID ORDER BY Date DESC) AS rk
  FROM lb_ma
  WINDOW w AS (PARTITION BY Stock_ID ORDER BY Date),
         w20 AS (PARTITION BY Stock_ID ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), state AS (SELECT * FROM st WHERE rk = 1)
"""
)

_WITH_STATE = "WITH " + STATE_CTE


def _delta(s: str) -> str:
    return f"{_pct(s, f'{s}_prev')}"


def _delta2(s: str) -> str:
    return f"{_pct(f'{s}_prev', f'{s}_prev2')}"


def _flag(left: str, right: str) -> str:
    return f"(CASE WHEN {left} - {right} > 1e-12 * abs({right}) THEN 1 ELSE 0 END)"


def _std3(a: str, b: str, c: str) -> str:
    m = f"(({a} + {b} + {c}) / 3.0)"
    return f"sqrt((({a} - {m}) * ({a} - {m}) + ({b} - {m}) * ({b} - {m}) + ({c} - {m}) * ({c} - {m})) / 2.0)"


_STD_LOW = _div(_std3("MA_5", "MA_10", "MA_20"), "Close")
_STD_HIGH = _div(_std3("MA_60", "MA_120", "MA_240"), "Close")
_DIFF_MA = f"({_div('(MA_5 + MA_10 + MA_20) / 3.0', 'Close')} - {_div('(MA_60 + MA_120 + MA_240) / 3.0', 'Close')})"
_DIFF_VOLUME = _div("CAST(Volume AS DOUBLE)", "avg_volume_20")
_STOCHASTIC = _div("Close - min_close_20", "max_close_20 - min_close_20")
_BIAS = _div("Close - MA_20", "MA_20")
_DELTA_MAX = _div("max_Close - Close", "max_Close")
_ACC_ORDER = ["MA_5", "MA_10", "MA_20", "MA_60", "MA_120", "MA_240", "Close"]

LATEST_PCT_CHANGE_SQL = (
    _WITH_STATE
    + "SELECT Stock_ID, "
    + ", ".join(f"{_delta(s)} AS {s}_delta_pct" for s in _SERIES)
    + " FROM state WHERE n_bars >= 2"
)

PREVIOUS_PCT_CHANGE_SQL = (
    _WITH_STATE
    + "SELECT Stock_ID, "
    + ", ".join(f"{_delta2(s)} AS {s}_delta_pct_2" for s in _SERIES)
    + " FROM state WHERE n_bars >= 3"
)

VOLUME_CHANGE_SQL = (
    _WITH_STATE
    + "SELECT Stock_ID, Volume - Volume_prev AS Volume_delta FROM state"
    + " WHERE n_bars >= 2 AND Volume IS NOT NULL AND Volume_prev IS NOT NULL"
)

CLOSE_RANGE_SQL = _WITH_STATE + "SELECT Stock_ID, max_close_20, min_close_20 FROM state"

PERIOD_HIGH_SQL = _WITH_STATE + "SELECT Stock_ID, max_Close FROM state"

AVERAGE_VOLUME_SQL = _WITH_STATE + "SELECT Stock_ID, avg_volume_20 FROM state"

ACCELERATION_SQL = (
    _WITH_STATE
    + "SELECT Stock_ID, "
    + ", ".join(f"({_delta(s)} - {_delta2(s)}) AS {s}_acc" for s in _ACC_ORDER)
    + " FROM state WHERE n_bars >= 3"
)

TREND_FLAGS_SQL = (
    _WITH_STATE
    + f"""SELECT Stock_ID, {_flag('MA_5', 'MA_10')} AS ma5_gt_ma10, {_flag('MA_5', 'MA_20')} AS ma5_gt_ma20,
       {_flag('MA_10', 'MA_20')} AS ma10_gt_ma20, {_flag('Close', 'MA_120')} AS close_gt_ma120
FROM state"""
)

DRAWDOWN_FROM_HIGH_SQL = _WITH_STATE + f"SELECT Stock_ID, {_DELTA_MAX} AS delta_max FROM state"

MA_DISPERSION_SQL = (
    _WITH_STATE
    + f"SELECT Stock_ID, {_STD_LOW} AS Std_Low_MA, {_STD_HIGH} AS Std_High_MA,"
    + f" {_STD_LOW} - {_STD_HIGH} AS Diff_Std FROM state"
)

MA_GAP_SQL = _WITH_STATE + f"SELECT Stock_ID, {_DIFF_MA} AS Diff_MA FROM state"

RELATIVE_VOLUME_SQL = _WITH_STATE + f"SELECT Stock_ID, {_DIFF_VOLUME} AS Diff_Volume FROM state"

STOCHASTIC_POSITION_SQL = _WITH_STATE + f"SELECT Stock_ID, {_STOCHASTIC} AS Stochastic_Position FROM state"

BIAS_RATIO_SQL = _WITH_STATE + f"SELECT Stock_ID, {_BIAS} AS Bias_Ratio FROM state"

BIAS_AND_TREND_SQL = (
    _WITH_STATE
    + f"SELECT Stock_ID, Date, Close, MA_20, {_BIAS} AS Bias_Ratio, {_flag('MA_5', 'MA_20')} AS ma5_gt_ma20 FROM state"
)

CHANGE_BLOCKS_SQL = (
    _WITH_STATE
    + "SELECT Stock_ID, "
    + ", ".join(f"{_delta(s)} AS {s}_delta_pct" for s in _SERIES)
    + ", "
    + ", ".join(f"{_delta2(s)} AS {s}_delta_pct_2" for s in _SERIES)
    + ", Volume - Volume_prev AS Volume_delta"
    + " FROM state WHERE n_bars >= 3 AND Volume IS NOT NULL AND Volume_prev IS NOT NULL"
)

STOCK_STATS_SQL = _WITH_STATE + "SELECT Stock_ID, max_Close, avg_volume_20, max_close_20, min_close_20 FROM state"


def _z(expr: str) -> str:
    return f"coalesce({expr}, 0.0)"


# The snapshot, with undefined values as 0.
FEATURE_SNAPSHOT_CTE = (
    STATE_CTE
    + ", snapshot AS (\n  SELECT Stock_ID, Close, Volume, "
    + f"{_z('avg_volume_20')} AS avg_volume_20, {_z(_DIFF_VOLUME)} AS Diff_Volume, "
    + ", ".join(f"{_z(_delta(s))} AS {s}_delta_pct" for s in _SERIES)
    + ", coalesce(Volume - Volume_prev, 0) AS Volume_delta, "
    + ", ".join(f"{_z(f'({_delta(s)} - {_delta2(s)})')} AS {s}_acc" for s in _ACC_ORDER)
    + f", {_flag('MA_5', 'MA_10')} AS ma5_gt_ma10, {_flag('MA_5', 'MA_20')} AS ma5_gt_ma20,"
    + f" {_flag('MA_10', 'MA_20')} AS ma10_gt_ma20, {_flag('Close', 'MA_120')} AS close_gt_ma120, "
    + f"{_z(_DELTA_MAX)} AS delta_max, {_z(_STD_LOW)} AS Std_Low_MA, {_z(_STD_HIGH)} AS Std_High_MA, "
    + f"{_z(f'({_STD_LOW} - {_STD_HIGH})')} AS Diff_Std, {_z(_DIFF_MA)} AS Diff_MA, "
    + f"{_z('max_close_20')} AS max_close_20, {_z('min_close_20')} AS min_close_20, "
    + f"{_z(_STOCHASTIC)} AS Stochastic_Position, {_z(_BIAS)} AS Bias_Ratio\n"
    + "  FROM state WHERE n_bars >= 3 AND Volume IS NOT NULL AND Volume_prev IS NOT NULL\n)\n"
)

FEATURE_SNAPSHOT_SQL = "WITH " + FEATURE_SNAPSHOT_CTE + "SELECT * FROM snapshot"

LABEL_EXACT_SQL = (
    "WITH "
    + FEATURE_SNAPSHOT_CTE
    + """SELECT s.Stock_ID, p.Close AS y
FROM snapshot s LEFT JOIN prices p ON p.Stock_ID = s.Stock_ID AND p.Date = DATE '2025-12-01'"""
)

LABEL_ASOF_CTE = (
    FEATURE_SNAPSHOT_CTE
    + """, asof_label AS (
  SELECT s.Stock_ID, l.y_Close, l.label_date
  FROM snapshot s LEFT JOIN (
    SELECT Stock_ID, arg_max(Close, Date) AS y_Close, max(Date) AS label_date
    FROM prices WHERE Date <= DATE '2025-12-01' GROUP BY Stock_ID
  ) l ON l.Stock_ID = s.Stock_ID
)
"""
)

LABEL_ASOF_SQL = "WITH " + LABEL_ASOF_CTE + "SELECT * FROM asof_label"

RETURN_LABEL_SQL = (
    "WITH "
    + LABEL_ASOF_CTE
    + f"""SELECT s.Stock_ID, s.Close, a.y_Close, a.label_date, {_div('a.y_Close - s.Close', 's.Close')} AS actual
FROM snapshot s LEFT JOIN asof_label a ON a.Stock_ID = s.Stock_ID"""
)

SPLIT_TRAIN_TEST_SQL = (
    "WITH "
    + FEATURE_SNAPSHOT_CTE
    + """, labelled AS (
  SELECT s.Stock_ID FROM snapshot s
  JOIN prices p ON p.Stock_ID = s.Stock_ID AND p.Date = DATE '2025-12-01'
), ranked AS (
  SELECT Stock_ID, row_number() OVER (ORDER BY md5('42:' || Stock_ID), Stock_ID) AS rk,
         count(*) OVER () AS n
  FROM labelled
)
SELECT Stock_ID, rk <= ceil(0.2 * n - 1e-9) AS is_test FROM ranked"""
)
