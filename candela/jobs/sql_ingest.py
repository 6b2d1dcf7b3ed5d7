"""Reference SQL (DuckDB dialect) for the ingest jobs.

NaN is tested as "neither finite nor infinite", which holds for every NaN
bit pattern. Each constant is a standalone query over the tables ``listings``,
``fetches`` and ``raw_bars`` registered as views. The tests run them with
DuckDB and compare the results with the Spark jobs. The previous valid close
of a request is found here by joining each bar to the previous valid day of
its request, a different route from the Spark range window.
"""

from __future__ import annotations

# Universe, normalised bars and the outcome of each bar, as common table
# expressions ending in ``classified``.
CLASSIFIED_BARS_CTE = """
universe AS (
  SELECT Stock_ID,
         CASE WHEN bool_or(Type = 'TW') THEN 'TW' ELSE 'TWO' END AS Type
  FROM listings
  WHERE length(Stock_ID) = 4
  GROUP BY Stock_ID
),
bars AS (
  SELECT r.fetch_id, r.Stock_ID, r.Type, r.Date AS ts, CAST(r.Date AS DATE) AS Date,
         CASE WHEN (NOT isfinite(r.Open) AND NOT isinf(r.Open)) THEN NULL ELSE r.Open END AS Open,
         CASE WHEN (NOT isfinite(r.High) AND NOT isinf(r.High)) THEN NULL ELSE r.High END AS High,
         CASE WHEN (NOT isfinite(r.Low) AND NOT isinf(r.Low)) THEN NULL ELSE r.Low END AS Low,
         CASE WHEN (NOT isfinite(r.Close) AND NOT isinf(r.Close)) THEN NULL ELSE r.Close END AS Close,
         CASE WHEN (NOT isfinite(r.Adj_Close) AND NOT isinf(r.Adj_Close)) THEN NULL ELSE r.Adj_Close END AS Adj_Close,
         r.Volume, r.fetched_at
  FROM raw_bars r
  WHERE EXISTS (SELECT 1 FROM universe u WHERE u.Stock_ID = r.Stock_ID AND u.Type = r.Type)
),
judged AS (
  SELECT *,
         CASE
           WHEN ts IS NULL OR ts > fetched_at THEN 'dropped'
           WHEN Open IS NULL OR High IS NULL OR Low IS NULL OR Close IS NULL
             THEN 'Missing Values (NaN)'
           WHEN Open <= 0 OR High <= 0 OR Low <= 0 OR Close <= 0
             OR High < Open OR High < Low OR High < Close OR Low > Open OR Low > Close
             THEN 'Logic Error (Zero or H/L invalid)'
         END AS base
  FROM bars
),
valid_days AS (
  SELECT fetch_id, Date, max(Close) AS day_close
  FROM judged WHERE base IS NULL
  GROUP BY fetch_id, Date
),
prev_days AS (
  SELECT fetch_id, Date,
         lag(day_close) OVER (PARTITION BY fetch_id ORDER BY Date) AS prev_close
  FROM valid_days
),
classified AS (
  SELECT j.fetch_id, j.Stock_ID, j.Type, j.Date, j.Open, j.High, j.Low, j.Close,
         j.Adj_Close, j.Volume, j.fetched_at,
         CASE
           WHEN j.base IS NOT NULL THEN j.base
           WHEN p.prev_close IS NOT NULL AND abs(j.Close / p.prev_close - 1) > 0.5
             THEN 'Extreme Volatility (>50%)'
           ELSE 'clean'
         END AS outcome,
         CASE
           WHEN j.base IS NULL AND p.prev_close IS NOT NULL
                AND abs(j.Close / p.prev_close - 1) > 0.5
             THEN abs(j.Close / p.prev_close - 1)
         END AS pct_change
  FROM judged j
  LEFT JOIN prev_days p ON j.base IS NULL AND p.fetch_id = j.fetch_id AND p.Date = j.Date
)
"""

# The price table: per (Stock_ID, Date), the clean copy of the earliest request.
PRICE_TABLE_CTE = (
    CLASSIFIED_BARS_CTE
    + """,
prices AS (
  SELECT Date, Stock_ID, Open, High, Low, Close, Volume, Type
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY Stock_ID, Date
             ORDER BY fetched_at, fetch_id, Open, High, Low, Close, Volume NULLS FIRST) AS rn
    FROM classified WHERE outcome = 'clean'
  ) WHERE rn = 1
)
"""
)

PRICE_TABLE_SQL = "WITH " + PRICE_TABLE_CTE + "SELECT * FROM prices"

VALIDATE_BARS_SQL = (
    "WITH " + CLASSIFIED_BARS_CTE + "SELECT fetch_id, Stock_ID, Type, Date, outcome FROM classified"
)

CONFORM_PRICES_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + "SELECT Date, Stock_ID, Open, High, Low, Close, Volume, Type FROM classified WHERE outcome = 'clean'"
)

REJECTED_BARS_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + """SELECT fetch_id, Stock_ID, Type, Date, Open, High, Low, Close, Adj_Close, Volume,
       outcome AS Reason, pct_change
FROM classified
WHERE outcome NOT IN ('clean', 'dropped')"""
)

UPSERT_PRICE_TABLE_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + """SELECT Date, Stock_ID, Open, High, Low, Close, Volume, Type
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY Stock_ID, Date
           ORDER BY fetched_at DESC, fetch_id DESC, Open DESC, High DESC, Low DESC,
                    Close DESC, Volume DESC NULLS LAST) AS rn
  FROM classified WHERE outcome = 'clean'
) WHERE rn = 1"""
)

# Rows an append of the requests answered at or after the cut adds to a table
# built from the earlier ones: the winners that come from a later request.
APPENDED_PRICES_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + """SELECT Date, Stock_ID, Open, High, Low, Close, Volume, Type
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY Stock_ID, Date
           ORDER BY fetched_at, fetch_id, Open, High, Low, Close, Volume NULLS FIRST) AS rn
  FROM classified WHERE outcome = 'clean'
) WHERE rn = 1 AND fetched_at >= TIMESTAMP '2025-12-05 18:30:00'"""
)

UNIVERSE_SQL = "WITH " + CLASSIFIED_BARS_CTE + "SELECT Stock_ID, Type FROM universe"

UNION_MARKETS_SQL = """SELECT Stock_ID,
       CASE WHEN bool_or(Type = 'TW') THEN 'TW' ELSE 'TWO' END AS Type
FROM listings GROUP BY Stock_ID"""

FILTER_SYMBOL_CODES_SQL = "SELECT * FROM listings WHERE length(Stock_ID) = 4"

TICKER_SYMBOL_SQL = (
    "WITH " + CLASSIFIED_BARS_CTE + "SELECT Stock_ID, Type, Stock_ID || '.' || Type AS ticker FROM universe"
)

RESTRICT_TO_UNIVERSE_SQL = """WITH universe AS (
  SELECT Stock_ID, CASE WHEN bool_or(Type = 'TW') THEN 'TW' ELSE 'TWO' END AS Type
  FROM listings WHERE length(Stock_ID) = 4 GROUP BY Stock_ID
)
SELECT r.* FROM raw_bars r
WHERE EXISTS (SELECT 1 FROM universe u WHERE u.Stock_ID = r.Stock_ID AND u.Type = r.Type)"""

READ_RAW_BARS_SQL = "SELECT * FROM raw_bars WHERE Date >= TIMESTAMP '2020-12-05 00:00:00'"

NORMALIZE_BARS_SQL = """SELECT fetch_id, Stock_ID, Type, CAST(Date AS DATE) AS Date,
       CASE WHEN (NOT isfinite(Open) AND NOT isinf(Open)) THEN NULL ELSE Open END AS Open,
       CASE WHEN (NOT isfinite(High) AND NOT isinf(High)) THEN NULL ELSE High END AS High,
       CASE WHEN (NOT isfinite(Low) AND NOT isinf(Low)) THEN NULL ELSE Low END AS Low,
       CASE WHEN (NOT isfinite(Close) AND NOT isinf(Close)) THEN NULL ELSE Close END AS Close,
       CASE WHEN (NOT isfinite(Adj_Close) AND NOT isinf(Adj_Close)) THEN NULL ELSE Adj_Close END AS Adj_Close,
       Volume, fetched_at
FROM raw_bars WHERE Date IS NOT NULL"""

DROP_FUTURE_BARS_SQL = "SELECT * FROM raw_bars WHERE Date IS NOT NULL AND Date <= fetched_at"

_PRESENT_BARS = """present AS (
  SELECT fetch_id, Stock_ID, Type, CAST(Date AS DATE) AS Date,
         CASE WHEN (NOT isfinite(Open) AND NOT isinf(Open)) THEN NULL ELSE Open END AS Open,
         CASE WHEN (NOT isfinite(High) AND NOT isinf(High)) THEN NULL ELSE High END AS High,
         CASE WHEN (NOT isfinite(Low) AND NOT isinf(Low)) THEN NULL ELSE Low END AS Low,
         CASE WHEN (NOT isfinite(Close) AND NOT isinf(Close)) THEN NULL ELSE Close END AS Close
  FROM raw_bars WHERE Date IS NOT NULL AND Date <= fetched_at
)
"""

FLAG_MISSING_PRICES_SQL = (
    "WITH "
    + _PRESENT_BARS
    + """SELECT fetch_id, Stock_ID, Type, Date, 'Missing Values (NaN)' AS Reason FROM present
WHERE Open IS NULL OR High IS NULL OR Low IS NULL OR Close IS NULL"""
)

FLAG_NONPOSITIVE_PRICES_SQL = (
    "WITH "
    + _PRESENT_BARS
    + """SELECT fetch_id, Stock_ID, Type, Date, 'Logic Error (Zero or H/L invalid)' AS Reason FROM present
WHERE Open IS NOT NULL AND High IS NOT NULL AND Low IS NOT NULL AND Close IS NOT NULL
  AND (Open <= 0 OR High <= 0 OR Low <= 0 OR Close <= 0)"""
)

FLAG_INCONSISTENT_BARS_SQL = (
    "WITH "
    + _PRESENT_BARS
    + """SELECT fetch_id, Stock_ID, Type, Date, 'Logic Error (Zero or H/L invalid)' AS Reason FROM present
WHERE Open IS NOT NULL AND High IS NOT NULL AND Low IS NOT NULL AND Close IS NOT NULL
  AND (High < Open OR High < Low OR High < Close OR Low > Open OR Low > Close)"""
)

FLAG_EXTREME_MOVES_SQL = (
    "WITH "
    + _PRESENT_BARS
    + """, valid AS (
  SELECT * FROM present
  WHERE Open IS NOT NULL AND High IS NOT NULL AND Low IS NOT NULL AND Close IS NOT NULL
    AND Open > 0 AND High > 0 AND Low > 0 AND Close > 0
    AND High >= Open AND High >= Low AND High >= Close AND Low <= Open AND Low <= Close
), days AS (
  SELECT fetch_id, Date, max(Close) AS day_close FROM valid GROUP BY fetch_id, Date
), prev AS (
  SELECT fetch_id, Date, lag(day_close) OVER (PARTITION BY fetch_id ORDER BY Date) AS prev_close FROM days
)
SELECT v.fetch_id, v.Stock_ID, v.Type, v.Date, 'Extreme Volatility (>50%)' AS Reason, v.Close,
       abs(v.Close / p.prev_close - 1) AS pct_change
FROM valid v JOIN prev p ON p.fetch_id = v.fetch_id AND p.Date = v.Date
WHERE p.prev_close IS NOT NULL AND abs(v.Close / p.prev_close - 1) > 0.5"""
)

INGEST_FAILURES_SQL = """WITH universe AS (
  SELECT Stock_ID, CASE WHEN bool_or(Type = 'TW') THEN 'TW' ELSE 'TWO' END AS Type
  FROM listings WHERE length(Stock_ID) = 4 GROUP BY Stock_ID
), landed AS (
  SELECT Stock_ID, Type, count(*) AS n_rows, count(Date) AS n_dated FROM raw_bars GROUP BY 1, 2
), requests AS (
  SELECT ticker, count(*) AS n_requests,
         arg_max(status, (requested_at, fetch_id)) AS last_status
  FROM fetches GROUP BY ticker
)
SELECT u.Stock_ID, u.Type,
       CASE WHEN l.n_rows IS NULL THEN 'no_data' ELSE 'malformed' END AS status,
       CAST(coalesce(q.n_requests, 0) AS BIGINT) AS n_requests, q.last_status
FROM universe u
LEFT JOIN landed l ON l.Stock_ID = u.Stock_ID AND l.Type = u.Type
LEFT JOIN requests q ON q.ticker = u.Stock_ID || '.' || u.Type
WHERE l.n_rows IS NULL OR l.n_dated = 0"""

AUDIT_SUMMARY_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + """, audit AS (
  SELECT DISTINCT Date, Stock_ID, outcome AS Reason FROM classified
  WHERE outcome NOT IN ('clean', 'dropped')
)
SELECT u.Type, a.Reason, count(*) AS n_bars, count(DISTINCT a.Stock_ID) AS n_stocks,
       min(a.Date) AS first_date, max(a.Date) AS last_date
FROM audit a JOIN universe u ON u.Stock_ID = a.Stock_ID
GROUP BY u.Type, a.Reason"""
)

# The audit keys: each (Date, Stock_ID, Reason) once.
AUDIT_KEYS_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + "SELECT DISTINCT Date, Stock_ID, outcome AS Reason FROM classified WHERE outcome NOT IN ('clean', 'dropped')"
)

REQUEST_QUALITY_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + """, counts AS (
  SELECT fetch_id, count(*) AS n_rows,
         count(*) FILTER (WHERE outcome = 'clean') AS n_clean,
         count(*) FILTER (WHERE outcome = 'dropped') AS n_dropped,
         count(*) FILTER (WHERE outcome = 'Missing Values (NaN)') AS n_missing,
         count(*) FILTER (WHERE outcome = 'Logic Error (Zero or H/L invalid)') AS n_logic,
         count(*) FILTER (WHERE outcome = 'Extreme Volatility (>50%)') AS n_extreme
  FROM classified GROUP BY fetch_id
)
SELECT f.fetch_id, f.ticker, f.run_id, f.period, f.requested_at, f.status,
       coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_clean, 0) AS n_clean,
       coalesce(c.n_dropped, 0) AS n_dropped, coalesce(c.n_missing, 0) AS n_missing,
       coalesce(c.n_logic, 0) AS n_logic, coalesce(c.n_extreme, 0) AS n_extreme
FROM fetches f LEFT JOIN counts c ON c.fetch_id = f.fetch_id"""
)

# The original conflict rule, walked batch by batch with a recursive query:
# a batch (one fetch_id) is added when no two of its clean bars share a stock and date
# and none of its (Stock_ID, Date) keys is among those already added. The
# walk is sequential over all batches, so it suits small test tables only.
SKIP_SYMBOL_PRICE_TABLE_SQL = (
    "WITH RECURSIVE "
    + CLASSIFIED_BARS_CTE
    + """, clean AS (
  SELECT * FROM classified WHERE outcome = 'clean'
), batches AS (
  SELECT fetch_id, list(Stock_ID || '|' || CAST(Date AS VARCHAR)) FILTER (outcome = 'clean') AS keys,
         count(*) FILTER (outcome = 'clean')
           = count(DISTINCT (Stock_ID, Date)) FILTER (outcome = 'clean') AS eligible,
         row_number() OVER (ORDER BY min(fetched_at), fetch_id) AS k
  FROM classified GROUP BY fetch_id
), walk(k, added_keys, added_ids) AS (
  SELECT CAST(0 AS BIGINT), CAST([] AS VARCHAR[]), CAST([] AS BIGINT[])
  UNION ALL
  SELECT w.k + 1,
         CASE WHEN b.eligible AND NOT list_has_any(w.added_keys, b.keys)
              THEN list_concat(w.added_keys, b.keys) ELSE w.added_keys END,
         CASE WHEN b.eligible AND NOT list_has_any(w.added_keys, b.keys)
              THEN list_append(w.added_ids, b.fetch_id) ELSE w.added_ids END
  FROM walk w JOIN batches b ON b.k = w.k + 1
), accepted AS (
  SELECT unnest(added_ids) AS fetch_id FROM walk WHERE k = (SELECT max(k) FROM walk)
)
SELECT Date, Stock_ID, Open, High, Low, Close, Volume, Type
FROM clean WHERE fetch_id IN (SELECT fetch_id FROM accepted)"""
)

# Per universe ticker: its rows in both tables, and why it has no usable data.
INGEST_REPORT_SQL = (
    "WITH "
    + PRICE_TABLE_CTE
    + """, audit AS (
  SELECT DISTINCT Date, Stock_ID, outcome AS Reason FROM classified
  WHERE outcome NOT IN ('clean', 'dropped')
), landed AS (
  SELECT Stock_ID, Type, count(Date) AS n_dated FROM raw_bars GROUP BY 1, 2
)
SELECT u.Stock_ID, u.Type,
       (SELECT count(*) FROM prices p WHERE p.Stock_ID = u.Stock_ID) AS n_prices,
       (SELECT count(*) FROM audit a WHERE a.Stock_ID = u.Stock_ID) AS n_rejected,
       CASE WHEN l.n_dated IS NULL THEN 'no_data' WHEN l.n_dated = 0 THEN 'malformed' END AS status
FROM universe u LEFT JOIN landed l ON l.Stock_ID = u.Stock_ID AND l.Type = u.Type"""
)

# What the requests answered at or after the cut change in a merged table.
MERGED_CHANGES_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + """, ranked AS (
  SELECT *, fetched_at >= TIMESTAMP '2025-12-05 18:30:00' AS late
  FROM classified WHERE outcome = 'clean'
), merged AS (
  SELECT * FROM ranked
  QUALIFY row_number() OVER (PARTITION BY Stock_ID, Date ORDER BY fetched_at DESC, fetch_id DESC,
    Open DESC, High DESC, Low DESC, Close DESC, Volume DESC NULLS LAST) = 1
), stored AS (
  SELECT * FROM ranked WHERE NOT late
  QUALIFY row_number() OVER (PARTITION BY Stock_ID, Date ORDER BY fetched_at DESC, fetch_id DESC,
    Open DESC, High DESC, Low DESC, Close DESC, Volume DESC NULLS LAST) = 1
)
SELECT m.Date, m.Stock_ID, m.Open, m.High, m.Low, m.Close, m.Volume, m.Type,
       CASE WHEN s.Date IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.Close AS old_Close, s.Volume AS old_Volume
FROM merged m LEFT JOIN stored s ON s.Stock_ID = m.Stock_ID AND s.Date = m.Date
WHERE s.Date IS NULL OR (m.Open, m.High, m.Low, m.Close, m.Volume, m.Type)
  IS DISTINCT FROM (s.Open, s.High, s.Low, s.Close, s.Volume, s.Type)"""
)

# The price table's bars by calendar year.
PRICES_BY_YEAR_SQL = (
    "WITH "
    + PRICE_TABLE_CTE
    + """SELECT CAST(year(Date) AS INTEGER) AS year, count(*) AS n_bars, count(DISTINCT Stock_ID) AS n_stocks,
       min(Date) AS first_date, max(Date) AS last_date
FROM prices GROUP BY 1"""
)

# The keys of the merged audit log, each with the answer time of its latest request.
MERGED_AUDIT_KEYS_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + """SELECT Date, Stock_ID, outcome AS Reason, max(fetched_at) AS fetched_at FROM classified
WHERE outcome NOT IN ('clean', 'dropped') GROUP BY 1, 2, 3"""
)

# Every version of a bar: the answers of a day in order, where a value changed.
PRICE_VERSIONS_SQL = (
    "WITH "
    + CLASSIFIED_BARS_CTE
    + """, answers AS (
  SELECT *, (Open, High, Low, Close, Volume) AS bar FROM classified WHERE outcome = 'clean'
  QUALIFY row_number() OVER (PARTITION BY Stock_ID, Date, fetched_at ORDER BY fetch_id DESC,
    Open DESC, High DESC, Low DESC, Close DESC, Volume DESC NULLS LAST) = 1
), opened AS (
  SELECT * FROM answers
  WINDOW w AS (PARTITION BY Stock_ID, Date ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1 OR bar IS DISTINCT FROM lag(bar) OVER w
)
SELECT Stock_ID, Date, CAST(row_number() OVER w AS INTEGER) AS version, Open, High, Low, Close, Volume, Type,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY Stock_ID, Date ORDER BY fetched_at)"""
)

# Runs of missed trading days, from a list of every day each stock should have.
HISTORY_GAPS_SQL = (
    "WITH "
    + PRICE_TABLE_CTE
    + """, days AS (
  SELECT Date, row_number() OVER (ORDER BY Date) AS n FROM (SELECT DISTINCT Date FROM prices)
), stocks AS (
  SELECT Stock_ID, any_value(Type) AS Type, min(Date) AS first_date FROM prices GROUP BY Stock_ID
), missed AS (
  SELECT s.Stock_ID, s.Type, d.Date, d.n, d.n - row_number() OVER (PARTITION BY s.Stock_ID ORDER BY d.n) AS run,
         EXISTS (SELECT 1 FROM classified c WHERE c.Stock_ID = s.Stock_ID AND c.Date = d.Date
                 AND c.outcome NOT IN ('clean', 'dropped')) AS rejected
  FROM stocks s JOIN days d ON d.Date > s.first_date
  WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.Stock_ID = s.Stock_ID AND p.Date = d.Date)
)
SELECT Stock_ID, any_value(Type) AS Type, min(Date) AS first_missing, max(Date) AS last_missing,
       count(*) AS n_days, count(*) FILTER (WHERE rejected) AS n_rejected,
       max(n) = (SELECT max(n) FROM days) AS is_open
FROM missed GROUP BY Stock_ID, run"""
)

# The price table adjusted for dividends; a request's ratios meet by a join of each stored bar with the next.
ADJUSTED_PRICES_SQL = (
    "WITH "
    + PRICE_TABLE_CTE
    + """, pairs AS (
  SELECT Stock_ID, Date AS day, lead(Date) OVER (PARTITION BY Stock_ID ORDER BY Date) AS next_day FROM prices
), ratios AS (
  SELECT fetch_id, Stock_ID, Date, max(fetched_at) AS fetched_at, max(Adj_Close / Close) AS ratio
  FROM bars WHERE ts <= fetched_at AND Close > 0 AND Adj_Close > 0 GROUP BY 1, 2, 3
), steps AS (
  SELECT p.Stock_ID, p.day, arg_max(a.ratio / b.ratio, (b.fetched_at, b.fetch_id)) AS step
  FROM pairs p
  JOIN ratios a ON a.Stock_ID = p.Stock_ID AND a.Date = p.day
  JOIN ratios b ON b.Stock_ID = p.Stock_ID AND b.Date = p.next_day AND b.fetch_id = a.fetch_id
  GROUP BY 1, 2
), factors AS (
  SELECT p.Stock_ID, p.day, product(coalesce(s.step, 1)) OVER (
           PARTITION BY p.Stock_ID ORDER BY p.day DESC ROWS UNBOUNDED PRECEDING) AS factor
  FROM pairs p LEFT JOIN steps s ON s.Stock_ID = p.Stock_ID AND s.day = p.day
)
SELECT p.Date, p.Stock_ID, Open * factor AS Open, High * factor AS High, Low * factor AS Low,
       Close * factor AS Close, Volume, Type, factor
FROM prices p JOIN factors f ON f.Stock_ID = p.Stock_ID AND f.day = p.Date"""
)
