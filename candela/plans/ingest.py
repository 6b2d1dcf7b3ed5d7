"""Set-based ingest of landed requests into the price and audit tables.

The downloader's tools applied requests one at a time. Here every rule is
stated over all requests at once:

* a request (``fetch_id``) is validated on its own (``classify_bars``);
* requests apply in ``(fetched_at, fetch_id)`` order and a clean bar whose
  ``(Stock_ID, Date)`` is already stored is skipped, so the stored row of a
  key is the clean copy from the earliest request that has one. That is a
  ``min_by`` per key, which Spark evaluates partially on the map side: copies
  of one hot ticker collapse before the shuffle;
* an audit row is logged once per ``(Date, Stock_ID, Reason)``, keeping the
  payload of the earliest request.

The original conflict rule, where a request that hits any stored key adds
nothing, depends on which earlier requests were added; it is resolved in
rounds of joins (``price_table_skip_symbol``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.universe import restrict_to_universe, ticker_symbol, universe
from candela.operators.validation import (
    EXTREME_THRESHOLD,
    audit_payload,
    classify_bars,
    rejected_bars,
)
from candela.schemas import AUDIT_COLUMNS, OUTCOME_CLEAN, PRICE_COLUMNS, REASONS
from candela.session import written

# Order in which requests apply; the bar values break ties between differing
# copies of one day inside one request, so the choice is repeatable.
_BAR_VALUES = ["Open", "High", "Low", "Close", "Volume"]


def classify_universe_bars(
    listings: DataFrame, raw: DataFrame, threshold: float = EXTREME_THRESHOLD
) -> DataFrame:
    """Bars of universe tickers with their validation outcome."""
    return classify_bars(restrict_to_universe(raw, universe(listings)), threshold)


def apply_order() -> F.Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"), *[F.col(c) for c in _BAR_VALUES])


def clean_candidates(classified: DataFrame) -> DataFrame:
    """Clean bars with the columns needed to order them by request."""
    return classified.where(F.col("outcome") == OUTCOME_CLEAN).select(
        *PRICE_COLUMNS, "fetch_id", "fetched_at"
    )


def _one_per_key(
    clean: DataFrame, choose: Callable[[F.Column, F.Column], F.Column], columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """One bar for each ``(Stock_ID, Date)``. The keys stay plain grouping columns, so filters on them move below."""
    keys = ["Stock_ID", "Date"]
    bar = F.struct(*[F.col(c) for c in columns if c not in keys])
    return (
        clean.groupBy(*keys)
        .agg(choose(bar, apply_order()).alias("bar"))
        .select(*[F.col(c if c in keys else f"bar.{c}") for c in columns])
    )


def first_clean_per_key(clean: DataFrame) -> DataFrame:
    """For each ``(Stock_ID, Date)``, the clean copy of the earliest request."""
    return _one_per_key(clean, F.min_by)


def latest_clean_per_key(clean: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """For each ``(Stock_ID, Date)``, the clean copy of the latest request."""
    return _one_per_key(clean, F.max_by, columns)


def price_table(classified: DataFrame) -> DataFrame:
    """The price table an ingest of all requests leaves: stored rows win."""
    return first_clean_per_key(clean_candidates(classified))


def upsert_price_table(classified: DataFrame) -> DataFrame:
    """The price table when each request replaces stored rows of its keys.

    The latest clean copy of a day wins, which fixes bars that a request
    answered during the session returned partly formed.
    """
    return latest_clean_per_key(clean_candidates(classified))


def audit_rows(classified: DataFrame) -> DataFrame:
    """Rejected bars with ``Raw_Data`` and the request order columns."""
    return audit_payload(rejected_bars(classified)).select(
        *AUDIT_COLUMNS, "fetch_id", "fetched_at"
    )


def first_audit_per_key(rows: DataFrame) -> DataFrame:
    """One audit row per ``(Date, Stock_ID, Reason)``, from the earliest request."""
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), F.col("Raw_Data"))
    return (
        rows.groupBy("Date", "Stock_ID", "Reason")
        .agg(F.min_by(F.col("Raw_Data"), order).alias("Raw_Data"))
        .select(AUDIT_COLUMNS)
    )


def latest_audit_per_key(rows: DataFrame) -> DataFrame:
    """One audit row per ``(Date, Stock_ID, Reason)``, from the latest request, with its ``fetched_at``."""
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), F.col("Raw_Data"))
    return (
        rows.groupBy("Date", "Stock_ID", "Reason")
        .agg(F.max(order).alias("last"))
        .select("Date", "Stock_ID", "Reason", "last.Raw_Data", "last.fetched_at", "last.fetch_id")
    )


def audit_table(classified: DataFrame) -> DataFrame:
    """The audit table an ingest of all requests leaves."""
    return first_audit_per_key(audit_rows(classified))


def audit_summary(audit: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rejected bars per market and reason: counts and the date span."""
    return (
        audit.join(symbols.select("Stock_ID", "Type"), "Stock_ID", "inner")
        .groupBy("Type", "Reason")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.countDistinct("Stock_ID").alias("n_stocks"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
    )


def _with_status(symbols: DataFrame, raw: DataFrame) -> DataFrame:
    """``symbols`` with ``status``: ``no_data`` without a landed row, ``malformed`` without a dated one, else null."""
    landed = raw.groupBy("Stock_ID", "Type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("Date").alias("n_dated")
    )
    status = F.when(F.col("n_rows").isNull(), F.lit("no_data")).when(
        F.col("n_dated") == 0, F.lit("malformed")
    )
    return symbols.join(landed, ["Stock_ID", "Type"], "left").select(*symbols.columns, status.alias("status"))


def ingest_report(symbols: DataFrame, raw: DataFrame, prices: DataFrame, audit: DataFrame) -> DataFrame:
    """One row per universe code: its rows in the price and audit tables, and why it has no usable data.

    ``status`` is that of ``ingest_failures``, null for a ticker without a failure. The tables are
    counted per code before they are joined.
    """
    report = _with_status(symbols, raw)
    for table, name in ((prices, "n_prices"), (audit, "n_rejected")):
        rows = table.groupBy("Stock_ID").agg(F.count(F.lit(1)).alias(name))
        report = report.join(rows, "Stock_ID", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return report.select("Stock_ID", "Type", "n_prices", "n_rejected", "status")


def ingest_failures(listings: DataFrame, raw: DataFrame, fetches: DataFrame) -> DataFrame:
    """Universe tickers whose landed data yields no usable bars, and why.

    ``no_data``: no landed row for the ticker; ``malformed``: rows, but none
    with a ``Date``. Tickers with a dated row are absent even if every bar was
    rejected. ``n_requests`` counts the ticker's requests and ``last_status``
    is the status of its latest one. Both sides are aggregated before they
    are joined, so a ticker polled many times costs one row in the join.
    """
    symbols = ticker_symbol(universe(listings))
    requests = fetches.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.max_by("status", F.struct("requested_at", "fetch_id")).alias("last_status"),
    )
    return (
        _with_status(symbols, raw)
        .where(F.col("status").isNotNull())
        .join(requests, "ticker", "left")
        .select(
            "Stock_ID",
            "Type",
            "status",
            F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint").alias("n_requests"),
            "last_status",
        )
    )


def price_table_skip_symbol(
    spark: SparkSession,
    classified: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The price table under the original conflict rule.

    A batch is one ``fetch_id``; batches apply in ``(fetched_at, fetch_id)``
    order, by the earliest answer time among all rows of the batch, rejected ones included. A batch adds all its clean
    bars, or none if any of them hits a stored ``(Stock_ID, Date)`` or two of
    them share one. Whether a batch is added depends on earlier decisions,
    so the rule is resolved in rounds, each a few joins and aggregates:

    * a pending batch is *safe* when, on each of its keys, it is the earliest
      pending batch holding that key; no earlier pending batch can then block
      it, so it is added;
    * pending batches that share a key with a newly added one are dropped,
      because that one came first.

    The earliest pending batch is always safe, so every round adds at least
    one, and in practice the number of rounds is the largest number of
    requests one stock gets added. No pairs of batches are formed: each key
    meets at most one added batch. Each round is written to cut the
    lineage.

    Of batches with the same set of keys only the earliest can ever be added:
    what blocks it blocks the others, and else it blocks them itself. The
    others leave before the first round, so a stock polled all day brings one batch to the rounds
    for each day it has new bars. Sets are compared by two 64-bit hashes.

    With ``stored`` (``Stock_ID``, ``Date`` of rows already in the table), a
    batch holding any stored key is dropped before the first round.
    """
    # Read three times below (eligibility, keys, final rows): validate once.
    clean = written(clean_candidates(classified), "clean")
    answered = classified.groupBy("fetch_id").agg(F.min("fetched_at").alias("answered"))
    key = F.struct("Stock_ID", "Date")
    batches = clean.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.countDistinct(key).alias("n_keys"),
        *[F.expr(f"bit_xor(xxhash64({seed}, Stock_ID, Date))").alias(f"set_{seed}") for seed in (0, 1)],
    )
    eligible = batches.where("n_bars = n_keys").join(answered, "fetch_id")
    if stored is not None:
        hits = clean.join(stored.select("Stock_ID", "Date"), ["Stock_ID", "Date"], "left_semi")
        eligible = eligible.join(hits.select("fetch_id"), "fetch_id", "left_anti")
    eligible = (
        eligible.groupBy("n_keys", "set_0", "set_1")
        .agg(F.min(F.struct("answered", "fetch_id")).alias("ord"))
        .select("ord.fetch_id", "ord")
    )
    # An eligible batch holds each of its keys once.
    pending = written(clean.select("fetch_id", "Stock_ID", "Date").join(eligible, "fetch_id"), "pending")
    added_parts: list[DataFrame] = []
    # A non-empty pending set always has a safe batch, so every round adds.
    while not pending.isEmpty():
        first_on_key = pending.groupBy("Stock_ID", "Date").agg(F.min("ord").alias("first_ord"))
        safe = written(
            pending.join(first_on_key, ["Stock_ID", "Date"])
            .groupBy("fetch_id")
            .agg(F.bool_and(F.col("ord") == F.col("first_ord")).alias("safe"))
            .where("safe")
            .select("fetch_id"),
            "safe",
        )
        added_parts.append(safe)
        added_keys = pending.join(safe, "fetch_id", "left_semi").select(
            "Stock_ID", "Date", F.col("fetch_id").alias("added_id")
        )
        blocked = (
            pending.join(added_keys, ["Stock_ID", "Date"])
            .where(F.col("fetch_id") != F.col("added_id"))
            .select("fetch_id")
            .distinct()
        )
        pending = written(
            pending.join(safe, "fetch_id", "left_anti").join(blocked, "fetch_id", "left_anti"), "pending"
        )
    if not added_parts:
        return clean.select(PRICE_COLUMNS).limit(0)
    added = added_parts[0]
    for part in added_parts[1:]:
        added = added.unionByName(part)
    return clean.join(added, "fetch_id", "left_semi").select(PRICE_COLUMNS)


def request_quality(classified: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per request: its metadata and how many of its bars got each outcome.

    Counts are of landed rows, copies included. Requests without universe
    bars are listed with zero counts, so failed downloads stay visible.
    Outcomes are counted per request before the join, one row per request.
    """
    outcomes = {
        "n_clean": OUTCOME_CLEAN,
        "n_dropped": "dropped",
        "n_missing": REASONS[0],
        "n_logic": REASONS[1],
        "n_extreme": REASONS[2],
    }
    counts = classified.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[
            F.count_if(F.col("outcome") == value).alias(name)
            for name, value in outcomes.items()
        ],
    )
    zero = F.lit(0).cast("bigint")
    return fetches.select("fetch_id", "ticker", "run_id", "period", "requested_at", "status").join(
        counts, "fetch_id", "left"
    ).select(
        "fetch_id",
        "ticker",
        "run_id",
        "period",
        "requested_at",
        "status",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ["n_rows", *outcomes]],
    )
