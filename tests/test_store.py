"""Appends, restarts and the stream keep the laws of one batch ingest."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candela.operators.validation import classify_bars
from candela.plans.ingest import audit_table, classify_universe_bars, price_table, upsert_price_table
from candela.plans.merge import merge_prices, merged_prices
from candela.schemas import LISTINGS_SCHEMA, PRICE_COLUMNS
from candela.sources import read_listings, read_raw_bars
from candela.streaming.ingest import (
    ingest_micro_batch,
    landed_requests,
    raw_bars_stream,
    read_stream_audit,
    read_stream_prices,
    start_ingest_stream,
)
from tests.conftest import raw_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _day(i):
    return dt.date(2025, 1, 1) + dt.timedelta(days=i)


def _overlap(spark):
    at1, at2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    first = [(1, "1001", "TW", _day(d), 10.0, 10.0, 10.0, 10.0, 1, at1) for d in (1, 2)]
    second = [(2, "1001", "TW", _day(d), 11.0, 11.0, 11.0, 11.0, 2, at2) for d in (2, 3)]
    return classify_bars(raw_rows(spark, first)), classify_bars(raw_rows(spark, second))


def _two_answers(spark):
    """One request, made up for the test, whose last bar is an extreme move and was answered a month later."""
    at1, at2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    closes = [(1, 10.0, at1), (2, 11.0, at2), (3, 30.0, at2)]
    return raw_rows(spark, [(1, "1001", "TW", _day(d), c, c, c, c, 1, at) for d, c, at in closes])


def test_stream_reads_a_table_of_part_files(spark, scratch):
    raw = _two_answers(spark)
    raw.repartition(3).write.parquet(f"{scratch}/landing/raw_bars.parquet")
    listings = spark.createDataFrame([("1001", "TW", "n", "stock", None, None)], LISTINGS_SCHEMA)
    start_ingest_stream(spark, listings, raw_bars_stream(spark, f"{scratch}/landing"), f"{scratch}/tables", buckets=4).awaitTermination()
    assert _rows(read_stream_prices(spark, f"{scratch}/tables")) == _rows(price_table(classify_bars(raw)))


def test_stream_in_split_batches_equals_batch_ingest(spark, scratch, sf01):
    # Split the landed table into files holding parts of requests, latest requests first.
    table = pq.read_table(f"{sf01}/raw_bars.parquet")
    table = table.sort_by([("fetched_at", "descending"), ("fetch_id", "descending")])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    step = table.num_rows // 5 + 1
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"raw_bars-{i}.parquet"))
    listings = read_listings(spark, f"{sf01}/listings.parquet")
    location = os.path.join(scratch, "tables")
    for _ in range(2):
        start_ingest_stream(spark, listings, raw_bars_stream(spark, landing, files_per_batch=1), location, buckets=8).awaitTermination()
    classified = classify_universe_bars(listings, read_raw_bars(spark, f"{sf01}/raw_bars.parquet"))
    assert _rows(read_stream_prices(spark, location)) == _rows(price_table(classified))
    assert _rows(read_stream_audit(spark, location).withColumn("Raw_Data", F.lit(None))) == _rows(
        audit_table(classified).withColumn("Raw_Data", F.lit(None))
    )


def test_late_rows_read_only_their_own_requests(spark, scratch):
    at = dt.datetime(2025, 3, 1)
    bar = lambda fid, day, close: (fid, "1001", "TW", dt.date(2025, 2, day), close, close, close, close, fid, at + dt.timedelta(days=fid))
    batches = [
        [bar(1, 4, 30.0), bar(1, 5, 31.0)],
        [bar(2, 4, 29.0), bar(2, 6, 29.0)],
        [bar(3, 7, 28.0)],
        [bar(1, 3, 10.0)],  # turns the first request's bar of the 4th into an extreme move
        [bar(2, 7, 27.0)],
    ]
    symbols = spark.createDataFrame([("1001", "TW")], "Stock_ID string, Type string")
    landed = []
    for epoch, rows in enumerate(batches):
        landed += rows
        for _ in range(2):  # a batch replayed after a restart changes nothing
            ingest_micro_batch(spark, symbols, raw_rows(spark, rows), epoch, scratch, 4)
            classified = classify_bars(raw_rows(spark, landed))
            assert _rows(read_stream_prices(spark, scratch)) == _rows(price_table(classified))
            assert _rows(read_stream_audit(spark, scratch)) == _rows(audit_table(classified))
    files = landed_requests(spark, scratch, spark.createDataFrame([(2,)], "fetch_id bigint")).inputFiles()
    assert {f.split("epoch=")[1].split("/")[0].lstrip("0") for f in files} == {"1", "4"}


def test_stream_validates_a_request_whole_across_buckets(spark, scratch):
    import pyarrow as pa

    from candela.schemas import RAW_BARS_SCHEMA
    from candela.streaming.ingest import DEFAULT_BUCKETS

    codes = [f"{i:04d}" for i in range(1000, 1100)]
    probe = spark.createDataFrame([(c,) for c in codes], "Stock_ID string").select(
        "Stock_ID", F.pmod(F.xxhash64("Stock_ID"), F.lit(DEFAULT_BUCKETS)).alias("b")
    )
    seen = {}
    for r in probe.collect():
        seen.setdefault(r.b, r.Stock_ID)
    first, second = list(seen.values())[:2]
    at = dt.datetime(2025, 3, 1)
    # One request carrying bars of two stocks: the second stock's bar is an
    # extreme move only when judged together with the first stock's bar.
    rows = [
        (1, first, "TW", dt.datetime(2025, 2, 3), 10.0, 10.0, 10.0, 10.0, 10.0, 5, at),
        (1, second, "TW", dt.datetime(2025, 2, 4), 30.0, 30.0, 30.0, 30.0, 30.0, 5, at),
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = pa.schema(
        [("fetch_id", pa.int64()), ("Stock_ID", pa.string()), ("Type", pa.string()), ("Date", pa.timestamp("us")),
         ("Open", pa.float64()), ("High", pa.float64()), ("Low", pa.float64()), ("Close", pa.float64()),
         ("Adj_Close", pa.float64()), ("Volume", pa.int64()), ("fetched_at", pa.timestamp("us"))]
    )
    for i, row in enumerate(reversed(rows)):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, row))], schema), os.path.join(landing, f"raw_bars-{i}.parquet"))
    listings = spark.createDataFrame([(c, "TW", "n", "stock", None, None) for c in (first, second)], LISTINGS_SCHEMA)
    location = os.path.join(scratch, "tables")
    start_ingest_stream(spark, listings, raw_bars_stream(spark, landing, files_per_batch=1), location).awaitTermination()
    classified = classify_bars(spark.createDataFrame(rows, RAW_BARS_SCHEMA))
    assert _rows(read_stream_prices(spark, location)) == _rows(price_table(classified))
    assert [r.Stock_ID for r in read_stream_audit(spark, location).collect()] == [second]


def _years(spark, fid, at, close, years):
    """One made-up request with a bar in January of each year."""
    days = [dt.date(y, 1, 2) for y in years]
    return classify_bars(raw_rows(spark, [(fid, "1001", "TW", d, close, close, close, close, fid, at) for d in days]))


def test_merge_rewrites_only_the_years_it_changes(spark, scratch):
    first = _years(spark, 1, dt.datetime(2025, 2, 1), 10.0, [2023, 2024])
    assert {r.change for r in merge_prices(spark, scratch, first).collect()} == {"insert"}
    untouched = set(merged_prices(spark, scratch).read([2023]).inputFiles())
    second = _years(spark, 2, dt.datetime(2025, 3, 1), 12.0, [2024, 2025])
    changes = {r.Date.year: (r.change, r.old_Close, r.Close) for r in merge_prices(spark, scratch, second).collect()}
    assert changes == {2024: ("update", 10.0, 12.0), 2025: ("insert", None, 12.0)}
    assert merge_prices(spark, scratch, second).count() == 0
    # An earlier answer that arrives late does not replace a later one.
    assert merge_prices(spark, scratch, first).count() == 0
    assert {r.Date.year: r.Close for r in merged_prices(spark, scratch).read().collect()} == {2023: 10.0, 2024: 12.0, 2025: 12.0}
    assert set(merged_prices(spark, scratch).read([2023]).inputFiles()) == untouched


def test_merged_table_equals_the_upsert_of_all_requests(spark, scratch, sf01):
    classified = classify_universe_bars(
        read_listings(spark, f"{sf01}/listings.parquet"), read_raw_bars(spark, f"{sf01}/raw_bars.parquet")
    ).checkpoint()
    for start, end in (("2000-01-01", "2025-11-01"), ("2025-11-01", "2025-12-05"), ("2025-12-05", "2030-01-01")):
        merge_prices(spark, scratch, classified.where(f"fetched_at >= '{start}' and fetched_at < '{end}'"))
    assert _rows(merged_prices(spark, scratch).read().select(PRICE_COLUMNS)) == _rows(upsert_price_table(classified))
