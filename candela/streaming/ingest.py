"""Continuous ingest of landed bars with Structured Streaming.

Rows of a request may arrive split over micro-batches and requests in any
order, so no request can be judged for good when its first rows show up. Each
micro-batch therefore:

1. lands its universe rows under ``_landed/epoch=<id>``, ordered by request,
   with an index of its requests and their stocks; both folders are overwritten
   when a batch is replayed after a restart, so landing is idempotent;
2. judges the requests that got new rows again, each whole. The index names the
   epochs that hold them, and only those are read;
3. merges the outcome into the stored tables. A stored row remembers the
   request it came from: rows of other requests stay unless an earlier request
   beats them, and rows of these requests are replaced.

New rows can also take a stored bar back, when the bar before it arrives late
and turns it into an extreme move. Only then are other requests read, those
with the same stock, to find who has that day next.

The tables are partitioned by a hash of ``Stock_ID``, and only the partitions
of the stocks in question are rewritten (dynamic partition overwrite). After the last
micro-batch they hold exactly what the batch ingest computes. Progress is kept
in the stream's checkpoint; a restart replays at most the unfinished
micro-batch, whose writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.operators.universe import restrict_to_universe, universe
from candela.operators.validation import classify_bars
from candela.plans.ingest import audit_rows, clean_candidates
from candela.schemas import AUDIT_COLUMNS, PRICE_COLUMNS, RAW_BARS_SCHEMA
from candela.session import checkpoint_root, new_location
from candela.sources import read_listings

DEFAULT_BUCKETS = 64

_REQUEST = "fetched_at timestamp_ntz, fetch_id bigint"
# Of each table its key, then what orders rows of one key: the request, then the values.
_TABLES = {
    "prices": (
        clean_candidates,
        ["Stock_ID", "Date"],
        f"Stock_ID string, Date date, {_REQUEST}, Open double, High double, Low double, Close double, Volume bigint, Type string",
    ),
    "audit": (
        audit_rows,
        ["Stock_ID", "Date", "Reason"],
        f"Stock_ID string, Date date, Reason string, {_REQUEST}, Raw_Data string",
    ),
}


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("Stock_ID"), F.lit(buckets)).cast("int")


def landed_requests(spark: SparkSession, location: str, requests: DataFrame) -> DataFrame:
    """All rows landed so far of ``requests`` (``fetch_id``), from the epochs that hold any of them.

    Within an epoch the range of ids lets the scan skip row groups.
    """
    index = spark.read.parquet(f"{location}/_requests").join(requests, "fetch_id", "left_semi")
    held = index.agg(F.collect_set("epoch").alias("epochs"), F.min("fetch_id").alias("low"), F.max("fetch_id").alias("high")).first()
    if not held.epochs:
        return spark.createDataFrame([], RAW_BARS_SCHEMA)
    landed = spark.read.schema(RAW_BARS_SCHEMA).parquet(*(_epoch(location, "_landed", e) for e in sorted(held.epochs)))
    return landed.where(F.col("fetch_id").between(held.low, held.high)).join(requests, "fetch_id", "left_semi").select(
        RAW_BARS_SCHEMA.names
    )


def _epoch(location: str, name: str, epoch_id: int) -> str:
    return f"{location}/{name}/epoch={epoch_id:012d}"


def _first(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the earliest request for each key."""
    return rows.groupBy(*keys).agg(F.min(F.struct(*[c for c in rows.columns if c not in keys])).alias("row")).select(*keys, "row.*")


def _merge(spark: SparkSession, location: str, name: str, judged: DataFrame, touched: list[int], buckets: int) -> None:
    """Replace what a table holds of the judged requests; ``touched`` are the buckets of their stocks."""
    candidates, keys, ddl = _TABLES[name]
    path = f"{location}/{name}"
    columns = spark.createDataFrame([], ddl).columns
    new = candidates(judged).select(columns)
    requests = judged.select("fetch_id").distinct()
    table = spark.read.schema(f"{ddl}, bucket int").parquet(path).where(F.col("bucket").isin(touched)).select(columns)
    own = table.join(requests, "fetch_id", "left_semi").select(columns)
    lost = own.subtract(new).select(keys).distinct().persist()
    if not lost.isEmpty():
        stocks = lost.select("Stock_ID").distinct()
        others = spark.read.parquet(f"{location}/_requests").join(stocks, "Stock_ID", "left_semi").select("fetch_id").distinct()
        next_best = candidates(classify_bars(landed_requests(spark, location, others))).select(columns)
        new = new.unionByName(next_best.join(lost, keys, "left_semi"))
    merged = _first(table.join(requests, "fetch_id", "left_anti").unionByName(new), keys).withColumn("bucket", _bucket(buckets)).persist()
    # A bucket left without rows is not replaced by the write below; it is emptied after it.
    present = {r.bucket for r in merged.select("bucket").distinct().collect()}
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    for b in sorted(set(touched) - present):
        spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{path}/bucket={b}")
    merged.unpersist()
    lost.unpersist()


def ingest_micro_batch(
    spark: SparkSession, symbols: DataFrame, batch: DataFrame, epoch_id: int, location: str, buckets: int
) -> None:
    """Land one micro-batch and merge its requests into the tables."""
    for name, (_, _, ddl) in _TABLES.items():
        spark.createDataFrame([], f"{ddl}, bucket int").write.mode("ignore").partitionBy("bucket").parquet(f"{location}/{name}")
    rows = restrict_to_universe(batch, symbols).select(RAW_BARS_SCHEMA.names)
    landing = _epoch(location, "_landed", epoch_id)
    rows.repartitionByRange("fetch_id", "Date").sortWithinPartitions("fetch_id").write.mode("overwrite").parquet(landing)
    arrived = spark.read.schema(RAW_BARS_SCHEMA).parquet(landing).select("fetch_id", "Stock_ID").distinct()
    arrived.write.mode("overwrite").parquet(_epoch(location, "_requests", epoch_id))
    requests = spark.read.schema("fetch_id bigint, Stock_ID string").parquet(_epoch(location, "_requests", epoch_id))
    if requests.isEmpty():
        return
    # Both tables are merged from the same judged rows. A lost block is judged again from the landed files.
    judged = classify_bars(landed_requests(spark, location, requests.select("fetch_id").distinct())).persist()
    touched = [r.bucket for r in judged.select(_bucket(buckets).alias("bucket")).distinct().collect()]  # at most ``buckets``
    for name in _TABLES:
        _merge(spark, location, name, judged, touched, buckets)
    judged.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    listings: DataFrame,
    raw_stream: DataFrame,
    location: str,
    checkpoint: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous ingest of ``raw_stream`` into the tables at ``location``.

    With ``available_now`` the query consumes what is there and stops;
    otherwise it keeps running on new data.
    """
    symbols = universe(listings).checkpoint()
    writer = raw_stream.writeStream.foreachBatch(
        lambda df, epoch: ingest_micro_batch(spark, symbols, df, epoch, location, buckets)
    ).option("checkpointLocation", checkpoint or f"{location}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_prices(spark: SparkSession, location: str) -> DataFrame:
    """The price table maintained by the stream."""
    return spark.read.schema(_TABLES["prices"][2]).parquet(f"{location}/prices").select(PRICE_COLUMNS)


def read_stream_audit(spark: SparkSession, location: str) -> DataFrame:
    """The audit table maintained by the stream."""
    return spark.read.schema(_TABLES["audit"][2]).parquet(f"{location}/audit").select(AUDIT_COLUMNS)


def raw_bars_stream(
    spark: SparkSession, folder: str, pattern: str = "raw_bars*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Landed bars of ``folder`` read as a stream.

    Each match of ``pattern`` is one file or a folder of part files. A
    micro-batch takes all files that are new, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(RAW_BARS_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{pattern}")


def ingest_stream_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the folder's landed bars into new tables, restart once, return the prices.

    The second start reads the same checkpoint and finds nothing new, so the
    tables do not change.
    """
    checkpoint_root(spark)
    location = new_location(spark, "ingest-stream")
    listings = read_listings(spark, f"{sf_dir}/listings.parquet")
    for _ in range(2):
        query = start_ingest_stream(spark, listings, raw_bars_stream(spark, sf_dir), location)
        query.awaitTermination()
    return read_stream_prices(spark, location)
