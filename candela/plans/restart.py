"""An ingest that can be stopped at any point and started again.

Requests are taken in ``fetched_at`` order, in chunks covering a fixed span
of answer time (``chunk_days``). Each chunk is appended as one committed
chunk of the store (``candela.sources.store``): data first, then the commit
files listing its answers. A run skips answers that are already committed
and carries on with the first chunk that is not. A chunk that was being
written when the run stopped has no commit file; the next run writes it
again into the same folders, which replaces whatever the stopped run left.
Once a run finishes, the tables equal those of one uninterrupted ingest,
and a run over unchanged input adds nothing.

The validated bars of the pending requests are written once per run to a
staging folder partitioned by chunk, so each chunk reads only its own slice
instead of validating all requests again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.universe import restrict_to_universe, universe
from candela.operators.validation import classify_bars
from candela.session import written
from candela.sources import store

_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class PendingChunk:
    """A chunk of requests not yet committed: its time bucket and store name."""

    bucket: int
    name: str


def _bucketed(classified: DataFrame, chunk_days: int) -> DataFrame:
    span = F.lit(chunk_days * _MICROS_PER_DAY)
    return classified.withColumn("_bucket", F.floor(F.unix_micros(F.col("fetched_at").cast("timestamp")) / span))


def _name_chunks(spark: SparkSession, location: str, bucketed: DataFrame) -> list[PendingChunk]:
    # One row per chunk: a list as long as the span of answer times.
    buckets = sorted(r._bucket for r in bucketed.select("_bucket").distinct().collect())
    names = store.committed_chunks(spark, location)
    out = []
    for b in buckets:
        prefix = f"t{b:08d}-"
        seq = sum(1 for n in names if n.startswith(prefix))
        out.append(PendingChunk(b, f"{prefix}{seq:03d}"))
    return out


def pending_chunks(
    spark: SparkSession, classified: DataFrame, location: str, chunk_days: int = 30
) -> tuple[DataFrame, list[PendingChunk]]:
    """The not yet committed answers' bars, and their chunks in time order.

    A chunk's name is its time bucket plus the number of chunks of that
    bucket already committed, so a chunk cut short keeps its name on the
    next run, while requests landing later in an old bucket get a new one.
    """
    store.create_tables(spark, location)
    todo = written(_bucketed(store.not_committed(spark, location, classified), chunk_days), "pending-bars")
    return todo, _name_chunks(spark, location, todo)


def ingest_chunks(
    spark: SparkSession,
    listings: DataFrame,
    raw: DataFrame,
    location: str,
    chunk_days: int = 30,
    on_conflict: str = "skip_rows",
) -> Iterator[str]:
    """Ingest pending answers chunk by chunk, giving each chunk's name once it is committed.

    A caller may stop after any chunk, for example when a maintenance window
    ends; the next run resumes there. A run first compares the landed answers
    with the commit files, so a run with nothing pending reads only those.
    Requests are validated whole, also when some of their answers are stored.
    """
    store.create_tables(spark, location)
    landed = restrict_to_universe(raw, universe(listings))
    if store.not_committed(spark, location, landed.select("fetch_id", "fetched_at").distinct()).isEmpty():
        return
    todo = _bucketed(store.not_committed(spark, location, classify_bars(landed)), chunk_days)
    staging = f"{location}/_staging/run-{uuid.uuid4().hex[:12]}"
    try:
        todo.write.partitionBy("_bucket").parquet(staging)
        staged = spark.read.parquet(staging)
        for chunk in _name_chunks(spark, location, staged):
            batch = staged.where(F.col("_bucket") == chunk.bucket).drop("_bucket")
            store.write_chunk_data(spark, location, batch, chunk.name, on_conflict)
            store.commit_chunk(location, batch, chunk.name)
            yield chunk.name
    finally:
        _remove(spark, staging)


def restartable_ingest(
    spark: SparkSession,
    listings: DataFrame,
    raw: DataFrame,
    location: str,
    chunk_days: int = 30,
    on_conflict: str = "skip_rows",
) -> list[str]:
    """Ingest everything pending; return the names of the chunks committed now."""
    return list(ingest_chunks(spark, listings, raw, location, chunk_days, on_conflict))


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
