"""Draw the documents that look most like a target text, by importance resampling of hashed n-grams.

Words are runs of ASCII letters and digits and of all other characters beyond
ASCII. One table of 256 bytes lower-cases A-Z and blanks everything between
words, so a text is cut without decoding it. Each run of one to ``longest``
consecutive words is a feature; its CRC-32 goes on from that of the run one
word shorter. Features are counted in a fixed number of buckets.

A document's weight is the mean log-ratio of its buckets between the target and
the documents. Noise with a Gumbel distribution, seeded by the document's key, makes the
highest sums a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.batches import add_columns, stored

# Bytes of one text that are cut into words at a time.
STEP = 1 << 20

# A-Z become a-z; digits, a-z and bytes of characters beyond ASCII stay; the rest is blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: bytes, step: int = STEP) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that hold about ``step`` bytes; a longer word is never cut."""
    at = 0
    while at < len(text):
        size = step
        part = text[at : at + size].translate(WORD_BYTES)
        while at + size < len(text) and b" " not in part:
            size *= 2
            part = text[at : at + size].translate(WORD_BYTES)
        if at + size < len(text):
            part = part[: part.rindex(b" ") + 1]
        at += len(part)
        yield part.split()


def features(text: bytes, longest: int, step: int = STEP) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words in each part of a text, and the CRC-32 of every run of words that ends there."""
    before: list[bytes] = []  # the last words of the part before, which runs may start with
    for part in words(text, step):
        run = before + part
        sums = list(map(crc32, run))
        found = [sums[len(before) :]]
        for size in range(2, longest + 1):
            sums = list(map(crc32, run[size - 1 :], map(crc32, repeat(b" "), sums)))
            found.append(sums[max(0, len(before) - size + 1) :])
        before = run[max(0, len(run) - longest + 1) :]
        yield len(part), np.fromiter(chain.from_iterable(found), np.int64)


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. A task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for value in batch.column(0):
                for _, sums in features(value.as_py() or b"", longest):
                    seen.update((sums % buckets).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.int32()), pa.array(seen.values(), pa.int64())], names=["bucket", "n"]
        )

    rows = (
        docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket int, n bigint")
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    buckets = len(corpus)
    corpus_size, target_size = int(corpus.sum()) + buckets, int(target.sum()) + buckets
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def resample(
    docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", target_text: str = "text",
    percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10000, seed: int = 7,
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and rank the ``percent`` drawn.

    Returns ``id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, 1 for the first drawn and null for the others, for every row of
    ``docs``. Only documents of ``least_words`` words or more take part in the
    draw; of equal scores the smaller key comes first. A null or empty text has
    no features and weight 0. Without a document or target text nothing fails:
    all buckets then weigh alike. Rows with equal keys are drawn one by one;
    null keys share one noise value.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    )

    def weigh(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for value in batch.column("bytes"):
            n_words = n_features = total = 0
            for n, sums in features(value.as_py() or b"", longest):
                n_words += n
                n_features += len(sums)
                total += int(gains.value[sums % buckets].sum())
            rows.append((n_words, n_features, total // n_features if n_features else 0))
        return [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))]

    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("bytes"))
    weighed = add_columns(texts, "n_words bigint, n_features bigint, weight bigint", weigh, drop=("bytes",))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(place)))
    return _ranked(stored(weighed.withColumn("score", F.col("weight") + noise), "weighed"), percent, least_words)


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` to the drawn rows.

    Scores are whole numbers of some ten thousand values, whatever the number of rows.
    Their counts say where the draw ends and at which rank each score begins;
    the rows of one score are then put in order on their own.
    """
    takes_part = F.col("n_words") >= least_words
    counts = scored.where(takes_part).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = int(counts["count"].sum()) * percent // 100
    counts["before"] = counts["count"].cumsum() - counts["count"]
    reached = counts[counts["before"] < drawn]
    if not len(reached):
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    first = scored.sparkSession.createDataFrame(reached[["score", "before"]], "score bigint, before bigint")
    last = int(reached["score"].min())
    place = F.row_number().over(Window.partitionBy("score").orderBy("id"))
    near = (
        scored.where(takes_part & (F.col("score") >= last)).join(F.broadcast(first), "score")
        .withColumn("rank", F.col("before") + place)
    )
    ranked = near.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).select(*scored.columns, "rank")
    rest = scored.where(~(takes_part & (F.col("score") >= last)))
    return ranked.unionByName(rest.withColumn("rank", F.lit(None).cast("bigint")))
