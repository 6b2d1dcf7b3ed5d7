"""Global ranks without funnelling rows through one task, and the seeded split."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.session import checkpoint_root

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds ``name``: the row's 1-based position in ``order``, which must be total.

    The rows are sorted with a range-partitioned sort; each row's id then
    carries its partition and its index inside the partition. Per-partition
    counts (one row per partition, a size known in advance) give each
    partition's offset. The sorted rows are checkpointed first so that the
    ids are read, not recomputed, by both uses.
    """
    checkpoint_root(df.sparkSession)
    keys = [f"_o{i}" for i in range(len(order))]
    ided = (
        df.withColumns({k: c for k, c in zip(keys, order)})
        .orderBy(*keys)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    ided = ided.withColumns(
        {
            "_part": F.shiftright("_id", _LOW_BITS),
            "_idx": F.col("_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)),
        }
    )
    counts = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition of the sorted data: bounded, safe to broadcast.
    return (
        ided.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("bigint"))
        .drop("_part", "_idx", "_offset", "_id", *keys)
    )


def split_key(seed: int = 42, key: str = "Stock_ID") -> Column:
    """The lower-case hex MD5 of ``'<seed>:' + key``, the split's sort key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_train_test(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "Stock_ID") -> DataFrame:
    """Adds ``is_test``: the first ``ceil(test_size * n)`` rows by the seeded hash.

    Rows must be unique on ``key``. Membership depends only on the keys and
    the seed, never on row order or partitioning, and sizes are exact.
    """
    ranked = global_rank(df, [split_key(seed, key), F.col(key)], "_rank")
    n = ranked.count()
    n_test = math.ceil(Fraction(str(test_size)) * n)
    return ranked.withColumn("is_test", F.col("_rank") <= F.lit(n_test)).drop("_rank")
