"""A bit table that lets tasks skip rows whose key is not wanted.

No wanted key is ever turned away. Others may pass, the more the fuller the
table, so a join or an exact check has to follow. Where the number of keys is
known, the table has room for them, up to a fixed limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from candela.llm.batches import sparing

BITS = 1 << 25
MOST_BITS = 1 << 28


def key_filter(keys: DataFrame, key: str, n: int = 0) -> Broadcast:
    """The filter of a column of well-mixed keys, about ``n`` of them, sent to all executors."""
    size = min(max(BITS, 1 << (16 * n).bit_length()), MOST_BITS)
    place = F.col(key).bitwiseAND(size - 1)
    words = keys.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, CAST({key} & 63 AS INT))").alias("bit"))
    with sparing(keys.sparkSession):
        bits = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(size >> 6, np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit ``keys`` may be wanted."""
    place = (keys.view(np.uint64) & np.uint64(8 * len(table) - 1)).astype(np.int64)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def may_be_in(keys: DataFrame, key: str, column: Column) -> Column:
    """A condition that holds for every row whose ``column`` is in ``keys``, and for few others.

    Put before a join, it keeps most rows without a partner from being moved.
    """
    table = key_filter(keys.select(F.xxhash64(key).alias("place")).distinct(), "place")

    @arrow_udf("boolean")
    def check(place: pa.Array) -> pa.Array:
        return pa.array(passes(table.value, place.to_numpy()))

    return check(F.xxhash64(column))


def without(df: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not among those of the one-column ``gone``."""
    name = gone.columns[0]
    listed = gone.select(F.col(name).alias("gone"))
    may_go = may_be_in(gone, name, F.col(key))
    maybe = df.where(may_go)
    return df.where(~may_go).unionByName(maybe.join(listed, maybe[key] == listed["gone"], "left_anti"))
