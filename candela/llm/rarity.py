"""An order of tokens from rare to common, and the prefixes that similar sets must share.

If two sets share at least a given part of the larger one, then the first few
tokens of each, in any order that holds for all sets, have one in common. With
rare tokens first, few sets share a prefix token by chance. Counts are kept in
a table of fixed size; tokens that share a slot count together, which changes
the order but never a result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.batches import sparing
from candela.llm.text import U64

SLOTS = 1 << 20


def rarity_table(counts: DataFrame) -> Broadcast:
    """Send the summed counts ``(slot, n)`` to all executors as one dense array."""
    with sparing(counts.sparkSession):
        rows = counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SLOTS, np.int64)
    table[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts.sparkSession.sparkContext.broadcast(table)


def prefix(table: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """The tokens of a set, rarest first, that a set sharing ``percent`` of the larger one must meet."""
    order = np.lexsort((tokens, table[(tokens & U64(SLOTS - 1)).astype(np.int64)]))
    return tokens[order[: len(tokens) + (-len(tokens) * percent // 100) + 1]]
