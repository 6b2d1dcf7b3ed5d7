"""Find benchmark passages in training text, also where some words were changed.

A spaced seed reads only some places of a window of words, so a changed word at
another place does not hide the window. The seeds below together meet every
window of ``LENGTH`` words with up to three changes, and every shorter item
with as many changes as its size allows. Seed hashes of the benchmark and of
the training text are joined; around each hit the words are then compared one
by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.batches import SLICE_BYTES, add_columns
from candela.llm.key_filter import key_filter, passes
from candela.llm.text import U64, byte_column, mix, slices, words

SPAN = 12
LENGTH, PERCENT = 16, 80
_SIDE = LENGTH - SPAN
_LONG = ((0, 1, 4, 6, 9, 11), (0, 2, 5, 6, 10, 11), (0, 1, 5, 6, 7, 11))
# The seeds of items of up to so many words; the last ones are for all longer items too.
SEEDS = {
    **{n: (tuple(range(n)),) for n in range(1, 5)},
    9: ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)),
    14: ((0, 1, 3, 6, 7), (0, 3, 4, 6, 8), (0, 2, 5, 6, 9)),
    15: (*_LONG, (0, 1, 6, 9, 10)),
    LENGTH: _LONG,
}


def _seeds_of(size: int) -> tuple[tuple[int, ...], ...]:
    """The seeds for items of ``size`` words, from 1 to ``LENGTH``."""
    return next(seeds for most, seeds in SEEDS.items() if size <= most)


def _seed_rows(batch: pa.RecordBatch, sizes: list[int], table: np.ndarray | None, blank: int):
    """``(row, key, place, near)`` of every window: its seed hash and the words around it, ``blank`` past the ends.

    Seeds are those for items of ``sizes``. Without a ``table`` of wanted keys
    the texts are items themselves, and each has only the seeds of its own size.
    """
    data, offsets = byte_column(batch.column("text"))
    for i, j in slices(offsets, SLICE_BYTES):
        at = offsets[i : j + 1] - offsets[i]
        _, _, hashes, first = words(data[offsets[i] : offsets[j]], at)
        row = np.repeat(np.arange(j - i), np.diff(first))
        for seed in dict.fromkeys(seed for n in sizes for seed in _seeds_of(n)):
            span = seed[-1] + 1
            if len(hashes) < span:
                continue
            whole = np.flatnonzero(row[: len(row) - span + 1] == row[span - 1 :])
            if table is None:
                size = np.minimum(np.diff(first)[row[whole]], LENGTH)
                fits = np.array([n > 0 and seed in _seeds_of(n) for n in range(LENGTH + 1)])
                # All words of a short item have to be among those around the window.
                whole = whole[fits[size] & ((size == LENGTH) | (whole - first[row[whole]] <= _SIDE))]
            key = np.full(len(hashes) - span + 1, sum(1 << p for p in seed), U64)
            for p in seed:
                key = key * U64(0x9E3779B97F4A7C15) + hashes[p : p + len(key)]
            key = mix(key)[whole]
            hit = np.arange(len(key)) if table is None else np.flatnonzero(passes(table, key))
            place = whole[hit][:, None] + np.arange(-_SIDE, SPAN + _SIDE)
            inside = np.clip(place, 0, len(hashes) - 1)
            own = (place == inside) & (row[inside] == row[whole[hit]][:, None])
            near = np.where(own, hashes[inside], U64(blank))
            for a in range(0, len(hit), 50_000):
                part = slice(a, a + 50_000)
                source = row[whole[hit[part]]]
                yield i + source, key[hit[part]].view(np.int64), whole[hit[part]] - first[source], near[part], np.diff(first)[source]


def _seeds(docs: DataFrame, id_name: str, blank: int, sizes: list[int], wanted=None) -> DataFrame:
    def run(batches):
        table = None if wanted is None else wanted.value
        for batch in batches:
            for row, key, place, near, size in _seed_rows(batch, sizes, table, blank):
                binary = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(8 * near.shape[1]), len(near), [None, pa.py_buffer(np.ascontiguousarray(near))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(key), pa.array(place), binary.cast(pa.binary()), pa.array(size)],
                    names=[id_name, "key", f"{id_name}_word", f"{id_name}_near", f"{id_name}_size"],
                )

    schema = f"{id_name} bigint, key bigint, {id_name}_word bigint, {id_name}_near binary, {id_name}_size bigint"
    return docs.mapInArrow(run, schema)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``(id, item, first_word, windows)``: the benchmark items that each document holds a passage of.

    A document holds a passage when ``LENGTH`` words in a row agree with the
    item's in at least ``PERCENT`` percent of places; an item with fewer words
    must agree in that part of its own. Words are split at ASCII white space
    and A-Z count as a-z. Items and texts without words match nothing.
    ``first_word`` is the place of the first match and ``windows`` how many
    places match.
    """
    items = _seeds(benchmark.select(F.col(item).cast("bigint").alias("id"), F.col(item_text).alias("text")), "item", 1, list(range(1, LENGTH + 1)))
    sizes = [r["size"] for r in items.select(F.least("item_size", F.lit(LENGTH)).alias("size")).distinct().collect()]
    wanted = key_filter(items.select("key").distinct(), "key")
    found = _seeds(docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")), "doc", 0, sorted(sizes), wanted)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        side = lambda c: np.frombuffer(b"".join(batch.column(c).to_pylist()), U64).reshape(batch.num_rows, -1)
        same = np.cumsum(np.pad(side("doc_near") == side("item_near"), ((0, 0), (1, 0))), axis=1)
        best = (same[:, LENGTH:] - same[:, :-LENGTH]).max(axis=1, initial=0)
        return [pa.array(100 * best >= PERCENT * np.minimum(LENGTH, batch.column("item_size").to_numpy()))]

    checked = add_columns(found.join(items, "key"), "leaks boolean", compute, drop=("doc_near", "item_near", "key"))
    return checked.where("leaks").groupBy(F.col("doc").alias("id"), "item").agg(
        F.min("doc_word").alias("first_word"), F.countDistinct("doc_word").alias("windows")
    )
