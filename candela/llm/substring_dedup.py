"""Remove every byte that belongs to a long string found elsewhere in the corpus.

The index is a logarithmic family of sparse suffix arrays. Of all suffixes only
those at anchors are kept (see ``repeats``), as sorted hashes of the bytes that
follow, so suffixes that begin alike stand together. A new batch of documents
gets an array of its own; it is merge-scanned against the arrays there are, and
arrays of the same level merge into one of the next, so each suffix is
rewritten a logarithmic number of times.

Anchors met twice only tell where to look. Runs of strings around them are
compared whole; what still differs is cut into finer runs, down to single
strings, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import arrow_udf

from candela.llm.batches import SLICE_BYTES, parts, passing_tables, stored
from candela.llm.key_filter import key_filter, may_be_in, passes
from candela.llm.repeats import anchors
from candela.llm.text import U64, byte_column, gather, mix, slices

GRAM = 64
Keep = Callable[[DataFrame, str], DataFrame]
_CUT_BYTES = 1 << 20
_SHORT = U64(32)  # marks keep 32 bits: they only select


def _marks(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """The mark of every run of strings."""

    def run(batches):
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            for i, j in slices(offsets, SLICE_BYTES):
                at = offsets[i : j + 1] - offsets[i]
                for _, _, mark, _ in anchors(data[offsets[i] : offsets[j]], at, length, gram):
                    yield pa.RecordBatch.from_arrays([pa.array((mark >> _SHORT).astype(np.int32))], names=["mark"])

    return texts.select("text").mapInArrow(run, "mark int")


class SuffixIndex:
    """The arrays of all batches added so far, at most one a level; ``keep`` writes them."""

    def __init__(self, keep: Keep, length: int, gram: int = GRAM):
        self.keep, self.length, self.gram = keep, length, gram
        self.levels: dict[int, DataFrame] = {}

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch of texts; returns the marks that it shares with itself or with an earlier batch."""
        array = self.keep(_marks(docs, self.length, self.gram).groupBy("mark").agg((F.count("*") > 1).alias("again")).sortWithinPartitions("mark"), "array")
        met = array.where("again").select("mark")
        level = 0
        for other in [k for k in self.levels if k != level]:
            met = met.unionByName(array.join(self.levels[other], "mark", "left_semi").select("mark"))
        while level in self.levels:
            older = self.levels.pop(level)
            both = array.select("mark", F.lit(1).alias("n")).unionByName(older.select("mark", F.lit(1).alias("n")))
            array = self.keep(both.groupBy("mark").agg((F.count("*") > 1).alias("again")).sortWithinPartitions("mark"), "array")
            met = met.unionByName(array.where("again").select("mark"))
            level += 1
        self.levels[level] = array
        return met


def _place_key(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix(mix(ids.view(U64)) + starts.astype(np.int64).view(U64)).view(np.int64)


@arrow_udf(T.LongType())
def _place(ids: pa.Array, starts: pa.Array) -> pa.Array:
    return pa.array(_place_key(ids.to_numpy(), starts.to_numpy()))


_RUNS = "mark int, whole bigint, n int, id bigint, start bigint"


def _runs(texts: DataFrame, length: int, gram: int, wanted: Broadcast) -> DataFrame:
    """The runs of strings of texts ``(id, begin, text)`` at wanted marks."""

    def run(batches):
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            ids, begin = (batch.column(c).to_numpy() for c in ("id", "begin"))
            for i, j in slices(offsets, SLICE_BYTES):
                at = offsets[i : j + 1] - offsets[i]
                for start, n, mark, whole in anchors(data[offsets[i] : offsets[j]], at, length, gram):
                    mark = mark >> _SHORT
                    hit = passes(wanted.value, mark)
                    start, n, mark, whole = start[hit], n[hit], mark[hit], whole[hit]
                    row = np.searchsorted(at, start, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mark.astype(np.int32)), pa.array(whole.view(np.int64)), pa.array(n.astype(np.int32)),
                         pa.array(ids[i + row]), pa.array(begin[i + row] + start - at[row])],
                        names=["mark", "whole", "n", "id", "start"],
                    )

    return texts.select("id", "begin", "text").mapInArrow(run, _RUNS)


def _cut_out(texts: DataFrame, places: DataFrame, length: int, gram: int) -> DataFrame:
    """``(id, begin, text)``: the bytes of the runs that start at ``places``, and perhaps of a few others.

    Runs that lie close together stay in one text, so that the bytes they share are kept once.
    """
    wanted = key_filter(places.select(_place("id", "start").alias("place")), "place", places.count())

    def run(batches):
        for batch in batches:
            data, offsets = byte_column(batch.column("text"))
            ids, begin = (batch.column(c).to_numpy() for c in ("id", "begin"))
            for i, j in slices(offsets, SLICE_BYTES):
                at = offsets[i : j + 1] - offsets[i]
                part = data[offsets[i] : offsets[j]]
                for start, n, _, _ in anchors(part, at, length, gram):
                    row = np.searchsorted(at, start, "right") - 1
                    place = begin[i + row] + start - at[row]
                    every = np.flatnonzero(passes(wanted.value, _place_key(ids[i + row], place)))
                    stop = start[every] + n[every]
                    apart = np.ones(len(every) + 1, bool)
                    apart[1:-1] = (start[every[1:]] > stop[:-1] + (length - gram) // 2) | (row[every[1:]] != row[every[:-1]])
                    first, stop = every[apart[:-1]], stop[apart[1:]] - 1 + length
                    # Short runs at some distance still share bytes, so all of them can be longer than the text.
                    size = np.concatenate([[0], np.cumsum(stop - start[first])])
                    for a, b in slices(size, _CUT_BYTES):
                        hit = first[a:b]
                        found, bounds = gather(part, start[hit], stop[a:b])
                        cut = pa.Array.from_buffers(
                            pa.binary(), len(hit), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(found)]
                        )
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[i + row[hit]]), pa.array(place[hit]), cut], names=["id", "begin", "text"]
                        )

    return texts.select("id", "begin", "text").mapInArrow(run, "id bigint, begin bigint, text binary")


def _wanted(marks: DataFrame) -> Broadcast:
    return key_filter(marks, "mark", marks.count())


def repeated_strings(docs: DataFrame, length: int, keep: Keep, batches: int = 3) -> DataFrame:
    """``(id, start, n)``: every string of ``length`` bytes that also starts elsewhere, as runs of ``n`` starts.

    ``docs`` has an integer ``id`` and a ``text``. Runs may overlap or repeat. ``keep`` writes what the
    result reads; tables of single steps are deleted as soon as the step is done.
    """
    with passing_tables(docs.sparkSession) as passing:
        index = SuffixIndex(passing, length)
        part = F.pmod(F.xxhash64("id"), F.lit(batches))
        met = [index.add(docs.where(part == k)) for k in range(batches)]
        wanted = _wanted(passing(_union(met).distinct(), "met"))
    texts, found = docs.withColumn("begin", F.lit(0).cast("bigint")), []
    cuts = ExitStack()
    for gram in (GRAM, length - length // 10, length):
        with passing_tables(docs.sparkSession) as passing, cuts:  # the cuts that this step reads go with it
            cuts = ExitStack()
            if gram > GRAM:  # most of the finer runs have a mark of their own, and no copy
                marks = _marks(texts, length, gram).groupBy("mark").agg(F.count("*").alias("n"))
                wanted = _wanted(passing(marks.where("n > 1").select("mark"), "met"))
            runs = passing(_runs(texts, length, gram, wanted), "runs")
            name = ["mark", "whole", "n"]
            # Both values come from the same row: neither is ever null.
            kinds = runs.groupBy(*name).agg(F.count("*").alias("copies"), F.first("id").alias("id"), F.first("start").alias("start"))
            # The last runs are single strings; those without a copy are of no more use.
            kinds = passing(kinds if gram < length else kinds.where("copies > 1").select(*name, "copies"), "kinds")
            again = runs.join(kinds.where("copies > 1").select(*name), name, "left_semi").select("id", "start", "n")
            found.append(keep(again, "found"))
            if gram < length:
                mixed = kinds.groupBy("mark").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
                places = passing(kinds.join(mixed.where("kinds > 1 and least = 1"), "mark").select("id", "start"), "places")
                keep_cuts = cuts.enter_context(passing_tables(docs.sparkSession))
                texts = keep_cuts(_cut_out(texts, places, length, gram), "cuts")
    return _union(found)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``(id, kept, n_bytes, n_removed, n_spans)``: each text's UTF-8 bytes without those that a repeated string covers.

    A string of ``length`` bytes is repeated when it also starts anywhere else,
    in the same text or another; strings don't cross texts. All are judged on
    the input, so every copy goes, the first one too. A null text is empty.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    with passing_tables(docs.sparkSession) as passing:
        found = repeated_strings(rows, length, passing)
        runs = stored(found.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs")), "repeated")

    def cut(batches):
        for batch in parts(batches):
            out = []
            for data, found in zip(batch.column("text"), batch.column("runs")):
                data = np.frombuffer(data.as_buffer(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    start, n = (found.values.field(k).to_numpy() for k in ("start", "n"))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + n - 1 + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            kept, *counts = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                names=["id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    # Only texts that may lose something are moved to meet their runs.
    checked = rows.withColumn("_maybe", may_be_in(runs, "id", F.col("id")))
    changed = checked.where("_maybe").drop("_maybe").join(runs, "id", "left")
    zero = F.lit(0).cast("bigint")
    same = checked.where("not _maybe").select(
        "id", F.col("text").alias("kept"), F.octet_length("text").cast("bigint").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans")
    )
    schema = "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return same.unionByName(changed.mapInArrow(cut, schema))
