"""Remove lines that repeat an earlier line, exactly or nearly, anywhere in the corpus.

An exact set-similarity join: a line is the set of its words, ordered from rare
to common. Two sets that share enough must meet in their first few words
(prefix filter), be of similar size (length filter), and have enough words left
after the place where they meet (positional filter). What passes is compared in
full. Equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import arrow_udf

from candela.llm.batches import SLICE_BYTES, free_names, passing_tables, stored
from candela.llm.key_filter import key_filter, may_be_in, passes
from candela.llm.rarity import SLOTS, rarity_table
from candela.llm.text import U64, byte_column, mix, slices, words

_LINES = 1 << 20
_SHORT = 96
_RANGES = 4


def _lines(column: pa.Array, least: int):
    """``(row, line, first, hashes)`` for slices of a column: of lines with at least ``least`` words, the row and
    place in the text, where each line's words start, and all those words' hashes."""
    data, offsets = byte_column(column)
    for i, j in slices(offsets, SLICE_BYTES):
        at = offsets[i : j + 1] - offsets[i]
        part = data[offsets[i] : offsets[j]]
        starts, _, hashes, _ = words(part, at)
        begin = np.unique(np.concatenate([at[:-1], np.flatnonzero(part == 10) + 1]))
        begin = begin[begin < len(part)]
        row = np.searchsorted(at, begin, "right") - 1
        line = np.arange(len(begin)) - np.searchsorted(begin, at)[row]
        first = np.append(np.searchsorted(starts, begin), len(starts))
        # A text's last newline starts an empty line at the next text's start; it has no words.
        long = np.flatnonzero(np.diff(first) >= least)
        for k in range(0, len(long), _LINES):
            keep = long[k : k + _LINES]
            size = np.diff(first)[keep]
            bounds = np.concatenate([[0], np.cumsum(size)])
            chosen = np.arange(bounds[-1]) + np.repeat(first[keep] - bounds[:-1], size)
            yield i + row[keep], line[keep], bounds, hashes[chosen]


def _ranks(table: np.ndarray) -> np.ndarray:
    """Steps of rarity from the words' counts, few enough for 8 bits."""
    return np.minimum(np.log2(np.maximum(table, 1)) * 8, 255).astype(np.uint8)


def _tokens(bounds: np.ndarray, hashes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each line from rare to common as 44-bit tokens, and where each line's tokens start."""
    rank = ranks[(hashes & U64(SLOTS - 1)).astype(np.int64)].astype(U64)
    line = np.repeat(np.arange(len(bounds) - 1, dtype=U64), np.diff(bounds))
    both = (line << U64(44)) | (rank << U64(36)) | (hashes >> U64(28))
    both.sort()
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    first = np.append(np.searchsorted(both, np.arange(len(bounds) - 1, dtype=U64) << U64(44)), len(both))
    return both & U64((1 << 44) - 1), first


def _lists(tokens: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.ListArray:
    """The ``size`` tokens from each place in ``first``."""
    at = np.concatenate([[0], np.cumsum(size)])
    chosen = tokens[np.arange(at[-1]) + np.repeat(first - at[:-1], size)]
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(chosen.view(np.int64)))


def _shapes(tokens: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each line with more than ``_SHORT`` words, the parities of its tokens in 1,024 classes; null for others.

    Where the 64 parities of long lines all look alike, these still differ.
    """
    size = np.diff(first)
    long = size > _SHORT
    line = np.repeat(np.cumsum(long) - 1, size)
    inside = np.repeat(long, size)
    chosen = tokens[inside]
    shape = np.zeros(np.count_nonzero(long) * 16, np.uint64)
    np.bitwise_xor.at(shape, line[inside] * 16 + ((chosen >> U64(6)) & U64(15)).astype(np.int64), U64(1) << (chosen & U64(63)))
    at = np.concatenate([[0], np.cumsum(long * 16)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(shape.view(np.int64)), mask=pa.array(~long))


def _rarity(texts: DataFrame, least: int) -> Broadcast:
    def count(batches):
        seen = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, _, _, hashes in _lines(batch.column("text"), least):
                seen += np.bincount((hashes & U64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(seen)
        for k in range(0, len(slot), 100_000):
            part = slot[k : k + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(seen[part])], names=["slot", "n"])

    return rarity_table(texts.select("text").mapInArrow(count, "slot int, n bigint"))


def _outlines(texts: DataFrame, rarity: Broadcast, least: int, percent: int) -> DataFrame:
    """Of every line its place, two values that name its set of words, the set's size, its prefix and its shape."""

    def run(batches):
        ranks = _ranks(rarity.value)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, line, bounds, hashes in _lines(batch.column("text"), least):
                if not len(row):
                    continue
                tokens, first = _tokens(bounds, hashes, ranks)
                size = np.diff(first)
                name = np.add.reduceat(mix(tokens), first[:-1])
                parity = np.bitwise_xor.reduceat(U64(1) << (tokens & U64(63)), first[:-1])
                # One word more or less is already too much for the smallest sets; only equal ones match, which needs no prefix.
                prefix = np.where(100 * size < percent * (size + 1), 0, size + (-size * percent // 100) + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(line.astype(np.int32)), pa.array(name.view(np.int64)), pa.array(parity.view(np.int64)),
                     pa.array(size.astype(np.int32)), _lists(tokens, first[:-1], prefix),
                     _shapes(tokens, first)],
                    names=["id", "line", "name", "parity", "size", "prefix", "shape"],
                )

    schema = "id bigint, line int, name bigint, parity bigint, size int, prefix array<bigint>, shape array<bigint>"
    return texts.mapInArrow(run, schema)


_STEP = 40503  # sets the keys of a text's lines apart


def _sets(texts: DataFrame, rarity: Broadcast, least: int, wanted: DataFrame) -> DataFrame:
    """``(at, tokens)`` for at least the lines ``at`` of ``wanted``; texts without such lines are not split."""
    text_key = F.xxhash64("at.id")
    line_key = text_key.bitwiseXOR(F.col("at.line").cast("bigint") * _STEP)
    table = key_filter(wanted.select(F.explode(F.array(text_key, line_key)).alias("key")).distinct(), "key")

    def run(batches):
        ranks = _ranks(rarity.value)
        for batch in batches:
            batch = batch.filter(pa.array(passes(table.value, batch.column("key").to_numpy())))
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            for row, line, bounds, hashes in _lines(batch.column("text"), least):
                tokens, first = _tokens(bounds, hashes, ranks)
                keep = np.flatnonzero(passes(table.value, keys[row] ^ (line * _STEP)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[keep]]), pa.array(line[keep].astype(np.int32)), _lists(tokens, first[keep], np.diff(first)[keep])],
                    names=["id", "line", "tokens"],
                )

    found = texts.withColumn("key", F.xxhash64("id")).mapInArrow(run, "id bigint, line int, tokens array<bigint>")
    return found.select(F.struct("id", "line").alias("at"), "tokens")


def repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, least_words: int = 1
) -> DataFrame:
    """``(id, line)`` of every line that an earlier one matches; lines are ordered by key, then place, from 0.

    Two lines match when their sets of words share at least ``percent`` of
    their union. Lines without words never match, nor do those of fewer than
    ``least_words``.

    Every set is first compared with the earliest that shares one of its rarest
    words; that settles groups of near copies. Of the other pairs, only those
    are compared whose later set is still open.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    rarity = _rarity(texts, least_words)
    with passing_tables(docs.sparkSession) as keep:

        def confirmed(pairs_in: Callable[[Column], DataFrame], shapes: DataFrame) -> DataFrame:
            with passing_tables(docs.sparkSession) as keep_pairs:
                # One range of words after another, so that the shuffles of one are gone before the next.
                ranges = [F.pmod("token", F.lit(_RANGES)) == k for k in range(_RANGES)]
                parts = [keep_pairs(pairs_in(r).select("late", "early", "most_apart").distinct(), "range") for r in ranges]
                pairs = keep_pairs(_alike(reduce(DataFrame.unionByName, parts).distinct(), shapes), "pairs")
                ends = pairs.select(F.col("late").alias("at")).union(pairs.select("early"))
                sets = keep_pairs(_sets(texts, rarity, least_words, ends), "sets")
                one = lambda end: sets.select(F.col("at").alias(end), F.col("tokens").alias(f"{end}_set"))
                common = F.size(F.array_intersect("late_set", "early_set"))
                similar = 100 * common >= percent * (F.size("late_set") + F.size("early_set") - common)
                found = pairs.join(one("late"), "late").join(one("early"), "early").where(similar)
                return keep(found.select(F.col("late").alias("at"), F.lit(True).alias("matched")).distinct(), "matched")

        def with_first(part: Column) -> DataFrame:
            rarest = open_places.where("rarest").where(part)
            first = rarest.groupBy("token").agg(
                F.min(F.struct("at", "parity", "size", "place", "settled")).alias("f"), F.count("*").alias("n")
            )
            return _possible(rarest, first.where("n > 1").select("token", "f.*"), percent)

        with passing_tables(docs.sparkSession) as keep_kinds:
            with passing_tables(docs.sparkSession) as keep_outlines:
                lines = keep_outlines(_outlines(texts, rarity, least_words, percent), "outlines")
                seen = keep(lines.select("id", "line", "name", "parity"), "lines")
                kinds = keep_kinds(
                    lines.groupBy("name", "parity").agg(
                        F.min(F.struct("id", "line")).alias("at"), *(F.any_value(c).alias(c) for c in ("size", "prefix", "shape"))
                    ), "kinds",
                )
            open_places = _places(kinds.withColumn("settled", F.lit(False)), percent)
            settled = confirmed(with_first, kinds)
            # The prefixes are long, so only one of the tables keeps them from here on.
            marked = keep(
                kinds.join(settled, "at", "left").select("at", "parity", "size", "prefix", F.col("matched").isNotNull().alias("settled")), "marked"
            )
            names = keep(kinds.select("name", "parity", "at", "shape"), "names")
        places = _places(marked, percent)
        smaller = F.col("size") <= F.col("e_size")
        matched = settled.union(
            confirmed(lambda part: _possible(places.where("rarest").where(part), places.where(part), percent).where(smaller), names)
        )
        gone = names.join(matched, "at", "left").select("name", "parity", "at", F.coalesce("matched", F.lit(False)).alias("matched"))
        repeated = F.col("matched") | (F.struct("id", "line") != F.col("at"))
        return stored(seen.join(gone, ["name", "parity"]).where(repeated).select("id", "line"), "repeated")


def _places(kinds: DataFrame, percent: int) -> DataFrame:
    """One row for each prefix word of each set, with its place among the set's words.

    The ``rarest`` ones are the shorter prefix that is enough to meet a set of at least the same size.
    """
    left = (F.col("size") - F.col("place")).cast("bigint")
    return kinds.select("at", "parity", "size", "settled", F.posexplode("prefix").alias("place", "token")).withColumn(
        "rarest", 2 * percent * F.col("size").cast("bigint") <= (100 + percent) * left
    )


def _possible(one: DataFrame, other: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix word, with the later set open, and that sizes, places and parities don't rule out."""
    # Sets of sizes a and b match if they share need = percent (a + b) / (100 + percent) words.
    need = percent * (F.col("size") + F.col("e_size")) / (100 + percent)
    # Counted from the first word they share, no more than the shorter rest can be common.
    rest_size = F.least(F.col("size") - F.col("place"), F.col("e_size") - F.col("e_place"))
    apart = F.bit_count(F.col("parity").bitwiseXOR(F.col("e_parity")))
    possible = (
        (F.col("at") != F.col("e_at")) & ~F.when(F.col("at") > F.col("e_at"), F.col("settled")).otherwise(F.col("e_settled"))
        & (100 * F.least("size", "e_size") >= percent * F.greatest("size", "e_size"))
        & (rest_size >= need - 1e-6) & (apart <= F.col("size") + F.col("e_size") - 2 * need + 1e-6)
    )
    other = other.select("token", *(F.col(c).alias(f"e_{c}") for c in ("at", "parity", "size", "place", "settled")))
    return one.join(other, "token").where(possible).withColumns(
        {
            "late": F.greatest("at", "e_at"), "early": F.least("at", "e_at"),
            "most_apart": F.floor(F.col("size") + F.col("e_size") - 2 * need + 1e-6).cast("int"),
        }
    )


def _alike(pairs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The pairs ``(late, early)`` whose shapes, where both have one, differ in no more places than their words may."""
    shapes = kinds.where("shape is not null")
    one = lambda end: shapes.select(F.col("at").alias(end), F.col("shape").alias(f"{end}_shape"))
    apart = F.aggregate(
        F.zip_with("late_shape", "early_shape", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n
    )
    both = pairs.join(one("late"), "late", "left").join(one("early"), "early", "left")
    return both.where(F.coalesce(apart <= F.col("most_apart"), F.lit(True))).select("late", "early")


@arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    out = []
    for text, places in zip(texts, gone):
        text = text.as_py()
        if text is not None and places.is_valid:
            kept = text.split("\n")
            keep = np.ones(len(kept), bool)
            keep[places.values.to_numpy()] = False
            text = "\n".join(compress(kept, keep))
        out.append(text)
    return pa.array(out, pa.string())


def remove_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, least_words: int = 1
) -> DataFrame:
    """``docs`` without the lines that an earlier line matches, and ``lines_removed``.

    Other columns stay as they are. A text of which nothing is left is empty;
    a null text stays null. Keys are distinct integers.
    """
    lines = stored(
        repeated_lines(docs, key, text, percent, least_words).groupBy("id").agg(F.collect_set("line").alias("gone")), "removed"
    )
    # Only texts that may lose a line are moved to meet their list of lines.
    columns = [c for c in docs.columns if c.lower() != "lines_removed"]
    ids, maybe, gone = free_names(docs, "id", "maybe", "gone")
    checked = docs.select(*columns, F.col(key).cast("bigint").alias(ids)).withColumn(maybe, may_be_in(lines, "id", F.col(ids)))
    cut = checked.where(F.col(maybe)).join(lines.toDF(ids, gone), ids, "left").withColumn(
        text, _without_lines(text, gone)
    )
    return checked.where(~F.col(maybe)).select(*columns, F.lit(0).alias("lines_removed")).unionByName(
        cut.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias("lines_removed"))
    )
