"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document is the set of its word shingles. Each register of its sketch holds,
on an exponential scale, the smallest of exponentially distributed hashes of
the set. Registers of two sets merge by their larger value, and the more alike
the sets are, the more registers agree. Documents that agree on a whole band of
registers meet in a bucket. All of a bucket are compared with its hub, the one
that meets most others: first by the likelihood of their registers, then by the
sets themselves. That joins most groups of copies with one comparison for each
copy. Where a bucket still falls into separate components, the documents outside
its largest one are looked up among those they could have met by their rarest
shingles, which finds every link left without comparing all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.batches import SLICE_BYTES, add_columns, stored
from candela.llm.components import components
from candela.llm.key_filter import key_filter, passes
from candela.llm.rarity import SLOTS, prefix, rarity_table
from candela.llm.text import U64, byte_column, mix, shingle_hashes, slices, words

BANDS, ROWS = 42, 6
BASE = 1.001
_TOP = 30_000  # register value of an empty minimum's lower end; keeps values positive
# How far below the threshold an estimate may lie before a pair is dropped:
# eight times the standard error of an estimate from all registers.
MARGIN = 0.2
_RNG = np.random.Generator(np.random.PCG64(11))
_FACTORS = (_RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))[:, None]
_TURNS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_sets(column: pa.Array, k: int, wanted: np.ndarray | None = None):
    """Yield each row's number and its sorted distinct shingle hashes."""
    data, offsets = byte_column(column)
    for i, j in slices(offsets, SLICE_BYTES):
        if wanted is not None and not wanted[i:j].any():
            continue
        at = offsets[i : j + 1] - offsets[i]
        _, _, hashes, first = words(data[offsets[i] : offsets[j]], at)
        for row in range(i, j):
            if wanted is None or wanted[row]:
                yield row, np.unique(shingle_hashes(hashes[first[row - i] : first[row - i + 1]], k))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes: the larger a register, the smaller the least exponential value."""
    top = np.zeros(BANDS * ROWS, np.uint32)
    low = (shingles >> U64(32)).astype(np.uint32)
    for i in range(0, len(low), 1024):
        np.maximum(top, ((low[i : i + 1024] ^ _TURNS) * _FACTORS).max(axis=1), out=top)
    least = -np.log((top + 0.5) / 2.0**32)
    return np.clip(_TOP // 2 - np.log(least) / np.log(BASE), 0, 65535).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity, given two rows of registers and the sizes of the sets."""
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    for share in np.linspace(0, 1, 101):
        j = share * np.minimum(u / v, v / u)
        p, q = chance(u - v * j), chance(v - u * j)
        value = more * np.log(p) + less * np.log(q) + (a.shape[1] - more - less) * np.log(np.maximum(1 - p - q, 1e-9))
        found, best = np.where(value > best, j, found), np.maximum(value, best)
    return found


def _sketches(docs: DataFrame, k: int) -> DataFrame:
    """Each document's set size, two hashes that name its set, and its registers (null without words)."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        size = np.zeros(batch.num_rows, np.int64)
        name = np.zeros((2, batch.num_rows), np.int64)
        sketch: list[bytes | None] = [None] * batch.num_rows
        for row, found in shingle_sets(batch.column("text"), k):
            if len(found):
                size[row] = len(found)
                name[0, row] = found.sum(dtype=U64).view(np.int64)
                name[1, row] = mix(found).sum(dtype=U64).view(np.int64)
                sketch[row] = registers(found).tobytes()
        return [pa.array(size), pa.array(name[0]), pa.array(name[1]), pa.array(sketch, pa.binary())]

    return add_columns(docs, "n bigint, name_a bigint, name_b bigint, sketch binary", compute, drop=("text",))


def _band_keys(sets: DataFrame) -> DataFrame:
    """``(key, id)`` for every band of every set."""

    def run(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).astype(U64)
            bands = values.reshape(-1, BANDS, ROWS)
            key = np.repeat(np.arange(BANDS, dtype=U64)[None], len(bands), axis=0)
            for i in range(ROWS):
                key = mix(key * U64(65599) + bands[:, :, i] + U64(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.ravel().view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), BANDS))],
                names=["key", "id"],
            )

    return sets.select("id", "sketch").mapInArrow(run, "key bigint, id bigint")


def _likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` whose registers don't rule out the threshold."""
    one = lambda end: sets.select(F.col("id").alias(end), F.col("sketch").alias(f"s{end}"), F.col("n").alias(f"n{end}"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        side = lambda c: np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
        size = lambda c: batch.column(c).to_numpy().astype(float)
        return [pa.array(estimate(side("sa"), side("sb"), size("na"), size("nb")))]

    joined = pairs.join(one("a"), "a").join(one("b"), "b").where(
        F.least("na", "nb") >= threshold * F.greatest("na", "nb")
    )
    return add_columns(joined, "likely double", compute).where(F.col("likely") >= threshold - MARGIN).select("a", "b")


def _confirm(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose shingle sets share ``percent`` of their union."""
    side = lambda end: full.select(F.col("id").alias(end), F.col("shingles").alias(f"s{end}"))
    common = F.size(F.array_intersect("sa", "sb"))
    similar = 100 * common >= percent * (F.size("sa") + F.size("sb") - common)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b")


def _apart(buckets: DataFrame, groups: DataFrame, regions: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be linked although their bucket's hub left them in separate components.

    Documents of one bucket are always in the same region, so only those of one region are looked up together.
    """
    label = F.coalesce("component", "id").alias("component")
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    labelled = buckets.join(sized, "id", "left").select("key", "id", label, F.coalesce("size", F.lit(1)).alias("size"))
    split = labelled.groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.min("component").alias("least"),
        F.max("component").alias("most"),
    ).where("least <> most")
    open_docs = labelled.join(split, "key").groupBy("id", "component").agg(
        F.max(F.col("component") != F.col("main")).alias("probe")
    )
    region = regions.select("id", F.col("component").alias("region"))
    sets = stored(full.join(open_docs, "id").join(region, "id"), "open")
    slot = F.col("shingle").bitwiseAND(SLOTS - 1).cast("int").alias("slot")
    table = rarity_table(sets.select(F.explode("shingles").alias("shingle")).select(slot).groupBy("slot").agg(F.count("*").alias("n")))

    names = ["region", "id", "component", "probe", "size"]

    def run(batches):
        for batch in batches:
            found = [prefix(table.value, np.array(x, np.int64).view(U64), percent) for x in batch.column("shingles").to_pylist()]
            row = np.repeat(np.arange(batch.num_rows), [len(x) for x in found])
            token = np.concatenate([np.zeros(0, U64), *found]).view(np.int64)
            place = np.concatenate([np.zeros(0, np.int32), *(np.arange(len(x), dtype=np.int32) for x in found)])
            kept = [batch.column(c).take(pa.array(row)) for c in names]
            yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(place), *kept], names=["token", "place", *names])

    tokens = stored(
        sets.withColumn("size", F.size("shingles")).select("shingles", *names)
        .mapInArrow(run, "token bigint, place int, region bigint, id bigint, component bigint, probe boolean, size int"), "tokens",
    )
    probes = tokens.where("probe").select(
        "region", "token", *(F.col(c).alias(f"p_{c}") for c in ("id", "component", "size", "place"))
    )
    # From the first shingle two sets share, no more than the shorter rest can be common.
    rest = F.least(F.col("size") - F.col("place"), F.col("p_size") - F.col("p_place"))
    near = (
        (F.col("component") != F.col("p_component"))
        & (100 * F.least("size", "p_size") >= percent * F.greatest("size", "p_size"))
        & ((100 + percent) * rest.cast("bigint") >= percent * (F.col("size") + F.col("p_size")).cast("bigint"))
    )
    return tokens.join(probes, ["region", "token"]).where(near).select(
        F.least("id", "p_id").alias("a"), F.greatest("id", "p_id").alias("b")
    ).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = 2, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component)`` for every document; a component is named by its smallest id.

    Documents are linked when their sets of ``k``-word shingles share at least
    ``percent`` of their union. Words are split at ASCII white space and A-Z
    count as a-z. A text with fewer words than ``k`` is one shingle; a text
    without words, or null, has none and is linked with nothing. Keys are
    distinct integers. An empty table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(docs, k), "sketches")
    sets = stored(
        sketches.where("n > 0").groupBy("name_a", "name_b", "n")
        .agg(F.min("id").alias("id"), F.any_value("sketch").alias("sketch"), F.count("*").alias("copies")),
        "sets",
    )
    keys = _band_keys(sets)
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(keys.join(shared, "key"), "buckets")

    wanted = key_filter(buckets.select(F.xxhash64("id").alias("place")).distinct(), "place")

    def shingles(batches):
        for batch in batches:
            pick = passes(wanted.value, batch.column("place").to_numpy())
            ids = batch.column("id").to_numpy()
            for row, found in shingle_sets(batch.column("text"), k, pick):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row : row + 1]), pa.array([found.view(np.int64)], pa.list_(pa.int64()))],
                    names=["id", "shingles"],
                )

    full = stored(docs.withColumn("place", F.xxhash64("id")).mapInArrow(shingles, "id bigint, shingles array<bigint>"), "shingles")
    met = buckets.groupBy("id").agg(F.sum("members").alias("met"))
    hub = buckets.join(met, "id").groupBy("key").agg(F.max_by("id", F.struct("met", "id")).alias("hub"))
    pairs = stored(
        buckets.join(hub, "key").where("id <> hub")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), "pairs",
    )
    links = stored(_confirm(_likely(pairs, sets, percent / 100), full, percent), "links")
    groups = stored(components(links), "groups")
    more = _confirm(_apart(buckets, groups, components(pairs), full, percent), full, percent)
    groups = stored(components(links.unionByName(more)), "groups")
    named = sets.join(groups, "id", "left").where("copies > 1 or component is not null").select(
        "name_a", "name_b", "n", F.coalesce("component", "id").alias("component")
    )
    return sketches.join(named, ["name_a", "name_b", "n"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )
