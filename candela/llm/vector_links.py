"""Near-duplicate embeddings by NN-descent, with exact links within what it finds.

Each vector keeps a short list of its nearest neighbours. The lists start from
vectors with similar random codes and improve by comparing the neighbours of
each vector with one another. Groups of near copies fill their lists with
links; such a list is too short to hold them all, so it is enlarged to the whole
connected group, which is compared in blocks. A bounded set of vectors is
compared with all others to audit the recall, apart for vectors with few and
with many links; if it is too low for any, new random codes are drawn, all lists
double and the search goes on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.batches import stored
from candela.llm.components import components

# Codes are long enough to order the vectors of a large table too, not only to part them into groups.
TABLES, CODE_BITS, BLOCK = 8, 30, 128
AUDITED, RECALL = 1000, 0.99
_PAIRS = "a bigint, b bigint, near float"
# Single precision decides where to look; doubles decide what is a link.
_SLACK = 1e-4


def _matrix(column: pa.Array, kind=np.float32) -> np.ndarray:
    """Unit vectors, one row each, from the bytes of double vectors."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    return rows.astype(kind)


def _valid(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``(id, label, unit)`` of the vectors that can have links."""

    def run(batches):
        for batch in batches:
            ids, labels, units = [], [], []
            for i, name, v in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "vector"))):
                x = np.array(v, np.float64)  # null components become NaN
                top = np.abs(x).max(initial=0)
                if np.isfinite(top) and top > 0:
                    x = x / top
                    ids.append(i)
                    labels.append(name)
                    units.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(units, pa.binary())], names=["id", "label", "unit"])

    # Vectors of different lengths can't be compared, so the length is part of the label.
    name = F.concat_ws(":", F.size(vector), F.col(label).cast("string"))
    rows = vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull())
    rows = rows.select(F.col(key).cast("bigint").alias("id"), name.alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    return stored(rows.mapInArrow(run, "id bigint, label string, unit binary"), "vectors")


def _nearest(ids: np.ndarray, near: np.ndarray, k: int) -> pa.RecordBatch:
    """Each row's ``k`` best columns of a square matrix of cosines, as pairs."""
    np.fill_diagonal(near, -2)
    k = min(k, len(ids) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), np.int64)
    value = np.take_along_axis(near, best, 1).ravel()
    keep = value > -1.5
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(ids, best.shape[1])[keep]), pa.array(ids[best.ravel()][keep]), pa.array(value[keep].astype(np.float32))],
        names=["a", "b", "near"],
    )


def _groups(batches, columns: list[str]):
    """Consecutive rows with equal first column, across batches, as tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column(columns[0]).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
        if held and held[0].column(columns[0])[0].as_py() != group[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        for i, j in zip(cuts[:-1], cuts[1:]):
            if i:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(i, j - i))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _seeds(vectors: DataFrame, k: int, draw: int) -> DataFrame:
    """The nearest of those that stand beside a vector when all are sorted by random sign codes, others for each ``draw``."""

    def codes(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            for label in set(batch.column("label").to_pylist()):
                part = batch.filter(pa.array([x == label for x in batch.column("label").to_pylist()]))
                rows = _matrix(part.column("unit"))
                planes = np.random.Generator(np.random.PCG64(5 + draw)).standard_normal((rows.shape[1], TABLES * CODE_BITS))
                signs = (rows @ planes > 0).reshape(len(rows), TABLES, CODE_BITS) @ (1 << np.arange(CODE_BITS)[::-1])
                for t in range(TABLES):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), t, np.int32)), pa.array(signs[:, t].astype(np.int32)), *part.columns],
                        names=["turn", "code", "id", "label", "unit"],
                    )

    def compare(batches):
        for batch in batches:
            names = np.array([f"{t}:{x}" for t, x in zip(batch.column("turn").to_pylist(), batch.column("label").to_pylist())])
            ids = batch.column("id").to_numpy()
            for i in range(0, len(ids), BLOCK):
                rows = slice(i, i + BLOCK)
                for name in np.unique(names[rows]):
                    own = i + np.flatnonzero(names[rows] == name)
                    units = _matrix(batch.column("unit").take(pa.array(own)))
                    yield _nearest(ids[own], units @ units.T, k)

    order = ["turn", "label", "code", "id"]
    coded = vectors.mapInArrow(codes, "turn int, code int, id bigint, label string, unit binary")
    return coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, _PAIRS)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest partners of each ``a``."""
    one = pairs.groupBy("a", "b").agg(F.max("near").alias("near"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return one.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _descend(lists: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """One round: whoever shares a neighbour is compared, and each list takes the nearest."""

    def compare(batches):
        for group in _groups(batches, ["a"]):
            units = _matrix(group["unit"])
            yield _nearest(group["b"].to_numpy(), units @ units.T, k // 2)

    both = lists.unionByName(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "near"))
    near = _best(both, 2 * k).select("a", "b").unionByName(lists.select("a", F.col("a").alias("b")).distinct())
    met = near.join(vectors.select(F.col("id").alias("b"), F.col("unit")), "b")
    found = met.repartition("a").sortWithinPartitions("a").mapInArrow(compare, _PAIRS)
    return stored(_best(lists.unionByName(found), k), "lists")


def _audit(vectors: DataFrame, threshold: float) -> DataFrame:
    """All links ``(a, b)`` of ``AUDITED`` vectors, found by comparing them with every other."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toArrow()
    shared = vectors.sparkSession.sparkContext.broadcast(
        {x: (ids.column("id").to_numpy(), _matrix(ids.column("unit").combine_chunks()))
         for x in set(rows["label"].to_pylist()) for ids in [rows.filter(pa.array([y == x for y in rows["label"].to_pylist()]))]}
    )

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                names = np.array(part.column("label").to_pylist())
                for name in set(names.tolist()) & set(shared.value):
                    own = part.filter(pa.array(names == name))
                    ids, units = shared.value[name]
                    x, y = np.nonzero(units @ _matrix(own.column("unit")).T >= threshold + _SLACK)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(own.column("id").to_numpy()[y])], names=["a", "b"])

    return vectors.mapInArrow(run, "a bigint, b bigint").where("a <> b")


def _recall(audit: DataFrame, groups: DataFrame) -> float:
    """The share of an audited vector's links that ``groups`` join, where it is lowest.

    It is the mean over vectors with about as many links (up to twice), so that
    a large group, which has most of the links, can't hide what small ones lack.
    """
    name = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"c{end}"))
    joined = F.coalesce(F.col("ca") == F.col("cb"), F.lit(False)).cast("int")
    each = audit.join(name("a"), "a", "left").join(name("b"), "b", "left").groupBy("a").agg(
        F.floor(F.log2(F.count("*"))).alias("size"), F.avg(joined).alias("share")
    )
    worst = each.groupBy("size").agg(F.avg("share").alias("share")).agg(F.min("share")).first()[0]
    return 1.0 if worst is None else worst


def _count_links(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``(id, other, n)``: links of each vector in its group, counted by blocks in double precision.

    ``other`` is the smallest id connected to it within the two blocks that
    were compared, which is enough to tell what is connected over all blocks.
    """
    size = groups.groupBy("component").agg(F.ceil(F.count("*") / 1000).cast("int").alias("blocks"))
    placed = groups.join(size, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    spread = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "block", F.concat_ws(":", "component", F.least("block", "with"), F.greatest("block", "with")).alias("pair")
    )

    def run(batches):
        for group in _groups(batches, ["pair"]):
            ids, units, block = group["id"].to_numpy(), _matrix(group["unit"], np.float64), group["block"].to_numpy()
            linked = units @ units.T >= threshold
            np.fill_diagonal(linked, False)
            label = ids.copy()
            while True:
                least = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1))
                if (least == label).all():
                    break
                label = least
            # Links within a block are counted where the block meets itself.
            counted = linked if block.min() == block.max() else linked & (block[:, None] != block)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(label), pa.array(counted.sum(axis=1))], names=["id", "other", "n"])

    met = spread.join(vectors.select("id", "unit"), "id").repartition("pair").sortWithinPartitions("pair")
    return stored(met.mapInArrow(run, "id bigint, other bigint, n bigint"), "counts")


def link_vectors(
    vectors: DataFrame, threshold: float, key: str = "vec_id", vector: str = "embedding", label: str = "label", k: int = 10
) -> DataFrame:
    """``(id, n_links, component)`` of every vector; a component is named by its smallest id.

    Vectors are linked when their labels are equal and their cosine is at least
    ``threshold``. A vector that is null or zero, or holds a null or non-finite
    component, and one without a label have no links.
    """
    valid = _valid(vectors, key, vector, label)
    lists = stored(_best(_seeds(valid, k // 2, 0), k), "lists")
    audit = stored(_audit(valid, threshold), "audit")
    draw, found = 0, -1
    while True:
        lists = _descend(lists, valid, k)
        close = lists.where(F.col("near") >= threshold - _SLACK).select("a", "b")
        now = close.count()
        if now > found:
            found = now
            continue
        if _recall(audit, components(close)) >= RECALL:
            break
        k, draw, found = 2 * k, draw + 1, -1
        lists = stored(_best(lists.unionByName(_seeds(valid, k // 2, draw)), k), "lists")
    groups = stored(components(close.unionByName(audit)), "groups")
    counts = _count_links(valid, groups, threshold)
    linked = counts.groupBy("id").agg(F.sum("n").alias("n_links"))
    named = components(counts.select(F.col("id").alias("a"), F.col("other").alias("b")))
    ids = vectors.select(F.col(key).cast("bigint").alias("id"))
    return ids.join(linked, "id", "left").join(named, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
