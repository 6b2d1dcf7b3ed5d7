"""Language identification by unigram piece models, summed over every segmentation.

Each language has a probability for every piece of a fixed public vocabulary.
A text's likelihood in a language is the sum over all ways to write it with
pieces, which a forward pass over the piece lattice gives without listing
them. The language with the highest likelihood wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.batches import SMALL_SLICE_BYTES, add_columns, give_back_memory, vocabulary_file
from candela.llm.lattice import Lattice, load_pieces
from candela.llm.text import U64, byte_column, slices
from candela.session import new_location

UNKNOWN = "und"
_SMOOTHING = 0.05


@dataclass
class LanguageModel:
    """Languages and their piece probabilities, one column a language."""

    vocabulary: bytes
    languages: list[str]
    weights: np.ndarray


def _sample(docs: DataFrame, key: str, lang: str, per_language: int) -> Column:
    """A condition that keeps the ``per_language`` rows of each language with the lowest hashed keys.

    Only keys and languages are read to set the cut-offs, one a language.
    Hashes spread evenly, so a language's size tells below which one some twice as many rows as needed lie;
    only these are ranked, however large the language is.
    """
    place = F.xxhash64(F.col(key))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), place.alias("place"))
    near = F.lit(False)
    for name, n in labelled.groupBy("lang").agg(F.count("*")).collect():
        bound = (1 << 64) * min(n, 2 * per_language + 100) // n - (1 << 63) - 1
        near = near | ((F.col("lang") == name) & (F.col("place") <= bound))
    cuts = (
        labelled.where(near).withColumn("rank", rank).where(F.col("rank") <= per_language)
        .groupBy("lang").agg(F.max("place").alias("cut")).collect()
    )
    chosen = F.lit(False)
    for row in cuts:
        chosen = chosen | ((F.col(lang) == row["lang"]) & (place <= row["cut"]))
    return chosen


def train(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    per_language: int = 1500, rounds: int = 3, vocabulary: bytes | None = None,
) -> LanguageModel:
    """Learn piece probabilities from at most ``per_language`` labelled texts of each language.

    Each round draws a segmentation of every text under the current
    probabilities and counts its pieces (stochastic expectation-maximisation).
    Rows without a text or language are left out; a table without any gives a
    model without languages, which calls every text unknown.
    """
    vocabulary = vocabulary or vocabulary_file("piece_bpe_32k.model")
    spark = docs.sparkSession
    path = new_location(spark, "language-sample")
    labelled = docs.where(F.col(text).isNotNull())
    labelled.where(_sample(labelled, key, lang, per_language)).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(key)).alias("seed")
    ).repartition(8 * spark.sparkContext.defaultParallelism).write.parquet(path)
    sample = spark.read.parquet(path)
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    pieces = load_pieces(vocabulary)
    weights = np.repeat(pieces.rank_weights()[:, None], max(1, len(languages)), axis=1)
    for turn in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(weights)

        def count(batches, shared=shared, turn=turn):
            pieces = load_pieces(vocabulary)
            for batch in batches:
                labels = np.asarray(batch.column("lang").to_pylist(), object)
                for k, name in enumerate(languages):
                    rows = batch.filter(pa.array(labels == name))
                    data, offsets = byte_column(rows.column("text"))
                    seeds = rows.column("seed").to_numpy().view(U64) + U64(turn)
                    seen = np.zeros(len(pieces.pieces), np.int64)
                    for i, j in slices(offsets, SMALL_SLICE_BYTES):
                        at = offsets[i : j + 1] - offsets[i]
                        lattice = Lattice(data[offsets[i] : offsets[j]], at, pieces)
                        _, share = lattice.forward(shared.value[:, k : k + 1])
                        ids, _ = lattice.sample(share, seeds[i:j], at)
                        seen += np.bincount(ids, minlength=len(seen))
                    found = np.flatnonzero(seen)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), k, np.int32)), pa.array(found.astype(np.int32)), pa.array(seen[found])],
                        names=["language", "piece", "n"],
                    )
            give_back_memory()

        counts = (
            sample.mapInArrow(count, "language int, piece int, n bigint")
            .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
        )
        weights = np.full(weights.shape, _SMOOTHING)
        weights[counts["piece"], counts["language"]] += counts["n"]
        weights /= weights.sum(axis=0)
    return LanguageModel(vocabulary, languages, weights)


def classify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the best language in the sum of all likelihoods.

    A null text, or one without any letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    vocabulary, languages = model.vocabulary, model.languages

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        pieces = load_pieces(vocabulary)
        data, offsets = byte_column(batch.column(text))
        total = np.zeros((batch.num_rows, max(1, len(languages))))
        for i, j in slices(offsets, SMALL_SLICE_BYTES):
            at = offsets[i : j + 1] - offsets[i]
            lattice = Lattice(data[offsets[i] : offsets[j]], at, pieces)
            if len(lattice.unit_of):
                log, _ = lattice.forward(shared.value)
                first = np.searchsorted(lattice.starts, at)
                full = np.flatnonzero(np.diff(first))
                total[i + full] = np.add.reduceat(log[lattice.unit_of], first[full])
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [pa.array(np.array(languages or [UNKNOWN], object)[best], pa.string()), pa.array(share)]

    named = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    return add_columns(docs, "lang_pred string, score double", compute).withColumns(
        {
            "lang_pred": F.when(named, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(named, F.col("score")).otherwise(0.0),
        }
    )
