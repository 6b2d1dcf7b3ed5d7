"""Graded text quality by ordinal regression on hashed features.

One set of weights gives a text its score; ordered thresholds on the score
separate the grades (a cumulative-link model: the chance of a grade of at least
``k`` is the logistic function of the score less the k-th threshold). Features
are a text's distinct words and runs of punctuation, whether a word is repeated
at once, and whether words are in capitals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.batches import SLICE_BYTES, add_columns
from candela.llm.key_filter import may_be_in
from candela.llm.text import U64, byte_column, run_hashes, runs, slices, words

SLOTS = 1 << 18
_REPEATED, _CAPITALS = 0, 1
_MARK, _UPPER = np.zeros((2, 256), bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_UPPER[65:91] = True


@dataclass
class OrdinalModel:
    """A weight for each feature slot and a threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(column: pa.Array):
    """``(i, j, slots, first)`` for row ranges: each row's distinct feature slots and where they start."""
    data, offsets = byte_column(column)
    for i, j in slices(offsets, SLICE_BYTES):
        at = offsets[i : j + 1] - offsets[i]
        part = data[offsets[i] : offsets[j]]
        starts, _, hashes, first = words(part, at)
        row = np.repeat(np.arange(j - i), np.diff(first))
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
        marks = runs(_MARK[part], at)
        capitals, ends = runs(_UPPER[part], at)
        capitals = capitals[ends - capitals >= 4]
        owner = lambda places: np.searchsorted(at, places, "right") - 1
        slot = lambda h: (h % U64(SLOTS - 2)).astype(np.int64) + 2
        both = np.unique(np.concatenate([
            row * SLOTS + slot(hashes), owner(marks[0]) * SLOTS + slot(run_hashes(part, *marks) + U64(1)),
            row[again] * SLOTS + _REPEATED, owner(capitals) * SLOTS + _CAPITALS,
        ]))
        yield i, j, both % SLOTS, np.searchsorted(both, np.arange(j - i + 1) * SLOTS)


def fit(slots: np.ndarray, first: np.ndarray, grades: np.ndarray, rounds: int = 200, penalty: float = 1e-3) -> OrdinalModel:
    """Maximise the penalised likelihood of the grades by adaptive gradient steps."""
    top = int(grades.max(initial=0))
    weights, size = np.zeros(SLOTS), np.diff(first)
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)])
    cuts = -np.log(share / (1 - share + 1e-9) + 1e-9)
    row = np.repeat(np.arange(len(grades)), size)
    past_w, past_c = np.full(SLOTS, 1e-8), np.full(top, 1e-8)
    for _ in range(rounds if top else 0):
        score = np.bincount(row, weights[slots], minlength=len(grades))
        chance = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
        # P(grade = k) is the difference of neighbouring tails; its slope is the sum of their slopes' shares.
        tail = np.hstack([np.ones((len(grades), 1)), chance, np.zeros((len(grades), 1))])
        own = np.maximum(np.take_along_axis(tail, grades[:, None], 1) - np.take_along_axis(tail, grades[:, None] + 1, 1), 1e-9)
        slope = chance * (1 - chance) / own
        edge = np.where(np.arange(1, top + 1) == grades[:, None], slope, 0) - np.where(np.arange(1, top + 1) == grades[:, None] + 1, slope, 0)
        step_w = np.bincount(slots, edge.sum(axis=1)[row], minlength=SLOTS) / len(grades) - penalty * weights
        step_c = -edge.mean(axis=0)
        past_w += step_w**2
        past_c += step_c**2
        weights += 0.3 * step_w / np.sqrt(past_w)
        cuts = np.sort(cuts + 0.1 * step_c / np.sqrt(past_c))
    return OrdinalModel(weights, cuts)


def train(
    docs: DataFrame, grades: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade",
    max_rows: int = 20_000, least_texts: int = 10,
) -> OrdinalModel:
    """Fit the model to at most ``max_rows`` graded texts, those with the lowest hashed keys.

    ``grades`` has a grade from 0 for some keys; null grades are left out.
    Features of fewer than ``least_texts`` sampled texts get no weight. Without
    graded texts every text gets grade 0.
    """
    chosen = (
        grades.where(F.col(grade).isNotNull()).select(F.col(key).alias("_key"), F.col(grade).cast("int").alias("_grade"))
        .orderBy(F.xxhash64("_key"), "_key").limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    sample = texts.where(may_be_in(chosen, "_key", F.col("_key"))).join(chosen, "_key").orderBy("_key")

    def features(batches):
        for batch in batches:
            for i, j, slots, first in _features(batch.column("_text")):
                rows = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(slots.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("_grade").slice(i, j - i), rows], names=["grade", "slots"])

    rows = sample.select("_grade", "_text").mapInArrow(features, "grade int, slots array<int>").toArrow()
    slots = rows["slots"].combine_chunks().flatten().to_numpy()
    size = np.array([len(x) for x in rows["slots"]], np.int64)
    common = np.bincount(slots, minlength=SLOTS)[slots] >= least_texts
    row = np.repeat(np.arange(len(size)), size)[common]
    return fit(slots[common], np.searchsorted(row, np.arange(len(size) + 1)), rows["grade"].to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``top_probability``, the chance of the highest grade.

    A text without words, or null, is graded by the thresholds alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        weights, cuts = shared.value.weights, shared.value.thresholds
        score = np.zeros(batch.num_rows)
        for i, j, slots, first in _features(batch.column(text)):
            score[i:j] = np.diff(np.append(0, np.cumsum(weights[slots]))[first])
        chance = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -500, 500)))
        return [pa.array(chance.sum(axis=1)), pa.array(chance[:, -1] if len(cuts) else np.zeros(len(score)))]

    return add_columns(docs, "expected_grade double, top_probability double", compute)
