"""SentencePiece encoding that samples a segmentation, and lossless decoding.

A forward pass sums the weights of all ways to write a text up to each place;
a backward walk then draws one of them in proportion to its weight. The draw is
seeded by the row's key, so a row always gets the same pieces, and another
``seed`` gives other segmentations of the same text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.batches import SMALL_SLICE_BYTES, add_columns, vocabulary_file
from candela.llm.lattice import Lattice, load_pieces
from candela.llm.text import U64, byte_column, gather, slices


def encode(
    docs: DataFrame, text: str = "text", key: str = "doc_id", out: str = "piece_ids",
    seed: int = 0, sharpness: float = 1.0, vocabulary: bytes | None = None,
) -> DataFrame:
    """Add ``out``, the piece ids of one sampled segmentation of each text.

    ``sharpness`` is the power of a piece's weight: larger values favour common
    pieces, 0 makes all segmentations equally likely. As the library does, a
    space is put before the text. A null text gives null, an empty one no ids.
    """
    vocabulary = vocabulary or vocabulary_file("piece_bpe_32k.model")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        pieces = load_pieces(vocabulary)
        weights = pieces.rank_weights()[:, None] ** sharpness
        texts = batch.column(text)
        data, offsets = byte_column(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise("", texts, " "))
        )
        seeds = batch.column("_seed").to_numpy().view(U64)
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for i, j in slices(offsets, SMALL_SLICE_BYTES):
            at = offsets[i : j + 1] - offsets[i]
            lattice = Lattice(data[offsets[i] : offsets[j]], at, pieces)
            found, first = lattice.sample(lattice.forward(weights)[1], seeds[i:j], at)
            ids.append(found)
            sizes.append(np.diff(first))
        bounds = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        return [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids)), mask=texts.is_null())]

    seeded = docs.withColumn("_seed", F.xxhash64(F.col(key), F.lit(seed)))
    return add_columns(seeded, f"`{out}` array<int>", compute, drop=("_seed",))


def decode(docs: DataFrame, ids: str = "piece_ids", out: str = "decoded", vocabulary: bytes | None = None) -> DataFrame:
    """Add ``out``, the text that the piece ids spell; null ids give null."""
    vocabulary = vocabulary or vocabulary_file("piece_bpe_32k.model")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        table, at = load_pieces(vocabulary).flat
        column = batch.column(ids)
        parts = []
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        for i, j in slices(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), SMALL_SLICE_BYTES // 4):
            rows, size = column.slice(i, j - i), sizes[i:j]
            flat = rows.flatten().to_numpy()
            data, offsets = gather(table, at[flat], at[flat + 1])
            bounds = offsets[np.concatenate([[0], np.cumsum(size)])]
            spelt = pa.Array.from_buffers(
                pa.large_string(), len(rows), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
            )
            spelt = pc.utf8_replace_slice(spelt, 0, 1, "")
            parts.append(pc.if_else(rows.is_null(), None, spelt).cast(pa.string()))
        return [pa.concat_arrays(parts) if parts else pa.array([], pa.string())]

    return add_columns(docs, f"`{out}` string", compute)
