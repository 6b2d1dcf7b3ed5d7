"""Token ids in binary files: blocks of ids turned into planes, each compressed on its own.

Layout of a file: the compressed planes of each block in turn, then an index
as JSON, its size as 8 bytes, and ``CTOK1``. The index lists each block's number
of ids and its planes' sizes, so a reader can go to any block. A byte plane
holds the same byte of every id of a block, a bit plane the same bit; high
planes of small ids are all zero and take almost no room.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm import shared_files
from candela.llm.batches import SLICE_BYTES, stored, vocabulary_file
from candela.llm.text import BYTE_VALUES, byte_column, distinct, gather, run_hashes, slices
from candela.session import new_location

BLOCK = 1 << 16
MAGIC = b"CTOK1"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte or bit planes of 32-bit ids, lowest first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        return [np.packbits(plane >> k & 1).tobytes() for plane in planes for k in range(8)]
    return [plane.tobytes() for plane in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids whose planes these are."""
    rows = np.zeros((4, n), np.uint8)
    for k, plane in enumerate(planes):
        if len(planes) == 4:
            rows[k] = np.frombuffer(plane, np.uint8)
        else:
            rows[k // 8] |= np.unpackbits(np.frombuffer(plane, np.uint8), count=n) << (k % 8)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class TokenWriter:
    """Writes ids to a stream in blocks of ``BLOCK``; documents may span blocks."""

    def __init__(self, stream: BinaryIO, bits: bool = False):
        self.stream, self.bits, self.rest = stream, bits, np.zeros(0, np.uint32)
        self.blocks: list[list[int]] = []
        self.packer = zstandard.ZstdCompressor(level=1)

    def write(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids.astype(np.uint32)])
        whole = len(self.rest) // BLOCK * BLOCK
        for k in range(0, whole, BLOCK):
            self._block(self.rest[k : k + BLOCK])
        self.rest = self.rest[whole:]

    def _block(self, ids: np.ndarray) -> None:
        planes = [self.packer.compress(p) for p in to_planes(ids, self.bits)]
        self.blocks.append([len(ids), *map(len, planes)])
        self.stream.write(b"".join(planes))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        index = json.dumps(self.blocks).encode()
        self.stream.write(index + struct.pack("<q", len(index)) + MAGIC)
        self.stream.close()


def read_blocks(file: pa.NativeFile) -> Iterator[np.ndarray]:
    """The ids of each block of a file that can be searched."""
    tail = 8 + len(MAGIC)
    file.seek(file.size() - tail)
    size, magic = struct.unpack("<q5s", file.read(tail))
    if magic != MAGIC:
        raise ValueError("not a token file")
    file.seek(file.size() - tail - size)
    blocks = json.loads(file.read(size))
    file.seek(0)
    unpacker = zstandard.ZstdDecompressor()
    for n, *sizes in blocks:
        yield from_planes([unpacker.decompress(file.read(k)) for k in sizes], n)


# A text is cut where the vocabulary's split pattern always does, whatever stands around: behind an ASCII letter
# that no letter follows, and before a space with a visible character behind it.
_LETTER, _FIRM, _SEEN = np.zeros((3, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FIRM[:128] = ~_LETTER[:128]
_SEEN[[*range(33, 127), *range(0xC3, 0xE0), *range(0xF0, 0xF5)]] = True


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, calling the library once for each distinct word.

    Words seen are remembered up to ``limit``; then the memory starts anew.
    """

    def __init__(self, content: bytes, limit: int = 1_000_000):
        self.tokenizer, self.limit = Tokenizer.from_str(content.decode()), limit
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys, self.ids, self.first = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.place = np.zeros(0, np.int64)

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(texts), 20_000):  # the library's own objects are large
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[k : k + 20_000], add_special_tokens=False)]
            sizes.append(np.array([len(x) for x in found], np.int64))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids, sizes = self._library(texts)
        if len(self.keys) + len(keys) > self.limit:
            self.keys, self.ids, self.first, self.place = self.keys[:0], self.ids[:0], self.first[:1], self.place[:0]
        place = np.append(self.place, len(self.first) - 1 + np.arange(len(keys)))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(sizes))
        self.ids = np.append(self.ids, ids)
        keys = np.append(self.keys, keys)
        order = np.argsort(keys)
        self.keys, self.place = keys[order], place[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the offsets of each text's ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = _LETTER[data[:-1]] & _FIRM[data[1:]]
        edge[1:-2] |= (data[1:-1] == 32) & _SEEN[data[2:]]
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        hashes = run_hashes(data, cuts[:-1], cuts[1:], BYTE_VALUES)
        holder, word = distinct(hashes)
        keys = hashes[holder]
        known = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool) if not len(self.keys) else self.keys[np.minimum(known, len(self.keys) - 1)] != keys
        if new.any():
            if len(self.keys) + new.sum() > self.limit:
                new[:] = True
            text, at = gather(data, cuts[:-1][holder[new]], cuts[1:][holder[new]])
            texts = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(text)])
            self._learn(keys[new], texts.to_pylist())
            known = np.searchsorted(self.keys, keys)
        entry = self.place[known][word]
        ids, at = gather(self.ids, self.first[entry], self.first[entry + 1])
        return ids, at[np.searchsorted(cuts, offsets)]

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(i, j, ids, offsets)`` for row ranges of a text column. A text that names a special token is encoded whole."""
        special = np.zeros(len(column), bool)
        for token in self.special:
            special |= pc.fill_null(pc.match_substring(column, token), False).to_numpy(zero_copy_only=False)
        data, offsets = byte_column(column)
        stops = np.unique(np.concatenate([[0, len(column)], np.flatnonzero(special), np.flatnonzero(special) + 1]))
        for a, b in zip(stops[:-1], stops[1:]):
            if special[a]:
                ids, sizes = self._library([column[int(a)].as_py()])
                yield a, b, ids, np.append(0, sizes)
                continue
            for i, j in slices(offsets[a : b + 1], SLICE_BYTES):
                at = offsets[a + i : a + j + 1]
                yield a + i, a + j, *self.encode(data[at[0] : at[-1]], at - at[0])


@lru_cache(maxsize=1)
def word_encoder(content: bytes) -> WordEncoder:
    """One encoder for each worker process, so that its memory of words lasts."""
    return WordEncoder(content)


def write_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", end_id: int = 2, bits: bool = False,
                 vocabulary: bytes | None = None) -> DataFrame:
    """Encode all texts, end each with ``end_id`` and write them in key order.

    Returns ``(path, first_id, ids, docs)``, one row a file: its smallest key,
    its number of ids, and each document's key and number of ids in order. A
    null text has only the end id. Only files of finished tasks are listed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or vocabulary_file("byte_bpe_50k.json"))
    folder = new_location(docs.sparkSession, "tokens")

    def write(batches):
        path, out = f"{folder}/{uuid.uuid4().hex}.tokens", None
        keys, counts = [], []
        for batch in batches:
            encoder = word_encoder(shared.value)
            out = out or TokenWriter(shared_files.create(path), bits)
            keys.append(batch.column("id").to_numpy())
            for i, j, ids, at in encoder.encode_column(batch.column("text")):
                ended = np.full(len(ids) + j - i, end_id, np.uint32)
                ended[np.arange(len(ids)) + np.repeat(np.arange(j - i), np.diff(at))] = ids
                out.write(ended)
                counts.append(np.diff(at) + 1)
        if out:
            out.close()
            keys, counts = np.concatenate(keys), np.concatenate(counts)
            listed = [{"id": int(k), "n": int(n)} for k, n in zip(keys, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array(keys[:1]), pa.array([int(counts.sum())]),
                 pa.array([listed], pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())])))],
                names=["path", "first_id", "ids", "docs"],
            )

    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    schema = "path string, first_id bigint, ids bigint, docs array<struct<id: bigint, n: bigint>>"
    return stored(ordered.mapInArrow(write, schema), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read the listed files: ``(id, start, n_tokens, ids_crc32)`` of each document.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the ids as little-endian 32-bit integers.
    """
    # One row a file: its place in the whole, from the counts of the files before it.
    sizes = files.select("path", "first_id", "ids").orderBy("first_id").collect()
    starts = dict(zip([r["path"] for r in sizes], np.cumsum([0, *(r["ids"] for r in sizes)]).tolist()))

    def run(batches):
        for batch in batches:
            for path, docs in zip(batch.column("path").to_pylist(), batch.column("docs")):
                ids, n = (docs.values.field(k).to_numpy() for k in ("id", "n"))
                ends = np.cumsum(n)
                crc, doc, at = np.zeros(len(ids), np.int64), 0, 0
                with shared_files.search(path) as file:
                    for block in read_blocks(file):
                        last = int(np.searchsorted(ends, at + len(block), "left"))
                        for k in range(doc, min(last, len(ids) - 1) + 1):
                            part = block[max(0, ends[k] - n[k] - at) : ends[k] - at]
                            crc[k] = zlib.crc32(part, int(crc[k]))
                        doc, at = last, at + len(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(starts[path] + ends - n), pa.array(n), pa.array(crc)],
                    names=["id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.select("path", "docs").repartition(max(1, len(sizes)), F.xxhash64("path"))
    return spread.mapInArrow(run, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
