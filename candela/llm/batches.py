"""Add columns to a DataFrame with code that works on whole Arrow batches, and read small files for it."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candela.session import new_location

# Bytes of text worked on at once; bounds memory whatever the batch size.
SLICE_BYTES = 4 << 20
# The same for work that needs many values for each byte, such as a piece lattice.
SMALL_SLICE_BYTES = 1 << 19


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES``, so that what is made from them stays small too."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def give_back_memory() -> None:
    """Return freed memory to the system; Spark keeps a task's Python process for later tasks, and many may wait."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def add_columns(
    df: DataFrame, new: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], drop: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with the columns of the schema text ``new``, which ``compute`` makes from each batch.

    A column of ``df`` with the name of a new one is replaced. ``drop`` names
    columns that ``compute`` needs but the result does not.
    """
    fields = T.StructType.fromDDL(new).fields
    gone = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in (*kept, *fields)]

    def run(batches):
        for batch in parts(batches):
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *compute(batch)], names=names)
        give_back_memory()

    return df.mapInArrow(run, T.StructType([*kept, *fields]))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores behind it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A public vocabulary's file, from ``folder`` or else the one that TOKENIZER_DIR names.

    It is read here, on the driver, and its content travels with the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


_SPARING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": f"{SLICE_BYTES}b",
}


@contextmanager
def sparing(spark: SparkSession) -> Iterator[None]:
    """Spare disk and memory in the actions inside the block, for results that are kept elsewhere.

    Each frees its shuffle files as soon as it ends, and hands its Python tasks about ``SLICE_BYTES`` at a time.
    """
    before = {name: spark.conf.get(name, None) for name in _SPARING}
    for name, value in _SPARING.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _written(df: DataFrame, path: str) -> DataFrame:
    with sparing(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back, so that later steps don't repeat its work."""
    return _written(df, new_location(df.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``stored`` for tables that only the steps inside the block read; they are deleted when it ends."""
    paths = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        paths.append(new_location(spark, name))
        return _written(df, paths[-1])

    try:
        yield keep
    finally:
        for path in paths:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
