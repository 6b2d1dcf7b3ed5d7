"""A training corpus from raw documents, in five stages.

Each stage takes a session, the documents that the stage before it kept, and the
folder of tables, and returns what is left. ``run`` applies them in turn and
writes each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import decontamination, language_id, line_dedup, near_duplicates, piece_sampling
from candela.llm.batches import passing_tables, stored
from candela.llm.key_filter import without


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a text in any language: null, empty, or without letters.

    Without a single labelled document no language can be learned; the same documents go then.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.classify(docs.select("text").where("text is not null"), model)
    unknown = stored(found.where(F.col("lang_pred") == language_id.UNKNOWN).select("text").distinct(), "no-language")
    return without(docs.where("text is not null"), "text", unknown)


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier one; a document of nothing but such lines goes."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles agree to four fifths."""
    found = near_duplicates.near_duplicates(docs, k=5, percent=80)
    return without(docs, "doc_id", stored(found.where("id <> component").select("id"), "copies"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, "doc_id", stored(leaks.select("id").distinct(), "leaks"))


def piece_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each document as sampled pieces, and check that they decode to its text.

    The pieces are written before they are decoded, so that a task has one Python process at a time, not two.
    """
    with passing_tables(spark) as keep:
        decoded = piece_sampling.decode(keep(piece_sampling.encode(docs.select("doc_id", "text")), "pieces"))
        lossless = F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
        return stored(decoded.select("doc_id", "piece_ids", lossless), "sequences")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", first_lines),
    ("near-duplicate documents", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", piece_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
