"""The jobs of this package: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import (
    decontamination,
    importance_sampling,
    language_id,
    line_dedup,
    near_duplicates,
    ordinal_quality,
    phrase_mining,
    piece_sampling,
    substring_dedup,
    token_file,
    url_templates,
    vector_links,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model that never saw the held-out fifth of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    found = language_id.classify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sample_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as a sampled piece sequence, decode it and compare with the text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = piece_sampling.decode(piece_sampling.encode(docs))
    return decoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose two-word shingles agree to four fifths, and keep the first of each group."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), k=2, percent=80)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the first word of the match."""
    found = decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "first_word", "windows")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each without the lines that an earlier line of the corpus matches."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and list the records read back from them."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(archives, payload=False).select(
        F.col("id").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to",
    )


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files in key order, and sum up what is read back from them."""
    found = token_file.read_tokens(token_file.write_tokens(_table(spark, folder, "documents")))
    return found.withColumnRenamed("id", "doc_id")


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document as toxic (0), poor (1) or good (2), and keep those more likely good than not."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.col("quality") + 1)
    model = ordinal_quality.train(docs, labels.select("doc_id", grade.alias("grade")))
    found = ordinal_quality.grade(docs.select("doc_id", "text"), model)
    return found.select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("kept"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of the same label whose cosine is 0.93 or more, and keep the first of each group."""
    found = vector_links.link_vectors(_table(spark, folder, "embeddings"), threshold=0.93)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every 200-byte string that occurs more than once out of all documents, and sum up what is left."""
    found = substring_dedup.remove_repeated_strings(_table(spark, folder, "documents"), length=200)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrase_mining.mine_phrases(_table(spark, folder, "documents"))


# Hosts and paths whose pages are known to be wanted or not; the longest that fits decides.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules, and by the templates learnt from them where none fits."""
    found = url_templates.judge_urls(_table(spark, folder, "pages"), URL_RULES)
    return found.withColumnRenamed("id", "page_id")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark's texts, and draw a quarter of the longer ones."""
    found = importance_sampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
