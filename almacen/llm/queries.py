"""The operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm import byte_bpe, chat_snapshots, collocations, mixing, near_duplicates, nearest_vectors, repeated_text, repetition, toxicity, warc_chunks


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its words, symbols and repeated stretches."""
    return repetition.quality_verdicts(_table(spark, data_dir, "documents"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and back, as lengths and digests."""
    return byte_bpe.token_digests(byte_bpe.encode_documents(_table(spark, data_dir, "documents")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.taken_words(mixing.mix_documents(_table(spark, data_dir, "documents")))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not the beginning of a longer one."""
    return chat_snapshots.format_conversations(_table(spark, data_dir, "conversations"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back, and list their records."""
    return warc_chunks.archive_pages(_table(spark, data_dir, "pages"), url_column="url").withColumnRenamed("record_id", "page_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the labelled examples that speak for it."""
    return toxicity.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    cleaned = repeated_text.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together rather than apart."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
