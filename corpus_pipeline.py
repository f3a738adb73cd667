"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept. All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.byte_bpe import checked_encoder
from almacen.llm.mixing import mix_documents
from almacen.llm.near_duplicates import near_duplicate_classes
from almacen.llm.repeated_text import remove_repeats
from almacen.llm.toxicity import THRESHOLD, fit_examples, is_held_out, toxicity
from almacen.session import new_run_dir

MIN_REPEAT_WORDS = 51
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    """Texts are long: at Spark's default of 10,000 rows a batch, each worker process would hold many megabytes several times."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def _free(docs: DataFrame, name: str) -> str:
    """A column name that docs doesn't have."""
    while name in docs.columns:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """docs with a key that only equal rows share, whatever ids are missing or repeated, and the key's name."""
    key = _free(docs, "row_key")
    return docs.withColumn(key, F.xxhash64(*docs.columns)), key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; examples come from the labels table."""
    _small_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    index = fit_examples(docs, labels.where(~is_held_out()))
    return docs.where(toxicity(index, docs)("text")["score"] < THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies, and every document without one; of equal rows one stays."""
    _small_batches(spark)
    keyed, key = _keyed(docs)
    classes = near_duplicate_classes(keyed, id_column=key)
    first = classes.where("doc_id = class_id").select(F.col("doc_id").alias(key))
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words, or of 400 bytes, that occur more than once.

    A character cut in two is marked as broken.
    """
    _small_batches(spark)
    cleaned = remove_repeats(docs, min_words=MIN_REPEAT_WORDS)
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    length = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumns({"text": text, "n_chars": length}).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, or up to three times."""
    keyed, key = _keyed(docs)
    copies, copy = _free(docs, "copies"), _free(docs, "copy")
    taken = mix_documents(keyed, id_column=key).groupBy(F.col("doc_id").alias(key)).agg(F.sum("copies").cast("int").alias(copies)).where(F.col(copies) > 0)
    rows = keyed.dropDuplicates([key]).join(taken, key)
    return rows.select(*docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(copy)).drop(copy)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as token ids; round_trip says whether they decode to the very text."""
    _small_batches(spark)
    encoded = docs.select("doc_id", "lang", "source", checked_encoder(spark)("text").alias("encoded"))
    return encoded.select("doc_id", "lang", "source", F.size("encoded.token_ids").alias("n_tokens"), "encoded.token_ids", "encoded.round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_by_source),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
