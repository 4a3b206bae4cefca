"""The corpus jobs: each reads a table of ``data_dir`` and returns the result per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.exact_dedup import exact_duplicates, without_spaces
from eventlens.llm.line_dedup import without_shared_lines
from eventlens.llm.near_dedup import near_duplicates
from eventlens.llm.nearest_vectors import nearest_vectors
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality_rules import judge_quality
from eventlens.llm.repeated_passages import without_repeated_passages
from eventlens.llm.source_mix import mix_sources, word_count
from eventlens.llm.token_files import read_tokens, write_tokens
from eventlens.llm.toxicity import score_toxicity, train
from eventlens.llm.warc import read_warc, write_warc
from eventlens.session import fresh_folder


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte passages that occur elsewhere."""
    found = without_repeated_passages(_documents(spark, data_dir), window=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the smallest id of each stays."""
    return near_duplicates(_documents(spark, data_dir), width=3, percent=85)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts match without white space, and the one of each that stays."""
    return exact_duplicates(_documents(spark, data_dir))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents have."""
    found = without_shared_lines(_documents(spark, data_dir), least_docs=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the base rule and the learned rules accept it."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_quality(_documents(spark, data_dir), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def alternating_weights(docs: DataFrame) -> DataFrame:
    """A weight for each source of ``docs``: 3, 1, 2 and again, in the order of the names, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().select("source", F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes that is half as large again as the corpus."""
    docs = _documents(spark, data_dir)
    _, taken = mix_sources(docs, alternating_weights(docs))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; labels of a fifth of the documents are held out for tests."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "examples", "cosines")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of web archives that hold all pages, each repeated payload once."""
    folder = fresh_folder(spark, "warc")
    archives = write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_warc(spark, archives, folder, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in files that hold the whole corpus in order."""
    folder = fresh_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_tokens(_documents(spark, data_dir), folder, tokenizer, end_id=1, by_word=True)
    return read_tokens(shards, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 words that hold all documents, copies of a text apart from each other.

    Texts that differ in more than white space are not copies and may share a sequence.
    """
    return pack_documents(_documents(spark, data_dir), word_count(F.col("text")), F.xxhash64(without_spaces(F.col("text"))))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every 20th vector."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
