"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage works on what the one before it kept; the driver of the pipeline stores every result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.exact_dedup import exact_duplicates, without_spaces
from eventlens.llm.jobs import alternating_weights
from eventlens.llm.near_dedup import near_duplicates
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality_rules import judge_quality
from eventlens.llm.source_mix import mix_sources, word_count
from eventlens.session import checkpointed, stored_side


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row`` that no two rows share.

    It is the row's id. Rows whose id is null or repeats get numbers above all ids; only they are stored
    for that.
    """
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"), F.first("doc_id").alias("_odd"))
    odd = stored_side(counts.filter("doc_id IS NULL OR rows > 1").select("_odd"), "odd-ids")
    numbered = docs.withColumn("_row", F.col("doc_id").cast("long"))
    if odd.isEmpty():
        return numbered
    above = max(docs.agg(F.max("doc_id")).first()[0] or 0, 0) + 1
    is_odd = docs["doc_id"].eqNullSafe(odd["_odd"])
    apart = checkpointed(docs.join(odd, is_odd, "left_semi"), "odd-rows").withColumn("_row", F.monotonically_increasing_id() + above)
    apart = checkpointed(apart, "numbered-odd-rows")
    return numbered.join(odd, is_odd, "left_anti").unionByName(apart)


def _only_kept(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The numbered ``rows`` that ``judged`` keeps, without their numbers."""
    return rows.join(judged.filter("kept").select("_row"), "_row", "left_semi").drop("_row")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the base rule and the rules learned from ``labels`` accept."""
    rows = _numbered(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").join(rows.select("doc_id", "_row"), "doc_id")
    return _only_kept(rows, judge_quality(rows, labels, id_col="_row"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    rows = _numbered(docs)
    return _only_kept(rows, exact_duplicates(rows, id_col="_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    rows = _numbered(docs)
    return _only_kept(rows, near_duplicates(rows, id_col="_row"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, none, once or twice, each time whole."""
    rows = _numbered(docs)
    _, taken = mix_sources(rows, alternating_weights(docs), id_col="_row")
    times = taken.filter("taken > 0").select("_row", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    repeated = rows.join(times.filter("times > 0"), "_row").withColumn("_time", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 words."""
    return pack_documents(docs, word_count(F.col("text")), F.xxhash64(without_spaces(F.col("text"))))


STAGES = [
    ("drop low quality", drop_low_quality),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
