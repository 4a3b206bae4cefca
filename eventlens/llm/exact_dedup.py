"""Exact duplicates by sorting the normalised texts, so that equal ones lie side by side.

Sampled splitters deal the texts out by range: by their first characters, then by a hash, which
keeps splitters short and spreads texts that begin alike. Inside a range Spark's external sort
places equal texts next to each other and each is compared in full with its neighbour. Contents
that make up a large share of the table are spread over many ranges and their survivors compared
once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.stored import stored

#: A content with more than this share of all rows counts as frequent, so there are at most as many as 1 / share.
FREQUENT_SHARE = 1 / 500
SPREAD = 64
_PREFIX = 32


def without_spaces(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they match without white space; null counts as empty. Of equal texts the
    one with the most characters stays, then the smallest id; a null id comes last. Of rows equal
    in all that, one stays. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit(""))).alias("chars"),
        without_spaces(F.col(text_col)).alias("content")).withColumn("hash", F.xxhash64("content"))
    hashes = rows.groupBy("hash").count()
    least = hashes.agg((F.sum("count") * FREQUENT_SHARE).alias("least"))
    # At most 1 / FREQUENT_SHARE rows pass, whatever the size of the table.
    frequent = hashes.join(F.broadcast(least), F.col("count") > F.greatest("least", F.lit(SPREAD))).select("hash", F.lit(True).alias("frequent"))
    dealt = rows.join(F.broadcast(frequent), "hash", "left").withColumn(
        "part", F.when(F.col("frequent"), F.pmod(F.xxhash64("id", "chars"), F.lit(SPREAD))).otherwise(0))

    place = [F.substring("content", 1, _PREFIX).alias("prefix"), "hash", "part"]
    ranged = dealt.select("*", place[0]).repartitionByRange("prefix", "hash", "part")
    equal = Window.partitionBy("prefix", "hash", "part", "content")
    best_first = equal.orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    sorted_ = ranged.select(
        "id", "hash", "part", "frequent", "content", "chars",
        F.row_number().over(best_first).alias("place"),
        F.first("id").over(best_first).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"))
    found = stored(sorted_.select(
        "id", "part", "place", "keep_id", "group_size", "frequent", F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("frequent") & (F.col("place") == 1), F.struct("content", "chars")).alias("survivor")), "equal-texts")

    # Survivors of the parts of frequent contents: at most SPREAD / FREQUENT_SHARE rows.
    again = Window.partitionBy("survivor.content")
    best_again = again.orderBy(F.desc("survivor.chars"), F.asc_nulls_last("keep_id"), "part")
    merged = found.filter("survivor IS NOT NULL").select(
        "text_sha256", "part",
        F.first("keep_id").over(best_again).alias("all_keep_id"), F.sum("group_size").over(again).alias("all_size"),
        (F.row_number().over(best_again) == 1).alias("best"))
    return found.join(F.broadcast(merged), ["text_sha256", "part"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("frequent"), F.col("all_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.coalesce("best", F.lit(True))).alias("kept"), "text_sha256")
