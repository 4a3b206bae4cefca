"""Exact quantiles that never gather a whole group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer,
which fails when one event class holds a third of all legs. Here a sketch only proposes limits
that cut each group into buckets; they are stored, so that every later step sees the same ones.
Exact counts per bucket then tell which bucket holds a wanted rank. That bucket is cut again until its
values are few, and only those are ranked. Poor limits make buckets uneven but never change the result.

The result equals linear interpolation between order statistics (position ``p * (n - 1)`` among
the sorted values), the definition numpy and DuckDB's ``quantile_cont`` use.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpointed

SKETCH_ACCURACY = 10_000
BUCKETS = 100
#: Most distinct values that one task ranks; a bucket with more is cut again.
RANKED_VALUES = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` treating nulls as equal, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _narrowed(values: DataFrame, ranks: DataFrame, keys: Sequence[str], accuracy: int) -> tuple[DataFrame, DataFrame]:
    """The part of each wanted bucket that holds the wanted ranks, as a bucket of its own, and the ranks in it.

    ``values`` has each distinct value ``x`` of the buckets and its count ``c``. In the new ranks ``c`` is
    the number of distinct values of their bucket, about a hundredth of what it was.
    """
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    limits = checkpointed(values.groupBy(*keys).agg(F.percentile_approx("x", shares, accuracy).alias("limits")), "bucket-limits")
    part = F.size(F.filter("limits", lambda limit: limit < F.col("x"))).alias("part")
    placed = null_safe_join(values, limits, keys).select(*keys, "x", "c", part)
    counts = placed.groupBy(*keys, "part").agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("values")).withColumn(
        "upto", F.sum("rows").over(Window.partitionBy(*keys).orderBy("part")))
    inside = (F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("rows"))
    groups, bucket = keys[:-1], (F.col("bucket") * BUCKETS + F.col("part")).alias("bucket")
    found = checkpointed(null_safe_join(ranks.drop("c"), counts, keys).where(inside).select(
        *groups, bucket, "i", "beyond", (F.col("rank") - F.col("upto") + F.col("rows")).alias("rank"), F.col("values").alias("c")), "wanted-ranks")
    return null_safe_join(placed.select(*groups, bucket, "x", "c"), found.select(*keys).distinct(), keys), found


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float | Callable[[Column], Column]],
    names: Sequence[str],
    group_cols: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group; nulls are ignored.

    Returns ``group_cols`` plus one column per name in ``names``, one row per group with at
    least one non-null value (null group keys form their own group). Instead of a share, ``probs`` may
    hold a function that turns the number of values into the wanted position among them, from 0.
    ``accuracy`` is that of the sketch behind the bucket limits and only affects speed.
    """
    if len(probs) != len(names):
        raise ValueError("probs and names must have the same length")
    g = list(group_cols)
    ungrouped = not g
    if ungrouped:
        # One constant group; its bracket table then has exactly len(probs) rows.
        df, g = df.withColumn("_all", F.lit(0)), ["_all"]
    vals = df.select(*g, F.col(value_col).alias("x")).where(F.col("x").isNotNull())
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    limits = checkpointed(vals.groupBy(*g).agg(F.percentile_approx("x", shares, accuracy).alias("limits")), "bucket-limits")
    bucket = F.size(F.filter("limits", lambda limit: limit < F.col("x"))).alias("bucket")
    placed = null_safe_join(vals, limits, g).select(*g, "x", bucket)

    # At most BUCKETS rows per group.
    own = Window.partitionBy(*g)
    counts = placed.groupBy(*g, "bucket").agg(F.count(F.lit(1)).alias("c")).withColumns({
        "n": F.sum("c").over(own), "upto": F.sum("c").over(own.orderBy("bucket"))})
    wanted = []
    for i, p in enumerate(probs):
        h = (p(F.col("n")) if callable(p) else F.lit(p) * (F.col("n") - 1)).cast("double")
        for step in (0, 1):
            rank = F.least(F.floor(h).cast("bigint") + 1 + step, F.col("n"))
            wanted.append(F.struct(F.lit(i).alias("i"), rank.alias("rank"), (h - F.floor(h)).alias("beyond")))
    ranks = checkpointed(counts.withColumn("bucket", F.col("bucket").cast("bigint")).select(*g, "bucket", "c", "upto", F.inline(F.array(*wanted))).where(
        (F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("c"))
    ).select(*g, "bucket", "i", "beyond", "c", (F.col("rank") - F.col("upto") + F.col("c")).alias("rank")), "wanted-ranks")

    keys = [*g, "bucket"]
    values = null_safe_join(placed, ranks.select(*keys).distinct(), keys).groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("c"))
    most, before = ranks.agg(F.max("c")).first()[0] or 0, math.inf
    while RANKED_VALUES < most < before:  # limits too poor to cut a bucket end the search for smaller ones
        values, ranks = _narrowed(checkpointed(values, "wanted-values"), ranks, keys, accuracy)
        most, before = ranks.agg(F.max("c")).first()[0], most
    values = values.withColumn("upto", F.sum("c").over(Window.partitionBy(*keys).orderBy("x")))
    picked = null_safe_join(values, ranks.drop("c"), keys).where(
        (F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("c")))
    # The two neighbours of the position, and how far it lies towards the upper one.
    low, high = F.min("x"), F.max("x")
    q = picked.groupBy(*g, "i").agg((low + F.when(high > low, (high - low) * F.max("beyond")).otherwise(0.0)).alias("q"))
    wide = q.groupBy(*g).agg(*[
        F.max(F.when(F.col("i") == i, F.col("q"))).alias(name) for i, name in enumerate(names)
    ])
    return wide.drop("_all") if ungrouped else wide
