"""Per-class statistics of excess returns and within-class outlier flags.

A *measurable* leg has a non-null excess return; every summary metric uses only those. Class
statistics are grouped aggregates with partial (map-side) aggregation, and the flags join the
few class rows back to the legs — never a window over a whole class, which would put a class
holding a third of all legs into one task. Each statistic reads its input several times (moments,
sketch, ranks), so the few columns it needs are stored once as a table in the shared folder and
the upstream plan (loading and pricing) runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.errors import DataQualityError
from eventlens.functions.returns import nan_to_null
from eventlens.operators.quantiles import exact_quantiles, null_safe_join
from eventlens.session import stored_side, checkpointed

DEFAULT_OUTLIER_THRESHOLD = 2.0


def measurable_legs(enriched: DataFrame) -> DataFrame:
    """Legs with a non-null excess return (NaN counts as missing)."""
    return enriched.withColumn("excess_return", nan_to_null("excess_return")).where(
        F.col("excess_return").isNotNull()
    )


def _optional_avg(df: DataFrame, c: str):
    if c in df.columns:
        return F.avg(nan_to_null(F.col(c).cast("double")))
    return F.lit(None).cast("double")


def class_summary(
    enriched: DataFrame,
    approximate_median: bool = False,
    accuracy: int = 10_000,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """One row per class with measurable legs, ordered by class.

    ``event_count``, ``mean_excess_return``, ``median_excess_return`` (exact and interpolated,
    or a sketch estimate with ``approximate_median``), ``win_rate`` (share strictly above 0),
    ``avg_holding_period_trading_days`` and ``avg_first_day_return`` (mean of non-null values;
    null when the column is absent). A null class forms its own row. ``extra_keys`` split each
    class further (they follow ``classification`` in the output and the ordering).
    """
    for c in ("classification", "excess_return", *extra_keys):
        if c not in enriched.columns:
            raise DataQualityError(f"enriched legs lack column {c} needed for the summary")
    keys = ["classification", *extra_keys]
    wanted = (*keys, "excess_return", "holding_period_trading_days", "first_day_return")
    needed = [c for c in wanted if c in enriched.columns]
    m = checkpointed(measurable_legs(enriched).select(*needed), "measurable-legs")
    metrics = [
        F.count(F.lit(1)).alias("event_count"),
        F.avg("excess_return").alias("mean_excess_return"),
        F.avg(F.when(F.col("excess_return") > 0, 1.0).otherwise(0.0)).alias("win_rate"),
        _optional_avg(m, "holding_period_trading_days").alias("avg_holding_period_trading_days"),
        _optional_avg(m, "first_day_return").alias("avg_first_day_return"),
    ]
    if approximate_median:
        metrics.append(F.percentile_approx("excess_return", 0.5, accuracy).alias("median_excess_return"))
        agg = m.groupBy(*keys).agg(*metrics)
    else:
        agg = m.groupBy(*keys).agg(*metrics)
        med = exact_quantiles(m, "excess_return", [0.5], ["median_excess_return"], keys)
        agg = null_safe_join(agg, med, keys, "left")
    return agg.select(
        *keys,
        F.col("event_count").cast("bigint").alias("event_count"),
        "mean_excess_return",
        "median_excess_return",
        "win_rate",
        "avg_holding_period_trading_days",
        "avg_first_day_return",
    ).orderBy(*[F.asc_nulls_first(k) for k in keys])


def class_moments(enriched: DataFrame) -> DataFrame:
    """Per non-null class: measurable count, mean and sample deviation of excess return."""
    return (
        measurable_legs(enriched)
        .where(F.col("classification").isNotNull())
        .groupBy("classification")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("excess_return").alias("_mean"),
            F.stddev_samp("excess_return").alias("_std"),
        )
    )


def flag_outliers(enriched: DataFrame, threshold: float = DEFAULT_OUTLIER_THRESHOLD) -> DataFrame:
    """Append ``is_outlier``: ``|z| > threshold`` within the leg's class; never null.

    ``z = (x - mean) / s`` with the class's sample deviation ``s`` over its measurable legs,
    the scored leg included; ``z = 0`` when ``s = 0``; no z for a one-leg class. Legs without an
    excess return or without a class are never flagged. A threshold of 0 is honoured; a
    negative one is rejected. Without the two input columns every leg is false.
    """
    if threshold is None or threshold < 0:
        raise ValueError(f"outlier threshold must be non-negative, got {threshold!r}")
    if "classification" not in enriched.columns or "excess_return" not in enriched.columns:
        return enriched.withColumn("is_outlier", F.lit(False))
    enriched = checkpointed(enriched, "legs-to-flag")
    # One row per class: stored, and broadcast while small, so a class holding a third of all legs
    # is never gathered into one join task.
    moments = stored_side(class_moments(enriched))
    joined = enriched.join(moments, "classification", "left")
    x = nan_to_null("excess_return")
    z = F.when(F.col("_std") == 0, F.lit(0.0)).otherwise((x - F.col("_mean")) / F.col("_std"))
    flag = F.coalesce(F.abs(z) > F.lit(float(threshold)), F.lit(False))
    return joined.select(*enriched.columns, flag.alias("is_outlier"))


def outlier_counts(flagged: DataFrame) -> DataFrame:
    """Per non-null class with measurable legs: measurable legs, outliers and their share."""
    return (
        measurable_legs(flagged)
        .where(F.col("classification").isNotNull())
        .groupBy("classification")
        .agg(
            F.count(F.lit(1)).alias("measurable_legs"),
            F.count_if("is_outlier").alias("outliers"),
        )
        .select(
            "classification", "measurable_legs", "outliers",
            (F.col("outliers") / F.col("measurable_legs")).alias("share_outliers"),
        )
        .orderBy("classification")
    )


def class_counts(classified: DataFrame) -> DataFrame:
    """Legs per non-null class label, measurable or not, ordered by label."""
    return (
        classified.where(F.col("classification").isNotNull())
        .groupBy("classification")
        .agg(F.count(F.lit(1)).alias("legs"))
        .orderBy("classification")
    )


def return_distribution(enriched: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of excess return.

    One row; quartiles interpolate linearly between order statistics. All statistics are null
    when there is no measurable leg, and ``std`` is null for a single one.
    """
    m = checkpointed(measurable_legs(enriched).select("excess_return"), "measurable-returns")
    moments = m.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("excess_return").alias("mean"),
        F.stddev_samp("excess_return").alias("std"),
        F.min("excess_return").alias("min"),
        F.max("excess_return").alias("max"),
    )
    quartiles = exact_quantiles(m, "excess_return", [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    # Two single-row results (the quartiles row is absent without values) are merged by a union
    # and a global aggregate: each column is non-null in at most one of the rows.
    columns = ["n", "mean", "std", "min", "q25", "median", "q75", "max"]
    types = {"n": "bigint"}

    def padded(df):
        return df.select(*[
            F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, "double")).alias(c) for c in columns
        ])

    merged = padded(moments).unionByName(padded(quartiles))
    return merged.agg(*[F.max(c).alias(c) for c in columns])


def return_quartiles_approx(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles of excess return with exact count, min and max (one row)."""
    m = measurable_legs(enriched)
    q = F.percentile_approx("excess_return", [0.25, 0.5, 0.75], accuracy)
    return m.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("excess_return").alias("min"),
        q.alias("_q"),
        F.max("excess_return").alias("max"),
    ).select(
        "n", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
        "max",
    )
