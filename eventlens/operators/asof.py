"""As-of lookups of event times against each symbol's own trading calendar.

For a probe time ``t`` on a symbol, the *forward* match is the first bar strictly after ``t``
(the entry bar of a window announced at ``t``) and the *backward* match is the last bar on or
before ``t`` (the exit bar of a window effective at ``t``). Both are found however far away the
bar is, and ``rows_through`` counts the bar lines at or before ``t``, so the lines inside any
window are a difference of two counts.

Spark has no as-of join, and an inequality join would pair every probe with its symbol's whole
history. Instead this is one sort-based sweep: collapsed bars and probes are unioned, partitioned
by symbol and scanned in time order with running window frames (O(n) per partition). Only the probes
and the bars right behind one are then scanned backwards, so a long calendar is put in order once.
Bars sort before probes at equal times, which makes the backward match inclusive and the forward
match strict. Because bars are collapsed to one row per (symbol, timestamp) first and probes are
deduplicated, a partition holds one symbol's calendar plus its distinct probe times, however many
bar files or repeated legs mention that symbol.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_FIELDS = ("date", "open", "close")


def sweep(collapsed: DataFrame, probes: DataFrame, bar_fields: Sequence[str] = BAR_FIELDS) -> DataFrame:
    """Attach forward and backward bar matches to each probe row.

    ``collapsed`` has ``symbol, date, open, close, bar_rows`` (one row per symbol and
    timestamp). ``probes`` has ``symbol`` and ``t`` plus any payload columns, which are kept.
    Returns the probe rows with ``next_bar`` (struct date/open/close of the first bar with
    ``date > t``), ``prev_bar`` (the last bar with ``date <= t``) and ``rows_through`` (bar lines
    with ``date <= t``); the structs are null when no such bar exists. ``bar_fields`` may add columns of
    ``collapsed`` to them.
    """
    payload = [c for c in probes.columns if c not in ("symbol", "t")]
    bar_struct = F.struct(*[F.col(c) for c in bar_fields])
    bar_rows = collapsed.select(
        "symbol",
        F.col("date").alias("t"),
        F.lit(0).alias("is_probe"),
        bar_struct.alias("bar"),
        F.col("bar_rows").cast("bigint").alias("bar_rows"),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in payload],
    )
    probe_rows = probes.select(
        "symbol",
        "t",
        F.lit(1).alias("is_probe"),
        F.lit(None).cast(bar_rows.schema["bar"].dataType).alias("bar"),
        F.lit(0).cast("bigint").alias("bar_rows"),
        *payload,
    )
    both = bar_rows.unionByName(probe_rows)
    in_order = Window.partitionBy("symbol").orderBy(F.col("t").asc(), F.col("is_probe").asc())
    upward = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    downward = (
        Window.partitionBy("symbol")
        .orderBy(F.col("t").desc(), F.col("is_probe").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = both.select(
        "symbol",
        "t",
        "is_probe",
        *payload,
        "bar",
        F.last("bar", ignorenulls=True).over(upward).alias("prev_bar"),
        F.sum("bar_rows").over(upward).alias("rows_through"),
        F.lag("is_probe").over(in_order).alias("_behind_probe"),
    )
    # The next bar of a probe is the first one behind it or behind the probes that follow it.
    near = scanned.where((F.col("is_probe") == 1) | (F.col("_behind_probe") == 1))
    found = near.withColumn("next_bar", F.last("bar", ignorenulls=True).over(downward))
    return found.where(F.col("is_probe") == 1).select("symbol", "t", *payload, "prev_bar", "rows_through", "next_bar")


def _legs_points(legs: DataFrame, time_col: str) -> DataFrame:
    return (
        legs.where(F.col("ticker").isNotNull() & F.col(time_col).isNotNull())
        .select(F.col("ticker").alias("symbol"), F.col(time_col).alias("t"))
        .distinct()
    )


def asof_entry(legs: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Per leg: the first bar of its ticker strictly after ``ann_date`` and that bar's open.

    ``collapsed`` is the output of ``collapse_bars``. The effective date plays no part; legs
    whose ticker has no later bar get nulls.
    """
    found = sweep(collapsed, _legs_points(legs, "ann_date")).select(
        F.col("symbol").alias("ticker"),
        F.col("t").alias("ann_date"),
        F.col("next_bar.date").alias("entry_date"),
        F.col("next_bar.open").alias("entry_open"),
    )
    return legs.join(found, ["ticker", "ann_date"], "left")


def asof_exit(legs: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Per leg: the last bar of its ticker on or before ``eff_date`` and that bar's close."""
    found = sweep(collapsed, _legs_points(legs, "eff_date")).select(
        F.col("symbol").alias("ticker"),
        F.col("t").alias("eff_date"),
        F.col("prev_bar.date").alias("exit_date"),
        F.col("prev_bar.close").alias("exit_close"),
    )
    return legs.join(found, ["ticker", "eff_date"], "left")
