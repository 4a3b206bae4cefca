"""Index changes behind the legs: the latest version of each change, and who was a member when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(legs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One leg per index change, the one delivered last, with ``versions``, the legs it stands for.

    Legs are versions of one change when ticker, action and the day of the announcement agree. The
    workbook received last wins, then the larger ``delivery_id``, then the larger ``sheet_row``; a
    workbook that ``deliveries`` lacks counts as the earliest. The maximum is taken before the
    shuffle too, so a change pasted a million times costs one row per partition.
    """
    received = deliveries.groupBy("delivery_id").agg(F.max("received_at").alias("_received"))
    rest = [c for c in legs.columns if c not in ("delivery_id", "sheet_row", "ticker", "action")]
    newest = F.max(F.struct("_received", "delivery_id", "sheet_row", *rest)).alias("_leg")
    changes = (
        legs.join(received, "delivery_id", "left")
        .groupBy("ticker", "action", F.to_date("ann_date").alias("_day"))
        .agg(newest, F.count(F.lit(1)).alias("versions"))
    )
    kept = [F.col(c) if c in ("ticker", "action") else F.col(f"_leg.{c}") for c in legs.columns]
    return changes.select(*kept, "versions")


def index_membership(legs: DataFrame) -> DataFrame:
    """Each ticker's stays in the index: ``member_from`` up to but without ``member_until``.

    Legs apply by effective day, removals first. An addition during a stay and a removal outside one
    change nothing, except that a removal as a ticker's first leg ends a stay whose start is
    unknown (null). An open stay has no end. A ticker's rows are bounded by the days it has legs on.
    """
    steps = legs.select("ticker", F.to_date("eff_date").alias("day"), (F.col("action") == "add").alias("added")).distinct()
    in_order = Window.partitionBy("ticker").orderBy("day", "added")
    # After an addition the ticker is a member, after a removal it is not, whatever came before.
    turns = steps.withColumn("was_in", F.lag("added").over(in_order)).where(
        F.col("was_in").isNull() | (F.col("was_in") != F.col("added")))
    stays = turns.withColumn("next_day", F.lead("day").over(in_order)).where(F.col("added") | F.col("was_in").isNull())
    return stays.select(
        "ticker",
        F.when(F.col("added"), F.col("day")).alias("member_from"),
        F.when(F.col("added"), F.col("next_day")).otherwise(F.col("day")).alias("member_until"),
    )
