"""Intermediate tables that are small next to the texts they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import checkpointed


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, in a few files of even size instead of one per task."""
    return checkpointed(df.hint("rebalance"), name)
