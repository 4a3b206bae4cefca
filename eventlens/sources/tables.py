"""Readers for the study's delivered tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ANNOUNCEMENTS = "announcements"
DAILY_BARS = "daily_bars"
DELIVERIES = "deliveries"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw announcement rows: one addition and one deletion per row, dates as cell text."""
    return read_table(spark, data_dir, ANNOUNCEMENTS)


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily bar lines with their file and line position."""
    return read_table(spark, data_dir, DAILY_BARS)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file: name, kind, sheet name and arrival time."""
    return read_table(spark, data_dir, DELIVERIES)
