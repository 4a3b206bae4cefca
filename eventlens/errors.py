"""Exceptions raised when inputs lack what the study needs."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataQualityError(ValueError):
    """An input table lacks columns or files the study needs."""


def require_all_files(missing: DataFrame, folder: str, what: str) -> None:
    """Fail when ``missing`` (column ``file_name``) has rows, with their number and the first names."""
    names = [row.file_name for row in missing.select("file_name").orderBy("file_name").limit(20).collect()]
    if names:
        raise DataQualityError(f"{missing.count()} {what} missing from {folder}, the first: {', '.join(names)}")
