"""Read delivered daily-bar files (Parquet, dates as nanosecond timestamps) into raw bar lines.

Spark's Parquet reader stores microseconds and refuses nanosecond timestamps unless asked to read
them as raw longs, which this reader does; the longs are turned into zone-less timestamps with
floor division, so nothing shifts with the session time zone. Each line keeps its file (through
the deliveries table) and its 0-based position in the file, taken from the reader's
``_metadata.row_index``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.errors import require_all_files
from eventlens.operators.bars import check_bar_columns
from eventlens.session import checkpointed, stored_side

log = logging.getLogger(__name__)

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def nanos_to_timestamp_ntz(nanos: Column) -> Column:
    """Nanoseconds since the epoch to ``timestamp_ntz`` (floored to the microsecond)."""
    # Exact integer arithmetic: a double cannot hold today's nanosecond counts exactly.
    whole = (nanos - F.pmod(nanos, F.lit(1000))).cast("decimal(38,0)")
    micros = (whole / F.lit(1000)).cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def _read_lines(spark: SparkSession, folder: str, mapping: Mapping[str, str]) -> DataFrame:
    """Lines of all files in ``folder``, with their file and place, in the columns of ``mapping`` that they have."""
    before = spark.conf.get(NANOS_AS_LONG, None)
    spark.conf.set(NANOS_AS_LONG, "true")
    try:
        raw = spark.read.parquet(folder)
        check_bar_columns(raw.columns, mapping)
        dates = next(c for c in raw.columns if mapping.get(c, c) == "date")
        stored_as_nanos = dict(raw.dtypes)[dates] == "bigint"
        values = {dates: nanos_to_timestamp_ntz(F.col(dates)) if stored_as_nanos else F.col(dates).cast("timestamp_ntz")}
        values |= {c: F.col(c).cast("bigint") for c in raw.columns if mapping.get(c) == "volume"}
        lines = raw.select(
            # Spark gives the name percent-encoded, but leaves a plus sign as it is.
            F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
            F.col("_metadata.row_index").alias("row_in_file"),
            *(values.get(c, F.col(c)).alias(c) for c in raw.columns if c in mapping or c == dates))
        # The setting holds when lines are read, so they are read now and the session is left as it was.
        return checkpointed(lines, "bar-lines") if stored_as_nanos else lines
    finally:
        if before is None:
            spark.conf.unset(NANOS_AS_LONG)
        else:
            spark.conf.set(NANOS_AS_LONG, before)


def read_bar_files(spark: SparkSession, folder: str, deliveries: DataFrame, column_map: Mapping[str, str] | None = None) -> DataFrame:
    """Raw bar lines with ``delivery_id`` and ``row_in_file``, in the files' own column names.

    Every Parquet file in ``folder`` is read; ``delivery_id`` comes from the file name through
    ``deliveries`` (rows of kind ``bars``). ``column_map`` gives the files' names for date, symbol,
    open, close and volume, as :func:`~eventlens.operators.bars.load_bars` takes it; other columns are
    not read. Null dates and symbols, NaN, zero and negative prices are kept as they are. Fails when no
    mapped column, no date or no symbol is there, and when a listed bar file is missing; warns of files
    that no delivery lists.
    """
    mapping = dict(S.DEFAULT_BARS_COLUMN_MAP if column_map is None else column_map)
    listed = deliveries.where(F.col("kind") == "bars").select("delivery_id", "file_name")
    # A listing without file contents: the check reads no bar lines.
    found = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
        .select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"))
    )
    require_all_files(listed.join(found, "file_name", "left_anti"), folder, "bar files")
    unlisted = found.join(listed, "file_name", "left_anti")
    if count := unlisted.count():
        log.warning("%s bar files in %s match no delivery and are left out, among them %s", count, folder, unlisted.first().file_name)
    lines = _read_lines(spark, folder, mapping)
    # The file list is stored and, being small, broadcast, so bar lines are not shuffled to be tagged.
    return lines.join(stored_side(listed), "file_name").select("delivery_id", *(c for c in lines.columns if c != "file_name"))
