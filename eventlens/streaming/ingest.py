"""Structured Streaming forms of loading: legs, bars and the rejected-row audit.

Each stream reads delivered files (Parquet with the raw table's columns) from a landing folder
as they arrive and appends to a table. Writes go through ``foreachBatch`` into a partition named
after the micro-batch, with dynamic partition overwrite: a batch replayed after a stop replaces
its own partition, so with the stream's checkpoint every row lands exactly once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens import schemas as S
from eventlens.operators.bars import check_bar_columns, load_bars
from eventlens.operators.events import check_event_columns, load_events, rejected_rows, typed

log = logging.getLogger(__name__)


def read_landing(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id=<id>``, replacing it if replayed."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table)
    )


def read_stream_table(spark: SparkSession, table: str, schema) -> DataFrame:
    """A table written by these streams, without its batch partition column."""
    return typed(spark.read.parquet(table), schema)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_legs_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Turn arriving announcement rows into legs, appended to ``table``.

    Each batch is validated, date-parsed and split exactly as ``load_events``; rows with bad
    dates and legs with blank tickers never reach the table, and each batch's rejections are
    logged.
    """
    check_event_columns([f.name for f in S.ANNOUNCEMENTS_SCHEMA.fields])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(load_events(batch), table, batch_id)
        totals = rejected_rows(batch).agg(
            F.sum("bad_date_rows").alias("bad"), F.sum("blank_ticker_legs").alias("blank")
        ).first()
        log.info(
            "batch %s: %s rows dropped for bad dates, %s blank-ticker legs",
            batch_id, totals["bad"], totals["blank"],
        )

    return _start(read_landing(spark, landing, S.ANNOUNCEMENTS_SCHEMA), handle, checkpoint, available_now)


def start_bars_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean arriving bar lines as ``load_bars`` does and append them to ``table``."""
    check_bar_columns([f.name for f in S.RAW_BARS_SCHEMA.fields])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(load_bars(batch).select(*[f.name for f in S.BARS_SCHEMA.fields]), table, batch_id)

    return _start(read_landing(spark, landing, S.RAW_BARS_SCHEMA), handle, checkpoint, available_now)


def start_rejected_rows_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one audit row per arriving workbook: rows dropped for dates, blank-ticker legs.

    A workbook's rows arrive together, so its counts are final in the batch that brings it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(rejected_rows(batch), table, batch_id)

    return _start(read_landing(spark, landing, S.ANNOUNCEMENTS_SCHEMA), handle, checkpoint, available_now)
