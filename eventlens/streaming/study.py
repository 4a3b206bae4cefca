"""The study kept current by streams: enriched legs, outlier flags and the class summary.

Two streams, one over arriving announcement files and one over arriving bar files, feed an
:class:`~eventlens.plans.incremental.IncrementalStudy` store. Each micro-batch stores its legs or
bars (rows that are stored already change nothing). Once both streams have taken in what has
landed, one refresh brings up to date what it can change: the windows of touched tickers, then
the hedge, flags and summary for all legs. The store knows which rows no refresh has seen, so a
stop in between loses none. Bars that arrive
long after their legs re-price them, and a class whose mean or deviation moves is re-flagged.
The streams share one store, so they run one after another (``available_now`` triggers), never
at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens import schemas as S
from eventlens.operators.bars import load_bars
from eventlens.operators.events import load_events
from eventlens.plans.incremental import IncrementalStudy
from eventlens.streaming.ingest import read_landing


def run_study_streams(
    spark: SparkSession,
    announcements_landing: str,
    bars_landing: str,
    store: IncrementalStudy,
    checkpoint_root: str,
    summary_dir: str | None = None,
) -> None:
    """Drain both landing folders into the store: announcements first, then bars.

    Each call processes the files that arrived since the last call (the checkpoints remember
    the rest), so calling it again after more files land, or after a stop, resumes cleanly.
    """
    root = checkpoint_root.rstrip("/")

    def legs_batch(batch: DataFrame, batch_id: int) -> None:
        store.add_legs(load_events(batch))

    def bars_batch(batch: DataFrame, batch_id: int) -> None:
        store.add_bars(load_bars(batch))

    for landing, schema, handler, name in (
        (announcements_landing, S.ANNOUNCEMENTS_SCHEMA, legs_batch, "announcements"),
        (bars_landing, S.RAW_BARS_SCHEMA, bars_batch, "bars"),
    ):
        query = (
            read_landing(spark, landing, schema)
            .writeStream.foreachBatch(handler)
            .option("checkpointLocation", f"{root}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if store.current_version() is None or store.is_behind():
        store.refresh(summary_dir=summary_dir)
