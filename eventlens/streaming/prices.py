"""Prices kept current from a stream of arriving bar files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens import schemas as S
from eventlens.operators.bars import load_bars
from eventlens.plans.price_store import PriceStore
from eventlens.streaming.ingest import read_landing


def run_price_stream(spark: SparkSession, landing: str, store: PriceStore, checkpoint: str) -> None:
    """Merge the bar files that have landed since the last call into ``store``.

    The checkpoint remembers the files done. A batch repeated after a stop changes nothing, as the store
    takes each line once.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(load_bars(batch))

    query = (
        read_landing(spark, landing, S.RAW_BARS_SCHEMA)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
