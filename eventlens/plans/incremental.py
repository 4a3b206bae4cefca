"""The study kept up to date as delivered files arrive, one run or micro-batch at a time.

A store is a folder (in the cluster's shared storage) of tables:

* ``legs`` — loaded legs, each stored once by its row (:class:`~eventlens.plans.row_log.RowLog`), so
  a delivery may come in parts, late or twice.
* ``prices`` — bar lines, stored once by row, and one price record per symbol and timestamp, into
  which new lines are merged (:class:`~eventlens.plans.price_store.PriceStore`). A refresh reads the
  records of the symbols it needs, not the bar lines that earlier files brought.
* ``windows/v=<n>`` — entry and exit bar and the lines between them per distinct ``(ticker, ann_date,
  eff_date)``. A new version joins those of the last one with what newly stored bar lines change.
* ``enriched/v=<n>`` — every leg with the enrichment columns and ``is_outlier``; the hedge is
  recomputed from the benchmark's own bars only (its calendar bounds that work) and the flags
  from per-class moments.
* ``summary_by_group.csv`` — the class summary, rewritten after each refresh.
* ``processed`` — for file-driven runs, the deliveries done, written last as the commit mark;
  ``taken_out`` — the same for deliveries that were withdrawn.

Version numbers come from the committed versions, so a run stopped part-way rewrites the same
uncommitted version on restart. Intermediate tables are removed once a refresh has ended. The result equals the batch study on all files received so far.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.dates import zoneless
from eventlens.operators.asof import sweep
from eventlens.operators.bars import collapse_bars, load_bars
from eventlens.operators.enrich import (
    WINDOW,
    attach_windows,
    finish_windows,
    leg_windows,
    merge_window_bars,
    window_bars,
    windows_of_bars,
)
from eventlens.operators.events import classify_legs, load_events
from eventlens.operators.hedges import Hedge, NoHedge, get_hedge
from eventlens.operators.stats import DEFAULT_OUTLIER_THRESHOLD, class_summary, flag_outliers
from eventlens.session import checkpointed, passing_tables, path_exists, stored_side
from eventlens.plans.price_store import PriceStore
from eventlens.plans.row_log import RowLog
from eventlens.sources.csv import SUMMARY_FOLDER, write_csv

log = logging.getLogger(__name__)

_COMMITTED = "v bigint, legs_version bigint, lines_version bigint"


@dataclass
class IncrementalStudy:
    """A store of study tables under ``root`` that new deliveries update in place."""

    spark: SparkSession
    root: str
    hedge: str | Hedge = "single_benchmark"
    hedge_symbol: str | None = "QQQ"
    threshold: float = DEFAULT_OUTLIER_THRESHOLD

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self._hedge = self.hedge if isinstance(self.hedge, Hedge) else get_hedge(self.hedge, self.hedge_symbol)
        if self.threshold is None or self.threshold < 0:
            raise ValueError(f"outlier threshold must be non-negative, got {self.threshold!r}")
        self.prices = PriceStore(self.spark, self._path("prices"))
        self._legs = RowLog(self.spark, self._path("legs"), S.LEGS_SCHEMA, S.LEG_KEY)

    # Tables -------------------------------------------------------------------------------

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema) -> DataFrame:
        path = self._path(name)
        if path_exists(self.spark, path):
            return self.spark.read.parquet(path)
        return self.spark.createDataFrame([], schema)

    def legs(self) -> DataFrame:
        """All stored legs, in the standard leg columns."""
        return self._legs.rows()

    def bars(self) -> DataFrame:
        """All stored cleaned bar lines."""
        return self.prices.lines.rows()

    def versions(self) -> list[int]:
        """Committed refresh versions, oldest first."""
        marks = self._read("committed", "v bigint")
        return sorted(r.v for r in marks.select("v").distinct().collect())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def enriched(self) -> DataFrame:
        """The stored legs with enrichment columns and ``is_outlier`` as of the last refresh."""
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], S.FLAGGED_SCHEMA)
        return self.spark.read.parquet(self._path(f"enriched/v={v}"))

    def summary(self) -> DataFrame:
        """The class summary as of the last refresh."""
        return class_summary(self.enriched())

    def processed(self) -> DataFrame:
        """Deliveries whose rows are in the store and reflected in a committed refresh."""
        return self._read("processed", "delivery_id bigint, v bigint")

    # Writes -------------------------------------------------------------------------------

    def add_legs(self, legs: DataFrame) -> None:
        """Store loaded legs; legs that are stored already change nothing."""
        with passing_tables(self.spark):
            self._legs.add(legs)

    def add_bars(self, bars: DataFrame) -> None:
        """Store cleaned bar lines and merge them into the prices; stored lines change nothing."""
        with passing_tables(self.spark):
            self.prices.merge(bars)

    # Refresh ------------------------------------------------------------------------------

    def _covered(self) -> tuple[int, int]:
        """The versions of the stored legs and bar lines that the last refresh has seen."""
        path = self._path("committed")
        if not path_exists(self.spark, path):
            return 0, 0
        marks = self.spark.read.schema(_COMMITTED).parquet(path)
        return tuple(v or 0 for v in marks.agg(F.max("legs_version"), F.max("lines_version")).first())

    def is_behind(self) -> bool:
        """Whether legs or bar lines were stored that no refresh has seen."""
        return self._covered() != (self._legs.version(), self.prices.lines.version())

    def refresh(self, touched_symbols: DataFrame | None = None, summary_dir: str | None = None) -> int:
        """Recompute what the newly stored rows can change and commit a new version.

        Windows new to the store are looked up in all prices of their tickers, and so are those of
        ``touched_symbols`` (column ``symbol``), if given. The others only meet the bar lines stored since
        the last refresh, so its cost follows what has arrived. The hedge and the flags are recomputed
        for all legs, from the benchmark's bars and the class moments. Returns the committed version.
        """
        with passing_tables(self.spark):
            previous = self.current_version()
            version = 0 if previous is None else previous + 1
            self.prices.catch_up()
            seen, stored = self._covered(), (self._legs.version(), self.prices.lines.version())
            legs = self.legs()
            windows = checkpointed(leg_windows(legs), "windows")

            before = self._path(f"windows/v={previous}")
            if previous is None or "bar_lines" not in self.spark.read.parquet(before).columns:
                found = window_bars(windows, self.prices.prices(windows))
            else:
                # Windows whose legs are gone (a withdrawn delivery) are dropped with a semi join.
                kept = self.spark.read.parquet(before).join(windows, list(WINDOW), "left_semi")
                if touched_symbols is not None:
                    kept = kept.join(stored_side(touched_symbols.select("symbol").distinct(), "touched-symbols"), "symbol", "left_anti")
                kept = checkpointed(kept, "kept-windows")
                fresh = stored_side(windows.join(kept, list(WINDOW), "left_anti"), "fresh-windows")
                found = kept.unionByName(window_bars(fresh, self.prices.prices(fresh)))
                if stored[1] > seen[1]:
                    found = found.unionByName(window_bars(kept.select(*WINDOW), self.prices.news(seen[1], kept)))
                found = merge_window_bars(found)
            found.write.mode("overwrite").parquet(self._path(f"windows/v={version}"))
            stock = windows_of_bars(self.spark.read.parquet(self._path(f"windows/v={version}")))

            priced = finish_windows(stock, self.prices.prices(), self._hedge, self._hedge_answers(windows))
            enriched = attach_windows(classify_legs(legs), priced)
            flagged = flag_outliers(enriched, self.threshold)
            flagged.write.mode("overwrite").parquet(self._path(f"enriched/v={version}"))
            if summary_dir is not None:
                summary = class_summary(self.spark.read.parquet(self._path(f"enriched/v={version}")))
                write_csv(summary, f"{summary_dir.rstrip('/')}/{SUMMARY_FOLDER}", single_file=True)
            self.spark.createDataFrame([(version, *stored)], _COMMITTED).write.mode("append").parquet(self._path("committed"))
            log.info("refresh committed version %s", version)
            return version

    def _hedge_answers(self, windows: DataFrame) -> DataFrame | None:
        probes = self._hedge.probes(windows)
        if probes is None or isinstance(self._hedge, NoHedge):
            return None
        # Only the hedge's own symbols are swept: one calendar, bounded whatever the bar count.
        own = collapse_bars(self.prices.prices(probes.select("symbol")))
        return sweep(own, probes).select("symbol", "t", "next_bar", "prev_bar")

    # Withdrawals --------------------------------------------------------------------------

    def withdraw(self, deliveries: DataFrame, summary_dir: str | None = None) -> DataFrame:
        """Take ``deliveries`` (column ``delivery_id``) back out, as if they had never come.

        Legs of withdrawn workbooks go, and legs of the tickers that withdrawn bar files priced are
        priced again. Deliveries that never came, or are out already, change nothing. What a stop left
        half done is finished by the next withdrawal or run. Returns the enriched legs afterwards.
        """
        self._legs.withdraw(deliveries)
        self.prices.withdraw(deliveries)
        self._finish_withdrawals(summary_dir)
        return self.enriched()

    def _finish_withdrawals(self, summary_dir: str | None) -> None:
        out = self._legs.withdrawn().unionByName(self.prices.lines.withdrawn())
        open_ = stored_side(out.join(self._read("taken_out", "delivery_id bigint"), "delivery_id", "left_anti").distinct(), "withdrawn")
        if open_.isEmpty():
            return
        self.prices.catch_up()
        legs = self._legs.all_rows().join(open_, "delivery_id", "left_semi").select(F.col("ticker").alias("symbol"))
        bars = self.prices.lines.all_rows().join(open_, "delivery_id", "left_semi").select("symbol")
        self.refresh(legs.unionByName(bars), summary_dir)
        open_.coalesce(1).write.mode("append").parquet(self._path("taken_out"))

    # File-driven runs ---------------------------------------------------------------------

    def run(
        self,
        deliveries: DataFrame,
        announcements: DataFrame,
        raw_bars: DataFrame,
        received_until=None,
        summary_dir: str | None = None,
    ) -> DataFrame:
        """Process every listed delivery not yet processed (received up to ``received_until``).

        Stores the new deliveries' legs and bars, refreshes, then records the deliveries as
        processed. A run stopped before that last step is simply repeated by the next run.
        Returns the enriched legs after the run.
        """
        self._finish_withdrawals(summary_dir)
        pending = deliveries.select("delivery_id", "kind", "received_at")
        if received_until is not None:
            pending = pending.where(F.col("received_at") <= zoneless(received_until))
        pending = pending.join(self.processed().select("delivery_id"), "delivery_id", "left_anti")
        with passing_tables(self.spark):
            # Stored, so that a list of files is broadcast and the raw rows stay where they are.
            self._process(stored_side(pending.select("delivery_id", "kind"), "pending"), announcements, raw_bars, summary_dir)
        return self.enriched()

    def _process(self, pending: DataFrame, announcements: DataFrame, raw_bars: DataFrame, summary_dir: str | None) -> None:
        if pending.isEmpty():
            return
        new_events = pending.where(F.col("kind") == "events").select("delivery_id")
        new_bar_files = pending.where(F.col("kind") == "bars").select("delivery_id")
        legs = load_events(announcements.join(new_events, "delivery_id", "left_semi"))
        bars = load_bars(raw_bars.join(new_bar_files, "delivery_id", "left_semi"))
        self.add_legs(legs)
        self.add_bars(bars)
        version = self.refresh(summary_dir=summary_dir)
        pending.select("delivery_id", F.lit(version).cast("bigint").alias("v")).write.mode("append").parquet(
            self._path("processed")
        )
