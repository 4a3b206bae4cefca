"""The whole event study as one plan: load, classify, enrich, flag, summarise, write.

Each stage is a ``DataFrame -> DataFrame`` function, so Catalyst plans the chain at the first
action. The priced legs feed the flags, two writes and the summary, so they are stored once as a
table in the shared folder: that cuts the lineage, survives lost executors and avoids pricing the
legs again for each.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from eventlens import schemas as S
from eventlens.errors import DataQualityError
from eventlens.operators.bars import load_bars, log_observed_profile, observe_profile
from eventlens.operators.enrich import DIAGNOSTIC_COLUMNS, enrich_events
from eventlens.operators.events import (
    classify_legs,
    load_events,
    log_rejections,
    log_unknown_vocabulary,
)
from eventlens.operators.hedges import Hedge, get_hedge
from eventlens.operators.quality import enrichment_coverage
from eventlens.operators.stats import DEFAULT_OUTLIER_THRESHOLD, class_summary, flag_outliers
from eventlens.session import checkpointed
from eventlens.sources.csv import ENRICHED_FOLDER, SUMMARY_FOLDER, write_csv

log = logging.getLogger(__name__)


@dataclass
class StudyResult:
    """Flagged legs, the class summary (None with the summary off) and the folders written."""

    flagged: DataFrame
    summary: DataFrame | None
    enriched_path: str | None = None
    summary_path: str | None = None


@dataclass(frozen=True)
class Stages:
    """Stages of the study to use instead of the default ones; each can be replaced alone.

    ``load`` turns the raw announcements and bars into legs and bars. ``classify`` takes the legs
    and adds ``classification``, ``enrich`` takes legs and bars and adds ``excess_return``, ``flag``
    adds ``is_outlier`` and ``summarise`` returns the class summary of the flagged legs.
    """

    load: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]] | None = None
    classify: Callable[[DataFrame], DataFrame] | None = None
    enrich: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    flag: Callable[[DataFrame], DataFrame] | None = None
    summarise: Callable[[DataFrame], DataFrame] | None = None


def _checked(df: DataFrame, stage: str, *needed: str) -> DataFrame:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise DataQualityError(f"the {stage} stage returned no column {', '.join(missing)}, which the next stage needs")
    return df


def _resolve_hedge(hedge: str | Hedge, hedge_symbol: str | None) -> Hedge:
    return hedge if isinstance(hedge, Hedge) else get_hedge(hedge, hedge_symbol)


def report_coverage(flagged: DataFrame, bars: DataFrame, bar_range: tuple | None = None) -> None:
    """Log how many legs got an excess return and why the others did not (one small job)."""
    row = enrichment_coverage(flagged, bars, bar_range).first()
    log.info(
        "enrichment: %s legs, %s enriched, %s unenriched (%.2f%%); no entry %s, no exit %s, "
        "empty window %s",
        row["total_legs"], row["enriched_legs"], row["unenriched_legs"], row["pct_unenriched"],
        row["no_entry_legs"], row["no_exit_legs"], row["empty_window_legs"],
    )


def load_all(
    announcements: DataFrame,
    raw_bars: DataFrame,
    bar_columns: Mapping[str, str] | None = None,
    required: Sequence[str] = S.REQUIRED_EVENT_COLUMNS,
    optional: Sequence[str] = S.OPTIONAL_EVENT_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Validated legs and cleaned bars from the two raw inputs, checked before any job runs.

    ``bar_columns`` maps the bars' own column names to date, symbol, open, close and volume;
    ``required`` and ``optional`` list the announcement columns to check for.
    """
    return load_events(announcements, required, optional), load_bars(raw_bars, bar_columns)


def summarise_and_flag(
    enriched: DataFrame,
    threshold: float = DEFAULT_OUTLIER_THRESHOLD,
    output_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Class summary and flagged legs from enriched legs; write both when given a folder.

    Returns ``(summary, flagged)``. Outliers stay in the summary. With ``output_dir`` the
    flagged legs go to ``enriched_events.csv`` and the summary to ``summary_by_group.csv``
    inside it, each replacing an earlier folder; the folder is created if absent.
    """
    flagged = flag_outliers(enriched, threshold)  # stores the legs it flags
    summary = class_summary(flagged)
    if output_dir is not None:
        write_csv(flagged, f"{output_dir.rstrip('/')}/{ENRICHED_FOLDER}")
        write_csv(summary, f"{output_dir.rstrip('/')}/{SUMMARY_FOLDER}", single_file=True)
    return summary, flagged


def run_event_study(
    announcements: DataFrame,
    raw_bars: DataFrame,
    hedge: str | Hedge = "single_benchmark",
    hedge_symbol: str | None = None,
    threshold: float = DEFAULT_OUTLIER_THRESHOLD,
    output_dir: str | None = None,
    run_summary: bool = True,
    report: bool = True,
    bar_columns: Mapping[str, str] | None = None,
    required: Sequence[str] = S.REQUIRED_EVENT_COLUMNS,
    optional: Sequence[str] = S.OPTIONAL_EVENT_COLUMNS,
    stages: Stages = Stages(),
) -> StudyResult:
    """Run the study from raw announcement rows and raw bar lines.

    Fails before reading any data on an unknown hedge name, a negative threshold, missing
    required event columns, or bars with no mapped column or no date or symbol. Every leg is
    returned with the enrichment columns and ``is_outlier`` (outliers are flagged even with the
    summary off). With the summary on and ``output_dir`` given, both CSV folders are written,
    replacing earlier ones; with it off nothing is written. Files with other column names need
    ``bar_columns``, ``required`` and ``optional`` (see :func:`load_all`). ``stages`` replaces
    stages by your own; it fails when one lacks a column that the next needs. The logged reports
    cover the default stages.
    """
    hedge_obj = _resolve_hedge(hedge, hedge_symbol)
    if threshold is None or threshold < 0:
        raise ValueError(f"outlier threshold must be non-negative, got {threshold!r}")

    load = stages.load or partial(load_all, bar_columns=bar_columns, required=required, optional=optional)
    legs, bars = load(announcements, raw_bars)
    _checked(legs, "load", *(() if stages.classify else ("event_type", "action")))
    classified = _checked((stages.classify or classify_legs)(legs), "classify", *(() if stages.enrich else ("ticker", "ann_date", "eff_date")))
    report_prices = report and not stages.enrich
    if stages.enrich:
        enriched = stages.enrich(classified, bars)
    else:
        if report:
            # The profile is gathered by the enrichment's own pass over the bars.
            bars, profile = observe_profile(_checked(bars, "load", "date", "symbol", "open", "close"))
        enriched = enrich_events(classified, bars, hedge_obj, keep_diagnostics=report)
    if not (stages.flag and stages.summarise):
        _checked(enriched, "enrich", "classification", "excess_return")
    flagged = _checked((stages.flag or partial(flag_outliers, threshold=threshold))(enriched), "flag", "is_outlier")

    write = run_summary and output_dir is not None
    if stages.flag and (write or report_prices):
        flagged = checkpointed(flagged, "flagged-legs")  # the default stage has stored its legs
    if report and not stages.load:
        log_rejections(announcements)
    if report and not stages.classify:
        log_unknown_vocabulary(classified)
    if report_prices:
        log_observed_profile(profile)
        observed = profile.get
        if set(DIAGNOSTIC_COLUMNS) <= set(flagged.columns):
            report_coverage(flagged, bars, (observed.get("first_date"), observed.get("last_date")))
    flagged = flagged.drop(*[c for c in DIAGNOSTIC_COLUMNS if c in flagged.columns])

    summary = (stages.summarise or class_summary)(flagged) if run_summary else None
    enriched_path = summary_path = None
    if write:
        enriched_path = f"{output_dir.rstrip('/')}/{ENRICHED_FOLDER}"
        summary_path = f"{output_dir.rstrip('/')}/{SUMMARY_FOLDER}"
        write_csv(flagged, enriched_path)
        write_csv(summary, summary_path, single_file=True)
    return StudyResult(flagged, summary, enriched_path, summary_path)

