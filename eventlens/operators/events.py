"""Validate, date-parse, reshape and classify raw announcement rows.

A raw row is one line of an index-change workbook: an announcement date, an effective date, a
ticker added, a ticker removed and an event type. The study measures each added and each removed
ticker separately, so every row becomes two *legs*. All functions here are narrow
transformations (no shuffle) except the audits, which aggregate.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens import schemas as S
from eventlens.errors import DataQualityError
from eventlens.functions.dates import parse_date_cell
from eventlens.functions.returns import nan_to_null
from eventlens.functions.text import (
    CANONICAL_ACTIONS,
    CANONICAL_EVENT_TYPES,
    classification_label,
    is_blank,
    normalize_action,
    normalize_event_type,
    normalize_symbol,
)

log = logging.getLogger(__name__)


def check_event_columns(
    columns: Sequence[str],
    required: Sequence[str] = S.REQUIRED_EVENT_COLUMNS,
    optional: Sequence[str] = S.OPTIONAL_EVENT_COLUMNS,
) -> list[tuple[str, bool, bool]]:
    """Check announcement column names, case counting.

    Returns ``(column_name, required, present)`` for every expected column. Raises
    ``DataQualityError`` naming every missing required column; logs a warning for each missing
    optional column. Only the schema is inspected, so no Spark job runs.
    """
    have = set(columns)
    report = [(c, True, c in have) for c in required] + [(c, False, c in have) for c in optional]
    missing = [c for c, req, present in report if req and not present]
    if missing:
        raise DataQualityError(f"announcements lack required columns: {', '.join(missing)}")
    for c, req, present in report:
        if not req and not present:
            log.warning("announcements lack optional column %s; it will be null", c)
    return report


def event_schema_report(
    spark: SparkSession,
    raw: DataFrame,
    required: Sequence[str] = S.REQUIRED_EVENT_COLUMNS,
    optional: Sequence[str] = S.OPTIONAL_EVENT_COLUMNS,
) -> DataFrame:
    """The column check as a table ``(column_name, required, present)``."""
    report = check_event_columns(raw.columns, required, optional)
    schema = "column_name string, required boolean, present boolean"
    return spark.createDataFrame(report, schema)


def parse_event_dates(
    raw: DataFrame,
    ann_col: str = S.ANN_DATE_RAW,
    eff_col: str = S.EFF_DATE_RAW,
) -> DataFrame:
    """Append ``ann_date`` and ``eff_date``, the leniently parsed date cells (null if bad)."""
    return raw.withColumns({
        "ann_date": parse_date_cell(F.col(ann_col)),
        "eff_date": parse_date_cell(F.col(eff_col)),
    })


def events_with_valid_dates(
    raw: DataFrame,
    ann_col: str = S.ANN_DATE_RAW,
    eff_col: str = S.EFF_DATE_RAW,
) -> DataFrame:
    """Keep rows whose two date cells parse, with the cells replaced by their timestamps.

    Every other column passes through untouched; reversed windows are kept.
    """
    ann, eff = parse_date_cell(F.col(ann_col)), parse_date_cell(F.col(eff_col))
    return raw.withColumns({ann_col: ann, eff_col: eff}).where(
        F.col(ann_col).isNotNull() & F.col(eff_col).isNotNull()
    )


def normalize_events(
    valid: DataFrame,
    row_key: Sequence[str] = S.EVENT_ROW_KEY,
    ann_col: str = S.ANN_DATE_RAW,
    eff_col: str = S.EFF_DATE_RAW,
) -> DataFrame:
    """Split each dated row into an ``add`` leg and a ``del`` leg.

    ``ticker`` is stripped and upper-cased and a blank ticker drops its leg; ``event_type`` is
    stripped and lower-cased (null becomes ''); the trade estimate is copied to both legs with
    NaN as null (null when the column is absent). ``row_key`` columns that exist are carried so
    each leg is keyed by ``(*row_key, action)``.
    """
    keys = [c for c in row_key if c in valid.columns]
    trade = (
        nan_to_null(F.col(S.TRADE_EST_RAW)).cast("double")
        if S.TRADE_EST_RAW in valid.columns
        else F.lit(None).cast("double")
    )
    legs = valid.select(
        *keys,
        F.col(ann_col).alias("ann_date"),
        F.col(eff_col).alias("eff_date"),
        F.inline(F.array(
            F.struct(F.col(S.ADD_RAW).cast("string").alias("raw_ticker"),
                     F.lit("add").alias("action")),
            F.struct(F.col(S.DEL_RAW).cast("string").alias("raw_ticker"),
                     F.lit("del").alias("action")),
        )),
        normalize_event_type(F.col(S.TYPE_RAW)).alias("event_type"),
        trade.alias("trade_est_mm"),
    )
    return legs.where(~is_blank("raw_ticker")).select(
        *keys, "ann_date", "eff_date",
        normalize_symbol("raw_ticker").alias("ticker"),
        "action", "event_type", "trade_est_mm",
    )


def load_events(
    raw: DataFrame,
    required: Sequence[str] = S.REQUIRED_EVENT_COLUMNS,
    optional: Sequence[str] = S.OPTIONAL_EVENT_COLUMNS,
    row_key: Sequence[str] = S.EVENT_ROW_KEY,
    report: bool = False,
) -> DataFrame:
    """Validate columns, drop rows with bad dates and split the rest into legs.

    With ``report`` the rows dropped for bad dates and the legs dropped for blank tickers are
    logged (one small aggregate job).
    """
    check_event_columns(raw.columns, required, optional)
    if report:
        log_rejections(raw)
    return normalize_events(events_with_valid_dates(raw), row_key)


def log_rejections(raw: DataFrame) -> None:
    """Log the rows dropped for bad dates and the legs dropped for blank tickers."""
    totals = rejected_rows(raw).agg(
        F.sum("raw_rows").alias("raw"), F.sum("bad_date_rows").alias("bad"),
        F.sum("legs").alias("legs"), F.sum("blank_ticker_legs").alias("blank"),
    ).first()
    log.info(
        "loading: %s raw rows, %s dropped for bad dates, %s legs, %s legs dropped for blank tickers",
        totals["raw"] or 0, totals["bad"] or 0, totals["legs"] or 0, totals["blank"] or 0,
    )


def classify_legs(legs: DataFrame, report: bool = False) -> DataFrame:
    """Append ``classification`` = normalised type + '_' + normalised action.

    Unknown types are labelled, not rejected; the input columns are left unchanged. With
    ``report`` the types and actions outside the canonical sets are logged.
    """
    for c in ("event_type", "action"):
        if c not in legs.columns:
            raise DataQualityError(f"legs lack column {c} needed for classification")
    if report:
        log_unknown_vocabulary(legs)
    return legs.withColumn("classification", classification_label("event_type", "action"))


def log_unknown_vocabulary(legs: DataFrame) -> None:
    """Log how many event types and actions lie outside the canonical sets, and on how many legs."""
    totals = unknown_vocabulary(legs).groupBy("field").agg(F.count(F.lit(1)).alias("values"), F.sum("legs").alias("legs"))
    for row in totals.orderBy("field").collect():
        log.warning("%s unknown values of %s on %s legs", row["values"], row["field"], row["legs"])


def unknown_vocabulary(legs: DataFrame) -> DataFrame:
    """Normalised event types and actions outside the canonical sets, with their leg counts.

    Columns ``field, value, legs``. The empty string is reported; nulls are ignored.
    """
    pairs = legs.select(F.inline(F.array(
        F.struct(F.lit("event_type").alias("field"),
                 normalize_event_type("event_type").alias("value"),
                 F.col("event_type").isNull().alias("raw_null"),
                 F.lit(list(CANONICAL_EVENT_TYPES)).alias("canon")),
        F.struct(F.lit("action").alias("field"),
                 normalize_action("action").alias("value"),
                 F.col("action").isNull().alias("raw_null"),
                 F.lit(list(CANONICAL_ACTIONS)).alias("canon")),
    )))
    return (
        pairs.where(~F.col("raw_null") & ~F.array_contains("canon", F.col("value")))
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("legs"))
        .orderBy("field", "value")
    )


def rejected_rows(
    raw: DataFrame,
    group_col: str = "delivery_id",
    ann_col: str = S.ANN_DATE_RAW,
    eff_col: str = S.EFF_DATE_RAW,
) -> DataFrame:
    """Per workbook: raw rows, rows dropped for bad dates, kept rows, legs and blank-ticker legs.

    Laws: ``legs + blank_ticker_legs = 2 * kept_rows`` and the legs sum to the legs loaded.
    """
    ok = parse_date_cell(F.col(ann_col)).isNotNull() & parse_date_cell(F.col(eff_col)).isNotNull()
    blanks = is_blank(S.ADD_RAW).cast("int") + is_blank(S.DEL_RAW).cast("int")
    counted = raw.select(
        group_col, ok.alias("ok"), F.when(ok, blanks).otherwise(F.lit(0)).alias("blank")
    )
    return counted.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("ok")).alias("bad_date_rows"),
        F.count_if(F.col("ok")).alias("kept_rows"),
        (2 * F.count_if(F.col("ok")) - F.sum("blank")).cast("bigint").alias("legs"),
        F.sum("blank").cast("bigint").alias("blank_ticker_legs"),
    )


def distinct_tickers(legs: DataFrame) -> DataFrame:
    """Distinct normalised tickers named by legs, additions and deletions pooled, sorted."""
    return legs.select("ticker").where(F.col("ticker").isNotNull()).distinct().orderBy("ticker")


def distinct_event_types(valid: DataFrame, type_col: str = S.TYPE_RAW) -> DataFrame:
    """Distinct raw event-type cells exactly as stored, with the rows carrying each."""
    return (
        valid.groupBy(F.col(type_col).alias("raw_type"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.asc_nulls_first("raw_type"))
    )


def leg_frequencies(legs: DataFrame) -> DataFrame:
    """Frequency tables of action and event type, most frequent first; nulls excluded."""
    pairs = legs.select(F.inline(F.array(
        F.struct(F.lit("action").alias("dimension"), F.col("action").alias("value")),
        F.struct(F.lit("event_type").alias("dimension"), F.col("event_type").alias("value")),
    )))
    return (
        pairs.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("legs"))
        .orderBy("dimension", F.desc("legs"), "value")
    )


def first_legs(legs: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` legs in source order: workbook, sheet row, then addition before deletion.

    A top-n sort: each partition keeps its own n best rows and the final merge sees at most
    n rows per partition.
    """
    ordered = legs.orderBy("delivery_id", "sheet_row", "action").limit(n)
    w = Window.orderBy("delivery_id", "sheet_row", "action")
    return ordered.select(F.row_number().over(w).cast("int").alias("position"), *legs.columns)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` cast to its types, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
