"""Map, clean, profile and collapse daily price bars.

Bars arrive as lines of many bar files. The same (symbol, date) repeats across files, and a file
may append restated lines, so *input order* — ascending ``(delivery_id, row_in_file)`` — decides
which line supplies prices: the first one wins.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.errors import DataQualityError
from eventlens.functions.returns import nan_to_null
from eventlens.functions.text import normalize_symbol
from eventlens.session import checkpointed

log = logging.getLogger(__name__)


def check_bar_columns(
    columns: Sequence[str],
    column_map: Mapping[str, str] | None = None,
) -> list[tuple[str, str, bool]]:
    """Check raw bar column names against the mapping, case counting.

    Returns ``(raw_name, target_name, present)`` per mapping entry. Fails when no raw name is
    present (a table already using the target names is rejected too) or when ``date`` or
    ``symbol`` would be missing after renaming. Only the schema is inspected.
    """
    mapping = dict(S.DEFAULT_BARS_COLUMN_MAP if column_map is None else column_map)
    have = set(columns)
    report = [(raw, target, raw in have) for raw, target in mapping.items()]
    if not any(present for _, _, present in report):
        raise DataQualityError(
            f"bars have none of the raw columns {', '.join(mapping)}; found {', '.join(columns)}"
        )
    after = {mapping.get(c, c) if c in mapping else c for c in columns}
    missing = [c for c in S.REQUIRED_BAR_COLUMNS if c not in after]
    if missing:
        raise DataQualityError(f"bars lack required columns after mapping: {', '.join(missing)}")
    return report


def bars_schema_report(
    spark: SparkSession, raw: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """The bar column check as a table ``(raw_name, target_name, present)``."""
    report = check_bar_columns(raw.columns, column_map)
    return spark.createDataFrame(report, "raw_name string, target_name string, present boolean")


def load_bars(
    raw: DataFrame, column_map: Mapping[str, str] | None = None, report: bool = False
) -> DataFrame:
    """Rename the mapped raw columns, normalise symbols and drop bars without a date.

    Symbols are stripped and upper-cased (null stays null and matches nothing); NaN prices become
    null; zero and negative prices, repeats and the time of day are all kept. Nothing is sorted
    or deduplicated, and unmapped columns such as the row key pass through. With ``report`` the
    row count, date range and number of symbols are logged (one small aggregate job).
    """
    mapping = dict(S.DEFAULT_BARS_COLUMN_MAP if column_map is None else column_map)
    check_bar_columns(raw.columns, mapping)
    renamed = raw.withColumnsRenamed({k: v for k, v in mapping.items() if k in raw.columns})
    fixes = {"symbol": normalize_symbol("symbol")}
    for price in ("open", "close"):
        if price in renamed.columns:
            fixes[price] = nan_to_null(F.col(price).cast("double"))
    bars = renamed.withColumns(fixes).where(F.col("date").isNotNull())
    if report:
        log_bars_profile(bars)
    return bars


def require_price_columns(bars: DataFrame) -> None:
    """Fail early when bars lack the columns the enrichment reads."""
    missing = [c for c in ("date", "symbol", "open", "close") if c not in bars.columns]
    if missing:
        raise DataQualityError(f"bars lack columns needed for enrichment: {', '.join(missing)}")


def input_order(bars: DataFrame, order_cols: Sequence[str] = S.BAR_ROW_KEY):
    """The column that orders bar lines as they were delivered.

    Uses ``order_cols`` when present; otherwise prices break ties, so results stay
    deterministic even without a row key.
    """
    present = [c for c in order_cols if c in bars.columns]
    if len(present) == 2 and all(bars.schema[c].dataType.typeName() == "long" for c in present):
        # One number instead of a struct keeps the aggregate a hash aggregate; a null comes first.
        major, minor = (F.coalesce(c, F.lit(-(2**63))).cast("decimal(19,0)") for c in present)
        return major * F.lit(Decimal(10**19)) + minor
    if present:
        return F.struct(*present)
    return F.struct(F.col("open"), F.col("close"))


def collapse_bars(bars: DataFrame, order_cols: Sequence[str] = S.BAR_ROW_KEY, also: Sequence[str] = ()) -> DataFrame:
    """One price record per (symbol, exact timestamp): the first line's prices and the count.

    Output ``symbol, date, open, close, bar_rows`` and the columns in ``also``, from the first line, too. Prices come from the first line in input
    order, taken as they are (null, zero or negative; NaN counts as null) and never filled from
    another line;
    ``bar_rows`` counts every line of the pair. Bars with a null symbol are left out.
    ``min_by`` and ``count`` aggregate partially before the shuffle, so a pair repeated in
    thousands of files still costs one row per partition. Bars with a ``bar_rows`` column are price
    records already, such as those of a price store, and pass as they are.
    """
    require_price_columns(bars)
    if "bar_rows" in bars.columns:
        return bars.where(F.col("symbol").isNotNull()).select("symbol", "date", "open", "close", "bar_rows", *also)
    order = input_order(bars, order_cols)
    return (
        bars.where(F.col("symbol").isNotNull())
        .groupBy("symbol", "date")
        .agg(
            F.min_by(nan_to_null("open"), order).alias("open"),
            F.min_by(nan_to_null("close"), order).alias("close"),
            F.count(F.lit(1)).alias("bar_rows"),
            *[F.min_by(c, order).alias(c) for c in also],
        )
    )


def stored_prices(bars: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The price records of :func:`collapse_bars` as a stored table, for several steps that read them.

    Records that ``bars`` holds already are not stored again.
    """
    records = collapse_bars(bars, also=also)
    return records if "bar_rows" in bars.columns else checkpointed(records, "prices")


def bars_profile(bars: DataFrame) -> DataFrame:
    """Row count, first and last timestamp and distinct non-null symbols of cleaned bars."""
    return bars.agg(
        F.count(F.lit(1)).alias("bar_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("symbol").alias("symbols"),
    )


def symbol_count_approx(bars: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Like the profile, but with a HyperLogLog++ estimate of the distinct symbols.

    The sketch is mergeable, so no shuffle of symbols is needed at any size.
    """
    return bars.agg(
        F.count(F.lit(1)).alias("bar_rows"),
        F.approx_count_distinct("symbol", rsd).alias("symbols_approx"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def first_symbols(bars: DataFrame, n: int = 20, order_cols: Sequence[str] = S.BAR_ROW_KEY) -> DataFrame:
    """The first ``n`` distinct symbols in order of their first line in the input.

    Each symbol's first line is found with a partial ``min`` aggregate, then a top-n sort.
    """
    first_seen = (
        bars.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min(F.struct(*order_cols)).alias("first_line"))
    )
    top = first_seen.orderBy("first_line").limit(n)
    w = Window.orderBy("first_line")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "symbol")


def observe_profile(bars: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a bar profile that Spark fills in during the next pass over ``bars``.

    Row count and date range are exact; the symbol count is a sketch estimate (observed metrics
    allow no exact distinct count). No extra pass over the bars is made.
    """
    observation = Observation("bars_profile")
    observed = bars.observe(
        observation,
        F.count(F.lit(1)).alias("bar_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.approx_count_distinct("symbol").alias("symbols_approx"),
    )
    return observed, observation


def log_observed_profile(observation: Observation) -> None:
    """Log an observed bar profile; call after an action has scanned the observed bars."""
    m = observation.get
    log.info(
        "bars: %s rows from %s to %s, about %s symbols",
        m.get("bar_rows"), m.get("first_date"), m.get("last_date"), m.get("symbols_approx"),
    )


def log_bars_profile(bars: DataFrame) -> None:
    """Log the bar profile (one small aggregate job)."""
    row = bars_profile(bars).first()
    log.info(
        "bars: %s rows from %s to %s, %s symbols",
        row["bar_rows"], row["first_date"], row["last_date"], row["symbols"],
    )
