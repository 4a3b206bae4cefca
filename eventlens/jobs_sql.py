"""Reference SQL for the jobs in :mod:`eventlens.jobs`, written for DuckDB.

Each constant states what one job returns, over views named after the tables
(``announcements``, ``daily_bars``, ``deliveries``). It is an independent formulation — DuckDB's
native ``ASOF JOIN`` and ordered aggregates instead of the sort-based sweep — and the test suite
compares every job with it. Floating-point values are compared with a small relative tolerance,
since summation order differs between engines.
"""

from __future__ import annotations

# Leading and trailing white space as Python's str.strip() sees it (RE2 syntax).
_WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _parse(x: str) -> str:
    t = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN try_strptime({t}, '%m/%d/%Y') END"
    )


def _blank(x: str) -> str:
    return f"coalesce({_strip(x)}, '') = ''"


# Raw rows with parsed dates.
PARSED_CTE = f"""parsed AS (
  SELECT *, {_parse('ann_date_after_close')} AS ann_date, {_parse('eff_date_morning_of')} AS eff_date
  FROM announcements
)"""

# Legs: one per non-blank add or del cell of a row whose two dates parse.
LEGS_CTE = PARSED_CTE + f""",
legs AS (
  SELECT delivery_id, sheet_row, ann_date, eff_date, upper({_strip('"add"')}) AS ticker, 'add' AS action,
         coalesce(lower({_strip('"type"')}), '') AS event_type,
         CASE WHEN isnan(trade_est_mm) THEN NULL ELSE trade_est_mm END AS trade_est_mm
  FROM parsed WHERE ann_date IS NOT NULL AND eff_date IS NOT NULL AND NOT ({_blank('"add"')})
  UNION ALL
  SELECT delivery_id, sheet_row, ann_date, eff_date, upper({_strip('"del"')}), 'del',
         coalesce(lower({_strip('"type"')}), ''),
         CASE WHEN isnan(trade_est_mm) THEN NULL ELSE trade_est_mm END
  FROM parsed WHERE ann_date IS NOT NULL AND eff_date IS NOT NULL AND NOT ({_blank('"del"')})
),
classified AS (
  SELECT *, event_type || '_' || CASE WHEN action IN ('addition') THEN 'add'
                                      WHEN action IN ('delete', 'deletion', 'drop') THEN 'del'
                                      ELSE action END AS classification
  FROM legs
)"""

BARS_CTE = f"""bars AS (
  SELECT delivery_id, row_in_file, "Date" AS date, upper({_strip('"Symbol"')}) AS symbol,
         CASE WHEN isnan(open_daily) THEN NULL ELSE open_daily END AS open,
         CASE WHEN isnan(close_daily) THEN NULL ELSE close_daily END AS close,
         volume_daily AS volume
  FROM daily_bars WHERE "Date" IS NOT NULL
),
px AS (
  SELECT symbol, date,
         first(open ORDER BY delivery_id, row_in_file) AS open,
         first(close ORDER BY delivery_id, row_in_file) AS close,
         count(*) AS bar_rows
  FROM bars WHERE symbol IS NOT NULL GROUP BY symbol, date
)"""


def _enriched_cte(hedge_symbol: str | None) -> str:
    """Enriched legs; ``hedge_symbol`` None means no hedge."""
    if hedge_symbol is None:
        hedge = """h AS (
  SELECT l.*, NULL::DOUBLE AS h_open, NULL::DOUBLE AS h_close, 0.0 AS h_ret FROM stock l
)"""
    else:
        hedge = f"""hpx AS (SELECT * FROM px WHERE symbol = '{hedge_symbol}'),
h_in AS (
  SELECT l.delivery_id, l.sheet_row, l.action, p.date AS h_entry, p.open AS h_open
  FROM stock l ASOF LEFT JOIN hpx p ON p.date > l.ann_date
),
h_out AS (
  SELECT l.delivery_id, l.sheet_row, l.action, p.date AS h_exit, p.close AS h_close
  FROM stock l ASOF LEFT JOIN hpx p ON l.eff_date >= p.date
),
h AS (
  SELECT l.*,
         CASE WHEN h_exit >= h_entry THEN h_open END AS h_open,
         CASE WHEN h_exit >= h_entry THEN h_close END AS h_close,
         CASE WHEN h_exit >= h_entry AND h_open <> 0 AND h_close <> 0
              THEN (h_close - h_open) / h_open END AS h_ret
  FROM stock l JOIN h_in USING (delivery_id, sheet_row, action) JOIN h_out USING (delivery_id, sheet_row, action)
)"""
    return LEGS_CTE + ",\n" + BARS_CTE + f""",
entry AS (
  SELECT l.delivery_id, l.sheet_row, l.action, p.date AS f_entry, p.open AS e_open, p.close AS e_close
  FROM classified l ASOF LEFT JOIN px p ON l.ticker = p.symbol AND p.date > l.ann_date
),
exit_ AS (
  SELECT l.delivery_id, l.sheet_row, l.action, p.date AS f_exit, p.close AS x_close
  FROM classified l ASOF LEFT JOIN px p ON l.ticker = p.symbol AND l.eff_date >= p.date
),
stock AS (
  SELECT l.*, f_entry, f_exit, e_open, e_close, x_close, coalesce(f_exit >= f_entry, false) AS valid,
         (SELECT count(*) FROM bars b WHERE b.symbol = l.ticker AND b.date BETWEEN f_entry AND f_exit) AS hp
  FROM classified l JOIN entry USING (delivery_id, sheet_row, action) JOIN exit_ USING (delivery_id, sheet_row, action)
),
{hedge},
enriched AS (
  SELECT delivery_id, sheet_row, ann_date, eff_date, ticker, action, event_type, trade_est_mm, classification,
         CASE WHEN valid THEN f_entry END AS entry_date,
         CASE WHEN valid THEN f_exit END AS exit_date,
         CASE WHEN valid THEN e_open END AS entry_open,
         CASE WHEN valid THEN x_close END AS exit_close,
         CASE WHEN valid THEN h_open END AS hedge_entry_open,
         CASE WHEN valid THEN h_close END AS hedge_exit_close,
         CASE WHEN valid THEN hp END AS holding_period_trading_days,
         CASE WHEN valid AND e_open <> 0 AND x_close <> 0 THEN (x_close - e_open) / e_open END AS stock_return,
         CASE WHEN valid THEN h_ret END AS hedge_return,
         CASE WHEN valid AND e_open <> 0 AND x_close <> 0 THEN (x_close - e_open) / e_open END
           - CASE WHEN valid THEN h_ret END AS excess_return,
         CASE WHEN valid AND e_open <> 0 THEN (e_close - e_open) / e_open END AS first_day_return,
         f_entry AS found_entry, f_exit AS found_exit
  FROM h
)"""


ENRICHED_QQQ_CTE = _enriched_cte("QQQ")

ENRICHED_COLUMNS = """delivery_id, sheet_row, ann_date, eff_date, ticker, action, event_type, trade_est_mm,
  classification, entry_date, exit_date, entry_open, exit_close, hedge_entry_open, hedge_exit_close,
  holding_period_trading_days, stock_return, hedge_return, excess_return, first_day_return"""

FLAGS_CTE = """moments AS (
  SELECT classification, avg(excess_return) AS m, stddev_samp(excess_return) AS s
  FROM enriched WHERE excess_return IS NOT NULL AND classification IS NOT NULL GROUP BY classification
),
flagged AS (
  SELECT e.*, coalesce(abs(CASE WHEN s = 0 THEN 0.0 ELSE (excess_return - m) / s END) > 2.0, false) AS is_outlier
  FROM enriched e LEFT JOIN moments USING (classification)
)"""

SUMMARY_SELECT = """SELECT classification, count(*)::BIGINT AS event_count,
  avg(excess_return) AS mean_excess_return,
  quantile_cont(excess_return, 0.5) AS median_excess_return,
  avg(CASE WHEN excess_return > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
  avg(holding_period_trading_days) AS avg_holding_period_trading_days,
  avg(first_day_return) AS avg_first_day_return
FROM enriched WHERE excess_return IS NOT NULL GROUP BY classification"""

LOAD_EVENTS = f"WITH {LEGS_CTE}\nSELECT delivery_id, sheet_row, ann_date, eff_date, ticker, action, event_type, trade_est_mm FROM legs"

CLASSIFY_LEGS = f"WITH {LEGS_CTE}\nSELECT * FROM classified"

LOAD_BARS = f"WITH {BARS_CTE}\nSELECT * FROM bars"

PRICE_LOOKUP = f"WITH {BARS_CTE}\nSELECT * FROM px"

PARSE_EVENT_DATES = f"""WITH {PARSED_CTE}
SELECT delivery_id, sheet_row, ann_date_after_close AS ann_raw, eff_date_morning_of AS eff_raw, ann_date, eff_date
FROM parsed"""

EVENTS_VALID_DATES = f"""WITH {PARSED_CTE}
SELECT delivery_id, sheet_row, ann_date AS ann_date_after_close, eff_date AS eff_date_morning_of,
       "add", "del", "type", trade_est_mm, notes
FROM parsed WHERE ann_date IS NOT NULL AND eff_date IS NOT NULL"""

ASOF_ENTRY = f"""WITH {LEGS_CTE}, {BARS_CTE}
SELECT l.delivery_id, l.sheet_row, l.action, l.ticker, l.ann_date, p.date AS entry_date, p.open AS entry_open
FROM legs l ASOF LEFT JOIN px p ON l.ticker = p.symbol AND p.date > l.ann_date"""

ASOF_EXIT = f"""WITH {LEGS_CTE}, {BARS_CTE}
SELECT l.delivery_id, l.sheet_row, l.action, l.ticker, l.eff_date, p.date AS exit_date, p.close AS exit_close
FROM legs l ASOF LEFT JOIN px p ON l.ticker = p.symbol AND l.eff_date >= p.date"""

ENRICH_EVENTS = f"WITH {ENRICHED_QQQ_CTE}\nSELECT {ENRICHED_COLUMNS} FROM enriched"

ENRICH_UNHEDGED = f"WITH {_enriched_cte(None)}\nSELECT {ENRICHED_COLUMNS} FROM enriched"

ENRICH_OTHER_BENCHMARK = f"WITH {_enriched_cte('IXEW')}\nSELECT {ENRICHED_COLUMNS} FROM enriched"

HOLDING_PERIOD = f"""WITH {ENRICHED_QQQ_CTE}
SELECT delivery_id, sheet_row, action, entry_date, exit_date, holding_period_trading_days FROM enriched"""

FIRST_DAY_RETURN = f"""WITH {ENRICHED_QQQ_CTE}
SELECT delivery_id, sheet_row, action, entry_date, first_day_return FROM enriched"""

BENCHMARK_HEDGE = f"""WITH {ENRICHED_QQQ_CTE}
SELECT delivery_id, sheet_row, action, hedge_entry_open, hedge_exit_close, hedge_return FROM enriched"""

MEASURABLE_LEGS = f"""WITH {ENRICHED_QQQ_CTE}
SELECT delivery_id, sheet_row, action, classification, excess_return, holding_period_trading_days, first_day_return
FROM enriched WHERE excess_return IS NOT NULL"""

CLASS_SUMMARY = f"WITH {ENRICHED_QQQ_CTE}\n{SUMMARY_SELECT}\nORDER BY classification"

OUTLIER_FLAGS = f"""WITH {ENRICHED_QQQ_CTE}, {FLAGS_CTE}
SELECT delivery_id, sheet_row, action, classification, excess_return, is_outlier FROM flagged"""

OUTLIER_COUNTS = f"""WITH {ENRICHED_QQQ_CTE}, {FLAGS_CTE}
SELECT classification, count(*)::BIGINT AS measurable_legs, count_if(is_outlier)::BIGINT AS outliers,
       count_if(is_outlier) / count(*) AS share_outliers
FROM flagged WHERE excess_return IS NOT NULL AND classification IS NOT NULL
GROUP BY classification ORDER BY classification"""

EVENT_STUDY = f"""WITH {ENRICHED_QQQ_CTE}, {FLAGS_CTE}
SELECT {ENRICHED_COLUMNS}, is_outlier FROM flagged"""

EVENT_STUDY_NO_SUMMARY = f"""WITH {ENRICHED_QQQ_CTE}, {FLAGS_CTE}
SELECT delivery_id, sheet_row, action, classification, excess_return, is_outlier FROM flagged"""

EVENT_STUDY_UNHEDGED = f"""WITH {_enriched_cte(None)}, {FLAGS_CTE}
SELECT {ENRICHED_COLUMNS}, is_outlier FROM flagged"""

HEDGE_COMPARISON = f"""WITH {ENRICHED_QQQ_CTE}, qqq AS ({SUMMARY_SELECT}),
unh AS (WITH {_enriched_cte(None)} {SUMMARY_SELECT})
SELECT classification, 'QQQ' AS hedge, * EXCLUDE (classification) FROM qqq
UNION ALL
SELECT classification, 'none' AS hedge, * EXCLUDE (classification) FROM unh
ORDER BY classification, hedge"""

RETURN_DISTRIBUTION = f"""WITH {ENRICHED_QQQ_CTE}
SELECT count(excess_return)::BIGINT AS n, avg(excess_return) AS mean,
       stddev_samp(excess_return) AS std, min(excess_return) AS min,
       quantile_cont(excess_return, 0.25) AS q25, quantile_cont(excess_return, 0.5) AS median,
       quantile_cont(excess_return, 0.75) AS q75, max(excess_return) AS max
FROM enriched"""

CLASS_COUNTS = f"""WITH {LEGS_CTE}
SELECT classification, count(*)::BIGINT AS legs FROM classified
WHERE classification IS NOT NULL GROUP BY classification ORDER BY classification"""

REJECTED_ROWS = f"""WITH {PARSED_CTE},
r AS (
  SELECT delivery_id, ann_date IS NOT NULL AND eff_date IS NOT NULL AS ok,
         ({_blank('"add"')})::INT + ({_blank('"del"')})::INT AS blanks
  FROM parsed
)
SELECT delivery_id, count(*)::BIGINT AS raw_rows, count_if(NOT ok)::BIGINT AS bad_date_rows,
       count_if(ok)::BIGINT AS kept_rows,
       (2 * count_if(ok) - sum(CASE WHEN ok THEN blanks ELSE 0 END))::BIGINT AS legs,
       sum(CASE WHEN ok THEN blanks ELSE 0 END)::BIGINT AS blank_ticker_legs
FROM r GROUP BY delivery_id"""

UNKNOWN_VOCABULARY = f"""WITH {LEGS_CTE}
SELECT 'action' AS field, action AS value, count(*)::BIGINT AS legs FROM classified
WHERE action NOT IN ('add', 'del') GROUP BY action
UNION ALL
SELECT 'event_type', event_type, count(*)::BIGINT FROM classified
WHERE event_type NOT IN ('adhoc', 'annual') GROUP BY event_type"""

BARS_PROFILE = f"""WITH {BARS_CTE}
SELECT count(*)::BIGINT AS bar_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT symbol)::BIGINT AS symbols FROM bars"""

ENRICHMENT_COVERAGE = f"""WITH {ENRICHED_QQQ_CTE}
SELECT count(*)::BIGINT AS total_legs, count(excess_return)::BIGINT AS enriched_legs,
       (count(*) - count(excess_return))::BIGINT AS unenriched_legs,
       coalesce(100.0 * (count(*) - count(excess_return)) / nullif(count(*), 0), 0.0) AS pct_unenriched,
       (SELECT min(date) FROM bars) AS first_bar_date, (SELECT max(date) FROM bars) AS last_bar_date,
       min(ann_date) AS first_ann_date, max(ann_date) AS last_ann_date,
       count_if(ann_date < (SELECT min(date) FROM bars))::BIGINT AS legs_before_first_bar,
       count_if(found_entry IS NULL)::BIGINT AS no_entry_legs,
       count_if(found_exit IS NULL)::BIGINT AS no_exit_legs,
       count_if(found_exit < found_entry)::BIGINT AS empty_window_legs
FROM enriched"""

UNENRICHED_LEGS = f"""WITH {ENRICHED_QQQ_CTE}
SELECT delivery_id, sheet_row, action, ticker, ann_date, eff_date,
       CASE WHEN ticker NOT IN (SELECT symbol FROM px) THEN 'no_bars'
            WHEN found_entry IS NULL THEN 'no_entry'
            WHEN found_exit IS NULL THEN 'no_exit'
            WHEN found_exit < found_entry THEN 'empty_window'
            WHEN stock_return IS NULL THEN 'no_stock_return'
            ELSE 'no_hedge_return' END AS reason
FROM enriched WHERE excess_return IS NULL"""

LEG_FREQUENCIES = f"""WITH {LEGS_CTE}
SELECT dimension, value, legs FROM (
  SELECT 'action' AS dimension, action AS value, count(*)::BIGINT AS legs FROM legs WHERE action IS NOT NULL GROUP BY action
  UNION ALL
  SELECT 'event_type', event_type, count(*)::BIGINT FROM legs WHERE event_type IS NOT NULL GROUP BY event_type
) ORDER BY dimension, legs DESC, value"""

DISTINCT_TICKERS = f"WITH {LEGS_CTE}\nSELECT DISTINCT ticker FROM legs ORDER BY ticker"

DISTINCT_EVENT_TYPES = f"""WITH {PARSED_CTE}
SELECT "type" AS raw_type, count(*)::BIGINT AS rows FROM parsed
WHERE ann_date IS NOT NULL AND eff_date IS NOT NULL GROUP BY "type\""""

FIRST_LEGS = f"""WITH {LEGS_CTE}
SELECT (row_number() OVER (ORDER BY delivery_id, sheet_row, action))::INT AS position, *
FROM legs ORDER BY delivery_id, sheet_row, action LIMIT 10"""

FIRST_SYMBOLS = f"""WITH {BARS_CTE},
firsts AS (SELECT symbol, min((delivery_id, row_in_file)) AS k FROM bars WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT (row_number() OVER (ORDER BY k))::INT AS position, symbol FROM firsts ORDER BY k LIMIT 20"""

EVENT_SCHEMA_CHECK = """SELECT column_name, required, column_name IN (SELECT column_name FROM (DESCRIBE announcements)) AS present
FROM (VALUES ('ann_date_after_close', true), ('eff_date_morning_of', true), ('add', true), ('del', true),
             ('type', true), ('trade_est_mm', false)) t(column_name, required)"""

BARS_SCHEMA_CHECK = """SELECT raw_name, target_name, raw_name IN (SELECT column_name FROM (DESCRIBE daily_bars)) AS present
FROM (VALUES ('Date', 'date'), ('Symbol', 'symbol'), ('open_daily', 'open'), ('close_daily', 'close'),
             ('volume_daily', 'volume')) t(raw_name, target_name)"""

# The example user hedge: QQQ priced exactly on the stock's own entry and exit dates.
ENRICH_CUSTOM_HEDGE = f"""WITH {_enriched_cte(None)},
qpx AS (SELECT date, open, close FROM px WHERE symbol = 'QQQ'),
custom AS (
  SELECT e.*, qi.open AS c_open, qx.close AS c_close
  FROM enriched e LEFT JOIN qpx qi ON qi.date = e.entry_date LEFT JOIN qpx qx ON qx.date = e.exit_date
)
SELECT delivery_id, sheet_row, ann_date, eff_date, ticker, action, event_type, trade_est_mm, classification,
       entry_date, exit_date, entry_open, exit_close, c_open AS hedge_entry_open, c_close AS hedge_exit_close,
       holding_period_trading_days, stock_return,
       CASE WHEN c_open <> 0 AND c_close <> 0 THEN (c_close - c_open) / c_open END AS hedge_return,
       stock_return - CASE WHEN c_open <> 0 AND c_close <> 0 THEN (c_close - c_open) / c_open END AS excess_return,
       first_day_return
FROM custom"""

INCREMENTAL_EVENT_STUDY = f"""WITH {ENRICHED_QQQ_CTE}, {FLAGS_CTE}
SELECT delivery_id, sheet_row, action, ticker, classification, entry_date, exit_date, holding_period_trading_days,
       stock_return, hedge_return, excess_return, first_day_return, is_outlier
FROM flagged"""

_WITHDRAWN = """withdrawn AS (
  SELECT delivery_id FROM daily_bars WHERE "Date" <> date_trunc('day', "Date")
  UNION SELECT delivery_id FROM deliveries WHERE kind = 'events' AND contains(file_name, '_rev2')),
left_announcements AS (SELECT * FROM announcements WHERE delivery_id NOT IN (FROM withdrawn)),
left_bars AS (SELECT * FROM daily_bars WHERE delivery_id NOT IN (FROM withdrawn))"""

DELIVERY_WITHDRAWAL = INCREMENTAL_EVENT_STUDY.replace("FROM announcements", "FROM left_announcements").replace(
    "FROM daily_bars", "FROM left_bars").replace("WITH ", f"WITH {_WITHDRAWN}, ", 1)

SUMMARY_CSV_RELOAD = CLASS_SUMMARY

SUMMARISE_AND_FLAG = CLASS_SUMMARY

ENRICHED_CSV_ROUND_TRIP = EVENT_STUDY

BAR_RESTATEMENTS = f"""WITH {BARS_CTE},
g AS (
  SELECT symbol, date, count(*) AS bar_rows,
         first(open ORDER BY delivery_id, row_in_file) AS first_open,
         first(close ORDER BY delivery_id, row_in_file) AS first_close,
         first(open ORDER BY delivery_id DESC, row_in_file DESC) AS last_open,
         first(close ORDER BY delivery_id DESC, row_in_file DESC) AS last_close,
         min(close) AS min_close, max(close) AS max_close,
         count(DISTINCT (open, close)) AS variants,
         count(open) AS n_open, count(close) AS n_close
  FROM bars WHERE symbol IS NOT NULL GROUP BY symbol, date
)
SELECT symbol, date, bar_rows, first_open, first_close, last_open, last_close, min_close, max_close
FROM g
WHERE bar_rows > 1 AND (variants > 1 OR (n_open > 0 AND n_open < bar_rows) OR (n_close > 0 AND n_close < bar_rows))"""

REPEATED_LEGS = f"""WITH {LEGS_CTE}
SELECT ticker, action, ann_date, count(*)::BIGINT AS legs, min(delivery_id) AS first_delivery_id,
       max(delivery_id) AS last_delivery_id, min(eff_date) AS first_eff_date, max(eff_date) AS last_eff_date
FROM legs GROUP BY ticker, action, ann_date HAVING count(*) > 1"""

WORKBOOK_ARRIVAL_LAG = f"""WITH {PARSED_CTE},
w AS (SELECT delivery_id, count(*)::BIGINT AS rows, min(ann_date) AS first_ann_date, max(ann_date) AS last_ann_date
      FROM parsed GROUP BY delivery_id)
SELECT w.delivery_id, d.file_name, d.received_at, w.rows, w.first_ann_date, w.last_ann_date,
       (CAST(d.received_at AS DATE) - CAST(w.last_ann_date AS DATE))::INT AS lag_days,
       coalesce((CAST(d.received_at AS DATE) - CAST(w.last_ann_date AS DATE)) > 90, false) AS is_backfill
FROM w JOIN deliveries d ON d.delivery_id = w.delivery_id AND d.kind = 'events'"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "classify_legs": CLASSIFY_LEGS,
    "delivery_withdrawal": DELIVERY_WITHDRAWAL,
    "asof_entry": ASOF_ENTRY,
    "asof_exit": ASOF_EXIT,
    "price_lookup": PRICE_LOOKUP,
    "holding_period": HOLDING_PERIOD,
    "first_day_return": FIRST_DAY_RETURN,
    "benchmark_hedge": BENCHMARK_HEDGE,
    "enrich_events": ENRICH_EVENTS,
    "enrich_unhedged": ENRICH_UNHEDGED,
    "enrich_other_benchmark": ENRICH_OTHER_BENCHMARK,
    "load_events": LOAD_EVENTS,
    "load_bars": LOAD_BARS,
    "event_schema_check": EVENT_SCHEMA_CHECK,
    "bars_schema_check": BARS_SCHEMA_CHECK,
    "parse_event_dates": PARSE_EVENT_DATES,
    "events_valid_dates": EVENTS_VALID_DATES,
    "event_study": EVENT_STUDY,
    "event_study_unhedged": EVENT_STUDY_UNHEDGED,
    "event_study_no_summary": EVENT_STUDY_NO_SUMMARY,
    "summarise_and_flag": SUMMARISE_AND_FLAG,
    "enriched_csv_round_trip": ENRICHED_CSV_ROUND_TRIP,
    "summary_csv_reload": SUMMARY_CSV_RELOAD,
    "hedge_comparison": HEDGE_COMPARISON,
    "rejected_rows": REJECTED_ROWS,
    "unknown_vocabulary": UNKNOWN_VOCABULARY,
    "bars_profile": BARS_PROFILE,
    "enrichment_coverage": ENRICHMENT_COVERAGE,
    "unenriched_legs": UNENRICHED_LEGS,
    "class_summary": CLASS_SUMMARY,
    "outlier_flags": OUTLIER_FLAGS,
    "return_distribution": RETURN_DISTRIBUTION,
    "class_counts": CLASS_COUNTS,
    "leg_frequencies": LEG_FREQUENCIES,
    "distinct_tickers": DISTINCT_TICKERS,
    "distinct_event_types": DISTINCT_EVENT_TYPES,
    "first_legs": FIRST_LEGS,
    "first_symbols": FIRST_SYMBOLS,
    "measurable_legs": MEASURABLE_LEGS,
    "outlier_counts": OUTLIER_COUNTS,
    "incremental_event_study": INCREMENTAL_EVENT_STUDY,
    "enrich_custom_hedge": ENRICH_CUSTOM_HEDGE,
    "bar_restatements": BAR_RESTATEMENTS,
    "repeated_legs": REPEATED_LEGS,
    "workbook_arrival_lag": WORKBOOK_ARRIVAL_LAG,
}
