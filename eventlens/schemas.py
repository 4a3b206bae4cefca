"""Column names and table schemas shared by every stage of the event study."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw announcement columns (one workbook row holds one addition and one deletion).
ANN_DATE_RAW = "ann_date_after_close"
EFF_DATE_RAW = "eff_date_morning_of"
ADD_RAW = "add"
DEL_RAW = "del"
TYPE_RAW = "type"
TRADE_EST_RAW = "trade_est_mm"
REQUIRED_EVENT_COLUMNS = (ANN_DATE_RAW, EFF_DATE_RAW, ADD_RAW, DEL_RAW, TYPE_RAW)
OPTIONAL_EVENT_COLUMNS = (TRADE_EST_RAW,)

# Columns that identify a raw row and give its source order.
EVENT_ROW_KEY = ("delivery_id", "sheet_row")
BAR_ROW_KEY = ("delivery_id", "row_in_file")
LEG_KEY = ("delivery_id", "sheet_row", "action")

# Raw bar column names and the names the study uses.
DEFAULT_BARS_COLUMN_MAP = {
    "Date": "date",
    "Symbol": "symbol",
    "open_daily": "open",
    "close_daily": "close",
    "volume_daily": "volume",
}
REQUIRED_BAR_COLUMNS = ("date", "symbol")

LEG_COLUMNS = (
    "delivery_id", "sheet_row", "ann_date", "eff_date", "ticker", "action",
    "event_type", "trade_est_mm",
)

ENRICHMENT_COLUMNS = (
    "entry_date", "exit_date", "entry_open", "exit_close", "hedge_entry_open",
    "hedge_exit_close", "holding_period_trading_days", "stock_return", "hedge_return",
    "excess_return", "first_day_return",
)

SUMMARY_COLUMNS = (
    "classification", "event_count", "mean_excess_return", "median_excess_return",
    "win_rate", "avg_holding_period_trading_days", "avg_first_day_return",
)

ANNOUNCEMENTS_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("sheet_row", T.LongType()),
    T.StructField(ANN_DATE_RAW, T.StringType()),
    T.StructField(EFF_DATE_RAW, T.StringType()),
    T.StructField(ADD_RAW, T.StringType()),
    T.StructField(DEL_RAW, T.StringType()),
    T.StructField(TYPE_RAW, T.StringType()),
    T.StructField(TRADE_EST_RAW, T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

RAW_BARS_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("row_in_file", T.LongType()),
    T.StructField("Date", T.TimestampNTZType()),
    T.StructField("Symbol", T.StringType()),
    T.StructField("open_daily", T.DoubleType()),
    T.StructField("close_daily", T.DoubleType()),
    T.StructField("volume_daily", T.LongType()),
])

LEGS_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("sheet_row", T.LongType()),
    T.StructField("ann_date", T.TimestampNTZType()),
    T.StructField("eff_date", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("trade_est_mm", T.DoubleType()),
])

BARS_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("row_in_file", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

FLAGGED_SCHEMA = T.StructType(
    LEGS_SCHEMA.fields
    + [
        T.StructField("classification", T.StringType()),
        T.StructField("entry_date", T.TimestampNTZType()),
        T.StructField("exit_date", T.TimestampNTZType()),
        T.StructField("entry_open", T.DoubleType()),
        T.StructField("exit_close", T.DoubleType()),
        T.StructField("hedge_entry_open", T.DoubleType()),
        T.StructField("hedge_exit_close", T.DoubleType()),
        T.StructField("holding_period_trading_days", T.LongType()),
        T.StructField("stock_return", T.DoubleType()),
        T.StructField("hedge_return", T.DoubleType()),
        T.StructField("excess_return", T.DoubleType()),
        T.StructField("first_day_return", T.DoubleType()),
        T.StructField("is_outlier", T.BooleanType()),
    ]
)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("classification", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("mean_excess_return", T.DoubleType()),
    T.StructField("median_excess_return", T.DoubleType()),
    T.StructField("win_rate", T.DoubleType()),
    T.StructField("avg_holding_period_trading_days", T.DoubleType()),
    T.StructField("avg_first_day_return", T.DoubleType()),
])
