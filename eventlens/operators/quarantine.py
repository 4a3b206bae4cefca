"""Faults of raw input rows, and the faulty rows set aside in full."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.dates import parse_date_cell
from eventlens.functions.text import is_blank

log = logging.getLogger(__name__)


def announcement_faults() -> dict[str, Column]:
    """What can be wrong with a raw announcement row, each fault judged by itself."""
    ann, eff = parse_date_cell(F.col(S.ANN_DATE_RAW)), parse_date_cell(F.col(S.EFF_DATE_RAW))
    return {
        "bad_ann_date": ann.isNull(),
        "bad_eff_date": eff.isNull(),
        "blank_add": is_blank(S.ADD_RAW),
        "blank_del": is_blank(S.DEL_RAW),
        "empty_window": eff <= ann,
    }


def bar_faults() -> dict[str, Column]:
    """What can be wrong with a raw bar line; a usable price is a finite number above 0."""
    raw = {target: name for name, target in S.DEFAULT_BARS_COLUMN_MAP.items()}
    usable = lambda c: F.coalesce((F.col(c) > 0) & (F.col(c) < float("inf")), F.lit(False))
    return {
        "no_date": F.col(raw["date"]).isNull(),
        "no_symbol": is_blank(raw["symbol"]),
        "bad_open": ~usable(raw["open"]),
        "bad_close": ~usable(raw["close"]),
    }


def quarantine(raw: DataFrame, faults: dict[str, Column], folder: str) -> DataFrame:
    """Write the rows of ``raw`` with a fault to ``folder``, in full and with their ``faults``.

    Returns the stored rows, one for each fault, named in ``fault``; logs the rows per fault.
    """
    found = F.array_compact(F.array(*(F.when(wrong, F.lit(name)) for name, wrong in faults.items())))
    raw.withColumn("faults", found).where(F.size("faults") > 0).write.parquet(folder)
    rows = raw.sparkSession.read.parquet(folder).withColumn("fault", F.explode("faults"))
    counts = {r["fault"]: r["count"] for r in rows.groupBy("fault").count().collect()}
    log.info("rows set aside in %s: %s", folder, ", ".join(f"{name} {counts.get(name, 0)}" for name in faults))
    return rows
