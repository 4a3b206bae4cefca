"""Lenient parsing of date cells typed by hand into event workbooks.

A cell parses when, after stripping white space, it is ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or
``M/D/YYYY`` (one- or two-digit month and day) naming a real calendar date and a valid time of
day. Anything else, including ``TBD``, ``n/a`` or ``2019-02-30``, becomes null; parsing never
fails a job. The result is a zone-less ``timestamp_ntz`` that keeps the time of day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.text import strip_whitespace

# The three accepted shapes of a stripped date cell.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_date_cell(c: Column | str) -> Column:
    """Parse a date cell to ``timestamp_ntz``, or null when it is not a real date.

    The regular expressions accept only the three shapes; ``try_cast`` then checks the calendar
    and the clock (``2019-02-30`` or ``24:00:00`` give null) without ever raising.
    """
    cell = F.col(c) if isinstance(c, str) else c
    t = strip_whitespace(cell.cast("string"))
    as_iso = F.regexp_replace(t, US_DATE_PATTERN, "$3-$1-$2")
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("timestamp_ntz"))
        .when(t.rlike(US_DATE_PATTERN), as_iso.try_cast("timestamp_ntz"))
    )


def zoneless(value: datetime | None) -> Column:
    """``value`` as a ``timestamp_ntz`` literal, independent of the zones of driver and session."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")
