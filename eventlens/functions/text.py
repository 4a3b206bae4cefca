"""Column expressions that normalise the free-text cells of event workbooks and bar files.

Every function returns a Spark ``Column`` built from built-in expressions, so the work stays
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() treats as white space: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space and the Unicode space separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Canonical vocabularies and the action spellings folded onto them.
CANONICAL_EVENT_TYPES = ("adhoc", "annual")
CANONICAL_ACTIONS = ("add", "del")
ACTION_ALIASES = {"addition": "add", "delete": "del", "deletion": "del", "drop": "del"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces, ...).

    A character-set trim: no regular expression runs per value.
    """
    return F.trim(_col(c).cast("string"), F.lit(WHITESPACE_CHARS))


def normalize_symbol(c: Column | str) -> Column:
    """Ticker or bar symbol as matched: stripped and upper-cased; null stays null."""
    return F.upper(strip_whitespace(c))


def is_blank(c: Column | str) -> Column:
    """True when a ticker cell is null, empty or only white space."""
    s = strip_whitespace(c)
    return s.isNull() | (s == "")


def normalize_event_type(c: Column | str) -> Column:
    """Event type as labelled: stripped and lower-cased; null becomes ''."""
    return F.coalesce(F.lower(strip_whitespace(c)), F.lit(""))


def normalize_action(c: Column | str) -> Column:
    """Action as labelled: like the event type, then aliases folded onto add and del."""
    base = normalize_event_type(c)
    out = base
    for alias, canonical in ACTION_ALIASES.items():
        out = F.when(base == alias, F.lit(canonical)).otherwise(out)
    return out


def classification_label(event_type: Column | str, action: Column | str) -> Column:
    """The class label ``<type>_<action>``; a null or empty type gives ``_add`` or ``_del``."""
    return F.concat(normalize_event_type(event_type), F.lit("_"), normalize_action(action))
