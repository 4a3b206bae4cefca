"""Relational operators of the event study: events, bars, as-of lookups, enrichment, statistics."""
