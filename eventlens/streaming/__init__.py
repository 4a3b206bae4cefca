"""Structured Streaming forms of loading, enrichment and summaries as files keep arriving."""
