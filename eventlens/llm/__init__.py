"""Preparation of text corpora for training language models: deduplication, filters, mixing, packing, archives."""
