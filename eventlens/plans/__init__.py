"""End-to-end plans: the full study, and its incremental form."""
