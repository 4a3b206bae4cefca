"""eventlens: index-rebalancing event studies on Spark.

Measures how securities perform around dated index events (additions and deletions): raw
workbook rows are validated and split into legs, priced against daily bars with as-of lookups
on each symbol's own calendar, hedged with a benchmark, and summarised per event class with
outlier flags and data-quality reports. Every stage is a DataFrame transformation.
"""

__version__ = "0.1.0"
