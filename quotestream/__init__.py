"""Spark-native analytics for market quote feeds.

The package cleans raw quote polls, keeps an asset table and a price history,
computes batch and streaming per-asset means, exchanges them as keyed JSON
messages and builds the market views a dashboard shows. Every job is a
DataFrame plan; I/O lives in ``sources`` and the job entry points in ``plans``.
"""

__version__ = "0.1.0"
