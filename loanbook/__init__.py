"""Spark-native loan performance analytics.

The package reads origination and monthly servicing tapes, types them, builds a
monthly loan panel and derives from it vintage curves, roll rates, credit-state
transitions, delinquency episodes and a back-tested Markov default forecast,
together with reports, BI extracts, data profiles and data-quality checks.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole chain; the ``plans`` package wires operators to stored tables.
"""

__all__ = ["layouts"]
