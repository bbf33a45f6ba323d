"""filingscope: a Spark-native store and analytics layer for lobbying disclosure filings.

Landed filing pages are flattened into seven normalized tables, merged with
last-arrival-wins semantics, tagged against a topic dictionary and published
as denormalized Parquet slices. Analytical reports (topic trends, top
clients, search, graphs, sketches) run on top of those tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
