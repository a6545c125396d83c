"""tickerlake: equity market data collection, landing and serving on Apache Spark.

The package turns provider feeds (valuation and statement cells, daily bars,
constituent pages) and landed CSV batches into typed, deduplicated history
tables and views. Every job is a function from DataFrames (or a table folder)
to a DataFrame, so Catalyst plans the whole computation.
"""

__version__ = "0.1.0"
