"""strata: Spark DataFrame jobs for trip analytics, keyed statistics, text
counts, item similarity, graph search, event ingestion, nested JSON
normalisation, page extraction and request-log state.

Every job is a plain function from DataFrames to a DataFrame, so Spark's
optimizer plans the whole pipeline; the ``*_job(spark, root)`` wrappers bind a
job to the Parquet tables under one folder.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
