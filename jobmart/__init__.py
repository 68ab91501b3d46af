"""Job-posting analytics on Spark: ingest, validate, merge, enrich, model and report."""

__version__ = "0.1.0"
