"""Workflows that update stored tables: load, enrich, publish, and the pipeline that orchestrates them."""
