"""Scans and sinks: Parquet tables, CSV, JSON reports and the artifact manifest."""
