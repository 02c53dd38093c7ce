"""Readers for the landed inputs: parquet landing tables, CSV folders, REST pages, JDBC."""
