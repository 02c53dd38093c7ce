"""Runnable jobs: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` is a landing folder holding ``load_runs``, the four CSV
delivery tables and ``api_responses`` as parquet datasets.
"""
