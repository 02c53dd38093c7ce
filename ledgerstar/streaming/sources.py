"""File-stream readers for landing tables.

A landing table is a parquet folder that new files are added to (or, in small
setups, a single file); the stream picks up files it has not seen, and its
checkpoint records which ones it has read, so a restart neither skips nor
repeats a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, bytes_per_trigger: int = 2**30) -> DataFrame:
    """A file stream over ``<root>/<name>.parquet`` with the table's own schema.

    Micro-batches are cut by size: each has a fixed cost, which many small files would otherwise multiply."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
