"""Writing intermediate tables to the shared checkpoint folder.

Long lineages (staging → dimensions → facts) are cut by writing a table and
reading it back, so a lost executor recomputes from the written table rather
than from the raw landing files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at a new ``path`` and return the table read back."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_dealt(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at a new ``path`` in ``buckets`` by ``key`` and return the table read back.

    Joins and aggregates on the key, or on the key and more, read such tables without an exchange.
    Spark knows of buckets through its catalog only; the entry is dropped once the table is
    resolved, which leaves the files where they are."""
    spark, name = df.sparkSession, f"dealt_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.option("path", path).option("compression", "zstd") \
      .bucketBy(buckets, key).sortBy(key).saveAsTable(name, format="parquet")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
