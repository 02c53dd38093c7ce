"""Named SELECT queries against a relational database, tagged with their name.

Each query is read with Spark's JDBC source; with a numeric partition column
the read is split into ranges read in parallel. A query that fails to resolve
is skipped and reported, and the others still load.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)


def jdbc_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        return (reader.option("dbtable", f"({sql}) q").option("partitionColumn", partition_column)
                      .option("lowerBound", lower).option("upperBound", upper)
                      .option("numPartitions", partitions or 8).load())
    return reader.option("query", sql).load()


def jdbc_query_scan(spark: SparkSession, url: str, queries: Mapping[str, str],
                    properties: Mapping[str, str] | None = None, tag: str = "_source_query") -> DataFrame | None:
    """Rows of every query that resolves, tagged with the query's name; None when none does."""
    parts = []
    for name, sql in queries.items():
        try:
            df = jdbc_query(spark, url, sql, properties)
            df.schema
        except Exception as exc:
            LOG.warning("query %s skipped: %s", name, exc)
            continue
        parts.append(df.withColumn(tag, F.lit(name)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.filter(F.length(tag) > 0)
