"""Append a DataFrame to a relational table and report the rows written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

BATCH_SIZE = 1000


def jdbc_table_sink(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                    batch_size: int = BATCH_SIZE) -> int:
    """Append ``df`` in batched inserts; the row count is observed during the write itself."""
    seen = Observation("written")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    (counted.write.format("jdbc").option("url", url).option("dbtable", table)
            .option("batchsize", batch_size).options(**(properties or {})).mode("append").save())
    return int(seen.get["rows"])
