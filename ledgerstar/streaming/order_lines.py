"""Continuous ingest of order lines: validate as files arrive, publish the lines of completed runs.

The stream validates every line it reads and appends it to one exactly-once
parquet sink partitioned by ``valid``; it holds no state and drops nothing, so
files may arrive in any order, and lines before their run has completed. Copies
read twice and lines of failed or stopped attempts are removed when the stored
lines are read: staging is ``valid=true``, the quarantine, with reasons, ``valid=false``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.plans.ingest import of_completed, read_lines, staged_lines, validate_lines, without_copies
from ledgerstar.sources.landing import ENTITY_TABLES, LINEAGE_COLUMNS, PAYLOAD_COLUMNS, Landing
from ledgerstar.streaming.sources import stream_table


def run_line_ingest(spark: SparkSession, source_dir: str, entity: str, output: str, checkpoint: str) -> None:
    """Process every line available now, then stop; rerunning resumes from the checkpoint."""
    rows = stream_table(spark, source_dir, ENTITY_TABLES[entity]).select(*LINEAGE_COLUMNS, *PAYLOAD_COLUMNS[entity])
    query = (validate_lines(rows, entity)
             .writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint)
             .partitionBy("valid").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def staged_from_stream(spark: SparkSession, source_dir: str, entity: str, output: str) -> DataFrame:
    """Valid lines of the runs completed by now, typed as staging holds them."""
    valid = _written(spark, output).filter(F.col("valid")).drop("valid", "reasons")
    # Copies are equal, so lines are typed first, and the shorter values exchanged.
    return without_copies(staged_lines(of_completed(valid, Landing(spark, source_dir).runs()), entity))


def quarantined_from_stream(spark: SparkSession, source_dir: str, output: str) -> DataFrame:
    """Rejected lines of the runs completed by now, with the columns that broke a rule."""
    return read_lines(_written(spark, output).filter(~F.col("valid")), Landing(spark, source_dir).runs())


def _written(spark: SparkSession, output: str) -> DataFrame:
    """The sink's committed files; the partition value comes back as text."""
    return spark.read.parquet(output).withColumn("valid", F.col("valid").cast("boolean"))
