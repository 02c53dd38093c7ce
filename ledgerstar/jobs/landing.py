"""Landing and export jobs that write files and report what reading them back gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans import api as api_plan
from ledgerstar.plans.batches import completed_runs
from ledgerstar.plans.ingest import ENTITIES
from ledgerstar.plans.landed import land_json
from ledgerstar.session import checkpoint_root
from ledgerstar.sinks import files
from ledgerstar.sources.csv_folder import read_csv_folder, well_formed
from ledgerstar.sources.landing import PAYLOAD_COLUMNS

CUSTOMER_EXPORT_COLUMNS = PAYLOAD_COLUMNS["customers"]


def landing_root(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/outputs/{name}"


def grouped_json_landing(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the latest completed batch's valid records as JSON, one output
    folder per lineage tag (file name or endpoint), and count each group."""
    ws = workspace(spark, source_dir)
    root = root or landing_root(spark, "grouped_json_landing")
    latest = completed_runs(ws.landing.runs()).agg(F.max("batch_id")).first()[0]
    of_latest = F.col("batch_id") == F.lit(latest)
    records = api_plan.api_records(ws.landing.api_responses()).filter(F.col("valid") & of_latest)
    return land_json({e: ws.ingest.valid(e).filter(of_latest) for e in ENTITIES}, records, root)


def csv_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export valid customer lines as CSV with a header and return what reading
    the export back yields (all text, nulls and empty text kept apart)."""
    ws = workspace(spark, source_dir)
    root = root or landing_root(spark, "csv_export")
    rows = ws.ingest.valid("customers").select(*CUSTOMER_EXPORT_COLUMNS)
    target = files.write_csv(rows, root)
    if target is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in CUSTOMER_EXPORT_COLUMNS))
    back = well_formed(read_csv_folder(spark, target, CUSTOMER_EXPORT_COLUMNS))
    return back.select(*CUSTOMER_EXPORT_COLUMNS)
