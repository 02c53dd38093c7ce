"""REST API jobs: records, current posts, staged comments, user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.jobs.workspace import workspace
from ledgerstar.plans import api as api_plan


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return api_plan.api_records(workspace(spark, source_dir).landing.api_responses())


def api_batch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record of the final responses, with its ids and validity."""
    return _records(spark, source_dir).select("endpoint", "batch_id", "page", "position", "id",
                                              "parent_id", "valid")


def api_posts_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every post."""
    return api_plan.posts_latest(_records(spark, source_dir))


def stage_api_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments staged once per id, linked to known posts."""
    records = _records(spark, source_dir)
    return api_plan.staged_comments(records, api_plan.posts_latest(records))


def api_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts written and comments received per API user."""
    records = _records(spark, source_dir)
    posts = api_plan.posts_latest(records)
    return api_plan.user_activity(records, posts, api_plan.staged_comments(records, posts))
