"""Spark session settings and the shared scratch folder used for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

PLAN_CONF = {
    # A union that claims its inputs' partitioning fails once adaptive execution has changed their number.
    "spark.sql.unionOutputPartitioning": "false",
    # Rows dealt by order id serve joins on the order id and more without another exchange.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Landed lines are some ten times larger in memory than in files; tasks of this size sort them without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    # The same holds for exchanged rows. By default adaptive execution joins partitions up to four times this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Deliveries are thousands of small files; a task takes several dozen.
    "spark.sql.files.openCostInBytes": "256k",
    # Joins with a side of small partitions need no sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}

# Settings every job relies on: UTC session time, ANSI casts, adaptive execution
# (runtime broadcast choice, partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **PLAN_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def use_plan_settings(spark: SparkSession) -> None:
    """Set what the plans rely on, which sessions that were not made by this library lack."""
    for name, value in PLAN_CONF.items():
        spark.conf.set(name, value)


def build_session(master: str | None = None, app_name: str = "ledgerstar",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this folder must be set by the deployment, since every
    executor has to reach it. Only a local-mode session without the setting
    gets a fresh private folder, which is then registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerstar-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on the executors (``mapInPandas``, stateful pandas
    streams) call this once per session; the package is zipped on the
    driver and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="ledgerstar-pkg-")
    archive = os.path.join(folder, "ledgerstar.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, filenames in os.walk(package_dir):
            for name in filenames:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
