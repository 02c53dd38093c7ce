"""Per-session workspace: the staged lines and the warehouse built from a landing folder.

A workspace belongs to the completed runs that its folder held when it was made; once
another run completes, the next job builds a new one. Each build writes to a new
folder, so one that failed half way is never in the way of the next.

Staging and the warehouse are built once per session and landing folder and
written below the session's checkpoint folder; later jobs of the same session
read the written tables, as dashboards read a warehouse built overnight.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.plans.batches import completed_runs
from ledgerstar.plans.ingest import ENTITIES, Ingest, write_staged
from ledgerstar.plans.warehouse import ApplyReport, BatchInput, WarehouseState, apply_and_commit
from ledgerstar.session import run_folder, use_plan_settings
from ledgerstar.sources.landing import Landing

_LOCK = threading.Lock()
_CACHE: dict[tuple[str, str], tuple[tuple, "Workspace"]] = {}


@dataclass
class Built:
    state: WarehouseState
    report: ApplyReport


class Workspace:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.landing = Landing(spark, source_dir)
        self.ingest = Ingest(self.landing)
        self._staged: dict[str, DataFrame] | None = None
        self._built: Built | None = None
        self._folder: str | None = None
        self._before_last: WarehouseState | None = None

    def fresh(self, name: str) -> str:
        """A new folder of this workspace."""
        return f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"

    @property
    def folder(self) -> str:
        if self._folder is None:
            self._folder = run_folder(self.spark, "workspace")
        return self._folder

    def staged(self, entity: str) -> DataFrame:
        """Staged valid lines of every completed batch (written once)."""
        if self._staged is None:
            folder = self.fresh("staging")
            self._staged = {e: write_staged(e, self.ingest.staged(e), f"{folder}/{e}", self.ingest.buckets)
                            for e in ENTITIES}
        return self._staged[entity]

    def batch_input(self) -> BatchInput:
        base = BatchInput.from_ingest(self.ingest)
        return BatchInput(customers=self.staged("customers"), products=self.staged("products"),
                          orders=self.staged("orders"), order_lines=self.staged("order_lines"),
                          runs=base.runs, buckets=base.buckets)

    def built(self) -> Built:
        """Every completed batch applied to an empty warehouse (written once)."""
        if self._built is None:
            state, report = apply_and_commit(WarehouseState.empty(self.spark), self.batch_input(),
                                             self.fresh("warehouse"))
            self._built = Built(state, report)
        return self._built

    @property
    def state(self) -> WarehouseState:
        return self.built().state

    def last_batch(self) -> int:
        return completed_runs(self.landing.runs()).agg(F.max("batch_id")).first()[0]

    def split_input(self) -> tuple[BatchInput, BatchInput]:
        """Staged input of the batches before the latest completed one, and of the latest."""
        full, last = self.batch_input(), self.last_batch()

        def part(keep):
            return BatchInput(*(df.filter(keep(F.col("batch_id"))) for df in
                                (full.customers, full.products, full.orders, full.order_lines, full.runs)),
                              buckets=full.buckets)

        return part(lambda b: b < F.lit(last)), part(lambda b: b == F.lit(last))

    def state_before_last(self) -> WarehouseState:
        """The warehouse holding every completed batch but the latest (written once)."""
        if self._before_last is None:
            earlier, _ = self.split_input()
            self._before_last, _ = apply_and_commit(WarehouseState.empty(self.spark), earlier,
                                                    self.fresh("before-last"))
        return self._before_last


def workspace(spark: SparkSession, source_dir: str) -> Workspace:
    use_plan_settings(spark)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    done = completed_runs(Landing(spark, source_dir).runs()).agg(F.count("*"), F.max("batch_id"))
    with _LOCK:
        seen = tuple(done.first())
        if key not in _CACHE or _CACHE[key][0] != seen:
            _CACHE[key] = seen, Workspace(spark, source_dir)
        return _CACHE[key][1]
