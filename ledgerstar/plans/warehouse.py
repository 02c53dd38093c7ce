"""The warehouse as a value: stored tables plus a function that applies batches.

``apply_batches(state, batches)`` returns the state after applying the given
batches one at a time in batch order, computed as one set of DataFrame
transforms rather than a loop over batches. Loading from scratch is applying
every completed batch to the empty state; a nightly run applies one batch to
the stored state; a replay applies an already-applied batch again and, since
every load is keyed and reads dimensions as of the batch, changes nothing.

States are written as parquet folders, one folder per table; a run is
recorded (its ``_COMMITTED`` marker written) only after every table is
written, and readers open the last recorded run.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.plans import dimensions as dims
from ledgerstar.plans import facts
from ledgerstar.plans.batches import completed_runs
from ledgerstar.plans.ingest import ENTITIES, LINES_PER_BLOCK, Ingest
from ledgerstar.plans.materialize import write_dealt, write_table

COMMIT_MARKER = "_COMMITTED"

SCHEMAS = {
    "dim_category": "category_key bigint, category_name string, first_batch_id bigint",
    "dim_customer": ("customer_id bigint, customer_key bigint, full_name string, email string, phone string, "
                     "city string, country string, segment string, registered_on date, "
                     "first_batch_id bigint, updated_batch_id bigint"),
    "dim_product": ("product_id bigint, product_key bigint, product_name string, category string, "
                    "price decimal(10,2), state string, created_batch_id bigint, updated_batch_id bigint"),
    "product_changes": "product_id bigint, batch_id bigint, product_name string, category string, price decimal(10,2)",
    "dim_customer_history": ("customer_id bigint, version int, first_name string, last_name string, email string, "
                             "city string, country string, segment string, valid_from timestamp_ntz, "
                             "valid_to timestamp_ntz, is_current boolean, batch_id bigint"),
    "history_marks": "batch_id bigint, mark timestamp_ntz, advanced boolean",
    "fact_sales": ("batch_id bigint, file_name string, line_no int, order_id bigint, product_id bigint, "
                   "customer_id bigint, order_date date, category string, quantity int, "
                   "total_price decimal(12,2), unit_price decimal(10,2), status string"),
    "fact_orders": ("order_id bigint, customer_id bigint, order_date date, total decimal(22,2), status_id int, "
                    "inserted_batch_id bigint, status_batch_id bigint"),
    "order_status_log": "order_id bigint, batch_id bigint, old_status_id int, new_status_id int",
    "fact_order_lines": ("order_id bigint, product_id bigint, quantity int, total_price decimal(12,2), "
                         "unit_price decimal(10,2), batch_id bigint"),
    "fact_invoices": "order_id bigint, customer_id bigint, amount decimal(22,2), invoice_batch_id bigint",
}


def _column_names(schema: str) -> list[str]:
    """Column names of a DDL schema string (commas inside type parentheses do not split)."""
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", schema)]


SCHEMA_COLUMNS = {name: _column_names(schema) for name, schema in SCHEMAS.items()}


@dataclass(frozen=True)
class WarehouseState:
    dim_category: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    product_changes: DataFrame
    dim_customer_history: DataFrame
    history_marks: DataFrame
    fact_sales: DataFrame
    fact_orders: DataFrame
    order_status_log: DataFrame
    fact_order_lines: DataFrame
    fact_invoices: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "WarehouseState":
        # The filter tells the optimizer that nothing is stored, so a first load plans no joins with it.
        return cls(**{name: spark.createDataFrame([], schema).filter(F.lit(False)) for name, schema in SCHEMAS.items()})

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def write(self, path: str) -> "WarehouseState":
        """Write every table, then the commit marker; return the state read back."""
        spark = self.dim_category.sparkSession
        for name, df in self.tables().items():
            write_warehouse_table(name, df, f"{path}/{name}")
        spark.createDataFrame([(dt.datetime.now(),)], "committed_at timestamp").coalesce(1) \
             .write.mode("errorifexists").json(f"{path}/{COMMIT_MARKER}")
        return WarehouseState.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "WarehouseState":
        return cls(**{name: read_table(spark, name, f"{path}/{name}") for name in SCHEMAS})


@dataclass(frozen=True)
class BatchInput:
    """Staged valid lines of the batches to apply, and their runs."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    runs: DataFrame  # completed runs of these batches: batch_id, run_date, started_at, finished_at
    buckets: int | None = None  # of the staged lines, where they are dealt by key; written tables get as many

    @classmethod
    def from_ingest(cls, ingest: Ingest, batch_ids: list[int] | None = None) -> "BatchInput":
        runs = completed_runs(ingest.runs)
        if batch_ids is not None:
            runs = runs.filter(F.col("batch_id").isin(batch_ids))
        parts = {}
        for entity in ENTITIES:
            staged = ingest.staged(entity)
            if batch_ids is not None:
                staged = staged.filter(F.col("batch_id").isin(batch_ids))
            parts[entity] = staged
        return cls(customers=parts["customers"], products=parts["products"], orders=parts["orders"],
                   order_lines=parts["order_lines"], runs=runs, buckets=ingest.buckets)


@dataclass(frozen=True)
class ApplyReport:
    """What one apply did, beside the new state."""

    sales_classified: DataFrame  # every staged order line with its reject reason or null
    history_outcomes: DataFrame  # customer_id, batch_id, outcome
    history_marks: DataFrame     # batch_id, threshold, mark, advanced
    status_moves: DataFrame      # order status changes of this apply


def prior_mark(state: WarehouseState) -> dt.datetime:
    value = state.history_marks.agg(F.max("mark")).first()[0]
    return value or dims.DEFAULT_MARK


Keep = Callable[[str, DataFrame], DataFrame]

# Tables written partitioned, with the expression of their partition column:
# the sales fact by order year, so year filters prune whole partitions.
PARTITIONS = {"fact_sales": ("order_year", "year(order_date)")}

# The key that tables are dealt by where the staged lines are, so that loads and reports join them in place.
DEALT_BY = {
    **dict.fromkeys(["fact_orders", "order_status_log", "fact_order_lines", "fact_invoices", "_work/headers",
                     "_work/sales_classified", "_work/new_orders", "_work/status_moves"], "order_id"),
    **dict.fromkeys(["dim_customer", "dim_customer_history", "_work/merged_customers", "_work/history_steps"], "customer_id"),
}


def write_warehouse_table(name: str, df: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    spark = df.sparkSession
    if buckets and name in DEALT_BY:
        return write_dealt(df.select(*SCHEMA_COLUMNS[name]), path, DEALT_BY[name], buckets)
    if name in PARTITIONS:
        column, expr = PARTITIONS[name]
        df.select(*SCHEMA_COLUMNS[name], F.expr(expr).alias(column)).write.mode("errorifexists") \
          .option("compression", "zstd").partitionBy(column).parquet(path)
    else:
        df.select(*SCHEMA_COLUMNS[name]).write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return read_table(spark, name, path)


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A written warehouse table; a partitioned one keeps its partition column
    (last) so filters on it prune, and every other column is typed as declared."""
    if name in PARTITIONS:
        column, _ = PARTITIONS[name]
        return spark.read.schema(f"{SCHEMAS[name]}, {column} int").parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _lazy(name: str, df: DataFrame) -> DataFrame:
    return df


def write_work_table(name: str, df: DataFrame, path: str, buckets: int | None) -> DataFrame:
    if buckets and name in DEALT_BY:
        return write_dealt(df, path, DEALT_BY[name], buckets)
    return write_table(df, path)


def table_writer(path: str, buckets: int | None = None) -> Keep:
    """A ``keep`` that writes each table below ``path`` and reads it back, so
    later steps start from written tables instead of recomputing lineage."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        write = write_warehouse_table if name in SCHEMAS else write_work_table
        return write(name, df, f"{path}/{name}", buckets)
    return keep


Append = Callable[[str, DataFrame, DataFrame], DataFrame]

# Tables that only ever gain rows; a run adds its new rows to the stored ones.
APPEND_ONLY = ["product_changes", "history_marks", "fact_sales", "order_status_log", "fact_order_lines",
               "fact_invoices"]


def apply_batches(state: WarehouseState, batch: BatchInput, keep: Keep = _lazy,
                  append: Append | None = None) -> tuple[WarehouseState, ApplyReport]:
    """The warehouse after applying ``batch``'s batches in batch order.

    ``keep(name, df)`` is called on every rewritten table as soon as it is
    computed (working tables under ``_work/``); ``append(name, stored, new)``
    on every append-only table with the rows this apply adds. By default
    tables stay lazy and appends are unions.
    """
    if append is None:
        def append(name: str, stored: DataFrame, new: DataFrame) -> DataFrame:
            return keep(name, stored.select(*SCHEMA_COLUMNS[name]).unionByName(new.select(*SCHEMA_COLUMNS[name])))

    dim_category = keep("dim_category", dims.apply_dim_category(state.dim_category, batch.products))
    merged, _ = dims.merge_customers(state.dim_customer, batch.customers)
    merged = keep("_work/merged_customers", merged)
    dim_customer = keep("dim_customer", dims.number_customers(state.dim_customer, merged, batch.runs))
    dim_product, new_changes = dims.apply_dim_product(state.dim_product, state.product_changes, batch.products)
    product_changes = append("product_changes", state.product_changes, new_changes)
    dim_product = keep("dim_product", dim_product)
    marks = keep("_work/history_marks", dims.history_marks(batch.customers, batch.runs, prior_mark(state)))
    history, outcomes = dims.apply_dim_customer_history(state.dim_customer_history, batch.customers, batch.runs, marks,
                                                        keep=lambda df: keep("_work/history_steps", df))
    history = keep("dim_customer_history", history)
    outcomes = keep("_work/history_outcomes", outcomes)
    recorded = append("history_marks", state.history_marks,
                      marks.join(state.history_marks.select("batch_id"), "batch_id", "left_anti")
                           .select("batch_id", "mark", "advanced"))

    headers = keep("_work/headers", facts.batch_headers(batch.orders))
    stored_sales = state.fact_sales.select(*SCHEMA_COLUMNS["fact_sales"])
    # Written first, so that its true size is known when its join with the lines is planned.
    spans = keep("_work/category_spans", facts.category_spans(product_changes, dim_category))
    classified = keep("_work/sales_classified", facts.classify_sales_lines(
        batch.order_lines, headers, dim_customer.select("customer_id", "first_batch_id"), spans, stored_sales))
    fact_sales = append("fact_sales", state.fact_sales, facts.sales_fact_rows(classified))
    new_orders = keep("_work/new_orders", facts.new_fact_orders(state.fact_orders, headers, batch.order_lines))
    fact_orders = state.fact_orders.unionByName(new_orders)
    moves = keep("_work/status_moves", facts.status_moves(fact_orders, headers))
    fact_orders = keep("fact_orders", facts.moved_orders(fact_orders, moves))
    status_log = append("order_status_log", state.order_status_log, moves)
    fact_order_lines = append("fact_order_lines", state.fact_order_lines,
                              facts.apply_fact_order_lines(state.fact_order_lines, batch.order_lines, fact_orders))
    fact_invoices = append("fact_invoices", state.fact_invoices,
                           facts.apply_fact_invoices(state.fact_invoices, fact_orders))

    new_state = WarehouseState(
        dim_category=dim_category, dim_customer=dim_customer, dim_product=dim_product,
        product_changes=product_changes, dim_customer_history=history, history_marks=recorded,
        fact_sales=fact_sales, fact_orders=fact_orders, order_status_log=status_log,
        fact_order_lines=fact_order_lines, fact_invoices=fact_invoices)
    return new_state, ApplyReport(classified, outcomes, marks, moves)


def apply_and_commit(state: WarehouseState, batch: BatchInput,
                     path: str) -> tuple[WarehouseState, ApplyReport]:
    """Apply ``batch`` writing tables below ``path`` as they are computed, of append-only
    tables the new rows alone, then record the run by writing the commit marker last."""
    keep = table_writer(path, batch.buckets)

    def append(name: str, stored: DataFrame, new: DataFrame) -> DataFrame:
        # An empty state lacks partition columns.
        return keep(name, new).unionByName(stored, allowMissingColumns=True)

    new_state, report = apply_batches(state, batch, keep=keep, append=append)
    spark = new_state.dim_category.sparkSession
    spark.createDataFrame([(dt.datetime.now(),)], "committed_at timestamp").coalesce(1) \
         .write.mode("errorifexists").json(f"{path}/{COMMIT_MARKER}")
    return new_state, report


def load_all(ingest: Ingest) -> tuple[WarehouseState, ApplyReport]:
    """Every completed batch applied to an empty warehouse."""
    spark = ingest.runs.sparkSession
    return apply_batches(WarehouseState.empty(spark), BatchInput.from_ingest(ingest))




class WarehouseStore:
    """Warehouse tables kept across runs below one root folder.

    Every table is one parquet dataset partitioned by ``run``. A run writes
    the new rows of append-only tables and a full copy of every other table
    into its own ``run=<id>`` partitions, then appends its id to the run log
    (``_runs``); that append is the commit. A run that is part of a larger one
    names that one's marker file, and counts once the file is there. Readers take append-only tables
    over all committed runs and the other tables from the newest committed
    run, both as partition filters, so a run that dies half way is never read
    and nothing is ever deleted. The run log has one row per run.
    """

    RUN = "run"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def committed(self) -> list[str]:
        if not self._exists(f"{self.root}/_runs"):
            return []
        rows = self.spark.read.schema("run string, committed_at timestamp, marker string").json(f"{self.root}/_runs").collect()
        return sorted({r["run"] for r in rows if r["marker"] is None or self._exists(r["marker"])})

    def _schema(self, name: str) -> str:
        extra = f", {PARTITIONS[name][0]} int" if name in PARTITIONS else ""
        return f"{SCHEMAS[name]}{extra}, {self.RUN} string"

    def _read(self, name: str, runs: list[str]) -> DataFrame:
        path = f"{self.root}/{name}"
        if not runs or not self._exists(path):
            return self.spark.createDataFrame([], self._schema(name)).drop(self.RUN).filter(F.lit(False))
        df = self.spark.read.schema(self._schema(name)).parquet(path)
        return df.filter(F.col(self.RUN).isin(runs)).drop(self.RUN)

    def _state(self, runs: list[str]) -> WarehouseState:
        latest = runs[-1:] if runs else []
        return WarehouseState(**{name: self._read(name, runs if name in APPEND_ONLY else latest)
                                 for name in SCHEMAS})

    def latest(self) -> WarehouseState | None:
        runs = self.committed()
        return self._state(runs) if runs else None

    def latest_or_empty(self) -> WarehouseState:
        return self.latest() or WarehouseState.empty(self.spark)

    def added(self) -> dict[str, DataFrame]:
        """What the newest committed run added to each append-only table. Its folders are read
        alone, so that joins with these rows are planned for their true size."""
        run = self.committed()[-1]
        folders = {name: f"{self.root}/{name}/{self.RUN}={run}" for name in APPEND_ONLY}
        return {name: read_table(self.spark, name, folder) if self._exists(folder)
                else self.spark.createDataFrame([], SCHEMAS[name]) for name, folder in folders.items()}

    def _write(self, name: str, df: DataFrame, run: str) -> None:
        out = df.select(*SCHEMA_COLUMNS[name])
        parts = [self.RUN]
        if name in PARTITIONS:
            column, expr = PARTITIONS[name]
            out = out.withColumn(column, F.expr(expr))
            parts.append(column)
        out.withColumn(self.RUN, F.lit(run)).write.mode("append").option("compression", "zstd") \
           .partitionBy(*parts).parquet(f"{self.root}/{name}")

    def apply(self, batch: BatchInput, marker: str | None = None) -> WarehouseState:
        """Apply ``batch`` to the newest committed state and commit the result, at once or,
        for other readers, when the file ``marker`` is written."""
        from ledgerstar.sinks.files import new_version
        runs = self.committed()
        run = new_version("").rsplit("/", 1)[-1]
        prior = self._state(runs)
        work = f"{self.root}/_work/{run}"

        def keep(name: str, df: DataFrame) -> DataFrame:
            if name not in SCHEMAS:
                return write_work_table(name, df, f"{work}/{name}", batch.buckets)
            self._write(name, df, run)
            return self._read(name, [run])

        def append(name: str, stored: DataFrame, new: DataFrame) -> DataFrame:
            self._write(name, new, run)
            return self._read(name, runs + [run])

        apply_batches(prior, batch, keep=keep, append=append)
        self.spark.createDataFrame([(run, dt.datetime.now(), marker)], "run string, committed_at timestamp, marker string") \
            .coalesce(1).write.mode("append").json(f"{self.root}/_runs")
        return self._state(runs + [run])


# Natural key of every published warehouse table, for comparing two states.
TABLE_KEYS = {
    "dim_category": ["category_name"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_customer_history": ["customer_id", "version"],
    "fact_sales": ["batch_id", "file_name", "line_no"],
    "fact_orders": ["order_id"],
    "fact_order_lines": ["order_id", "product_id", "quantity", "total_price"],
    "fact_invoices": ["order_id"],
}


def table_differences(name: str, before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: table_name, rows before, rows after, and keys whose row was
    added, removed or changed (a full outer join on the key)."""
    values = [c for c in SCHEMA_COLUMNS.get(name, before.columns) if c not in keys]
    if "line_no" in keys:
        # Neighbouring lines of a file stay together, since equal values compress well side by side.
        keys = [*keys, "_block"]
        before, after = (df.withColumn("_block", F.floor(F.col("line_no") / LINES_PER_BLOCK))
                           .repartition("batch_id", "file_name", "_block") for df in (before, after))
    b = before.select(*keys, F.struct(*values).alias("_b"), F.lit(1).alias("_in_b"))
    a = after.select(*keys, F.struct(*values).alias("_a"), F.lit(1).alias("_in_a"))
    joined = b.join(a, keys, "full_outer")
    return joined.agg(F.lit(name).alias("table_name"),
                      F.count("_in_b").cast("bigint").alias("rows_before"),
                      F.count("_in_a").cast("bigint").alias("rows_after"),
                      F.count(F.when(F.col("_in_a").isNull() | F.col("_in_b").isNull()
                                     | ~F.col("_a").eqNullSafe(F.col("_b")), 1)).cast("bigint").alias("changed_rows"))


def _grown_table_differences(name: str, before: DataFrame, after: DataFrame, keys: list[str], added: DataFrame) -> DataFrame:
    """``table_differences`` where ``after`` is ``before`` with the rows ``added``: all rows are counted,
    but only those that share a key with an added row can differ and are compared."""
    new = added.select(*keys).distinct().withColumn("_new", F.lit(True))
    # A key with a null equals none, so such rows always count as changed.
    differs = F.col("_new").isNotNull() | F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))

    def touched(rows: DataFrame) -> DataFrame:
        return rows.join(new, keys, "left").filter(differs).drop("_new")

    return (table_differences(name, touched(before), touched(after), keys)
            .withColumn("rows_before", F.lit(before.count()).cast("bigint"))
            .withColumn("rows_after", F.lit(after.count()).cast("bigint")))


def compare_states(before: WarehouseState, after: WarehouseState, added: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per warehouse table: rows before, rows after, keys added, removed or changed.

    ``added``: the rows by which append-only tables of ``after`` exceed those of ``before``, where a store has
    kept all others as they were."""
    parts = [_grown_table_differences(name, getattr(before, name), getattr(after, name), keys, added[name])
             if added and name in added else table_differences(name, getattr(before, name), getattr(after, name), keys)
             for name, keys in TABLE_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
