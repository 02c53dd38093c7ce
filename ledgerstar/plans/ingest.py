"""CSV ingest: read lines of completed batches, validate, split valid from rejects.

A line is identified by (batch_id, file_name, line_no). About 1% of lines are
read twice by one run; such copies are equal and count once. The runs table is
small and fixed, so it is broadcast into a semi join that drops failed or
stopped attempts before the shuffle that collapses copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.casts import safe_decimal, safe_int, safe_long
from ledgerstar.operators.validation import apply_contract
from ledgerstar.plans.batches import completed_runs
from ledgerstar.plans.contracts import entity_rules
from ledgerstar.plans.materialize import write_dealt, write_table
from ledgerstar.sources.landing import ARRIVAL_ORDER, ENTITY_TABLES, PAYLOAD_COLUMNS, Landing

ENTITIES = list(ENTITY_TABLES)
LINES_PER_BLOCK = 10_000
# Lines that one task sorts in memory with ease.
LINES_PER_BUCKET = 400_000
# What later loads join and group an entity's lines by. Products have few lines, many of them of one product.
ENTITY_KEYS = {"customers": "customer_id", "orders": "order_id", "order_lines": "order_id"}


def of_completed(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows read by completed attempts only."""
    done = completed_runs(runs).select("batch_id")
    return rows.join(F.broadcast(done), "batch_id", "left_semi")


def read_lines(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines of completed batches, copies read twice by one run collapsed.

    Neighbouring lines of a file stay together in blocks, so lines are sorted once, after the
    exchange, and equal file names lie side by side, where they compress well."""
    return without_copies(of_completed(rows, runs))


def without_copies(lines: DataFrame) -> DataFrame:
    """``lines`` with those that one run read twice taken once."""
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK)
    return (lines.withColumn("_block", block).repartition("batch_id", "file_name", "_block")
                 .dropDuplicates([*ARRIVAL_ORDER, "_block"]).drop("_block"))


def validate_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Add ``valid`` and sorted ``reasons`` (names of columns breaking a rule)."""
    return apply_contract(lines, entity_rules(entity, PAYLOAD_COLUMNS[entity]))


def bucket_count(*tables: DataFrame) -> int:
    """Buckets for the largest of ``tables``: their number grows with its rows, so that each stays small."""
    rows = max(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // LINES_PER_BUCKET))


def write_staged(entity: str, staged: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write staged lines at a new ``path``, dealt by the entity's key, and return them read back."""
    if entity not in ENTITY_KEYS:
        return write_table(staged, path)
    return write_dealt(staged, path, ENTITY_KEYS[entity], buckets)


class Ingest:
    """Validated lines of every CSV entity of a landing folder."""

    def __init__(self, landing: Landing):
        self.landing = landing
        self.runs = landing.runs()
        self._validated: dict[str, DataFrame] = {}
        self._buckets: int | None = None

    @property
    def buckets(self) -> int:
        """Into how many buckets tables are dealt by key."""
        if self._buckets is None:
            self._buckets = bucket_count(*(self.landing.table(ENTITY_TABLES[e]) for e in ("orders", "order_lines")))
        return self._buckets

    def validated(self, entity: str) -> DataFrame:
        if entity not in self._validated:
            lines = read_lines(self.landing.entity_rows(entity), self.runs)
            self._validated[entity] = validate_lines(lines, entity)
        return self._validated[entity]

    def valid(self, entity: str) -> DataFrame:
        """Valid lines with lineage and text payload."""
        return self.validated(entity).filter("valid").drop("valid", "reasons")

    def staged(self, entity: str) -> DataFrame:
        """Valid lines with typed keys and measures, as the warehouse loads read them.

        Copies are equal, so lines are judged and typed first, and only valid ones are exchanged.
        They also share their key, so the exchange that brings copies together deals lines as later loads need them."""
        lines = validate_lines(of_completed(self.landing.entity_rows(entity), self.runs), entity)
        lines = staged_lines(lines.filter("valid").drop("valid", "reasons"), entity)
        if entity not in ENTITY_KEYS:
            return without_copies(lines)
        key = ENTITY_KEYS[entity]
        return lines.repartition(self.buckets, key).dropDuplicates([key, *ARRIVAL_ORDER])

    def ingest_report(self) -> DataFrame:
        """Every line read with its broken rules. Copies are equal, so lines are judged first and
        exchanged without their texts."""
        parts = [without_copies(validate_lines(of_completed(self.landing.entity_rows(e), self.runs), e)
                                .select(F.lit(e).alias("entity"), *ARRIVAL_ORDER, "valid", "reasons")) for e in ENTITIES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def staged_lines(valid: DataFrame, entity: str) -> DataFrame:
    """Typed view of valid lines (text columns are kept as read)."""
    if entity == "customers":
        return valid.withColumn("customer_id", safe_long("customer_id"))
    if entity == "products":
        return (valid.withColumn("product_id", safe_long("product_id"))
                     .withColumn("price", safe_decimal("price", 10, 2))
                     .withColumn("stock", safe_int("stock")))
    if entity == "orders":
        return (valid.withColumn("order_id", safe_long("order_id"))
                     .withColumn("customer_id", safe_long("customer_id")))
    return (valid.withColumn("order_id", safe_long("order_id"))
                 .withColumn("product_id", safe_long("product_id"))
                 .withColumn("quantity", safe_int("quantity"))
                 .withColumn("total_price", safe_decimal("total_price", 12, 2)))


def route_for(file_name: str | Column) -> Column:
    """Entity of a landed file by the first name fragment it contains (case ignored)."""
    name = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    return (F.when(name.contains("customer"), "customers")
             .when(name.contains("product"), "products")
             .when(name.contains("order_detail"), "order_lines")
             .when(name.contains("order"), "orders"))


def route_by_source(landing: Landing) -> DataFrame:
    names = None
    for entity in ENTITIES:
        part = landing.table(ENTITY_TABLES[entity]).select("file_name")
        names = part if names is None else names.unionByName(part)
    return names.distinct().select("file_name", route_for("file_name").alias("route"))


def file_date(file_name: str | Column) -> Column:
    """The yyyyMMdd date written in a landed file's name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, r"(\d{8})", 1), "yyyyMMdd")


def late_file_report(landing: Landing) -> DataFrame:
    """Per entity, reading batch and file: lines, lines read twice, days late."""
    runs = completed_runs(landing.runs()).select("batch_id", "run_date")
    parts = []
    for entity in ENTITIES:
        rows = landing.table(ENTITY_TABLES[entity]).select("batch_id", "file_name", "line_no")
        per_line = (rows.join(F.broadcast(runs.select("batch_id")), "batch_id", "left_semi")
                        .groupBy("batch_id", "file_name", "line_no").agg(F.count(F.lit(1)).alias("_n")))
        per_file = (per_line.groupBy("batch_id", "file_name")
                            .agg(F.count(F.lit(1)).alias("lines"),
                                 F.sum(F.col("_n") - 1).alias("repeated_lines"))
                            .withColumn("entity", F.lit(entity)))
        parts.append(per_file)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.join(F.broadcast(runs), "batch_id")
               .withColumn("file_date", file_date("file_name"))
               .withColumn("days_late", (F.datediff("run_date", "file_date") - 1).cast("int"))
               .select("entity", "batch_id", "file_name", F.col("lines").cast("bigint"),
                       F.col("repeated_lines").cast("bigint"), "file_date", "days_late"))
