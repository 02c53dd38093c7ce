"""The landing area: raw deliveries as the nightly runs read them.

Each landing table is a parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of files). Every CSV payload value is text exactly as typed; lineage
columns say which run attempt read which line of which file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Landing table of each CSV entity.
ENTITY_TABLES = {
    "customers": "customer_rows",
    "products": "product_rows",
    "orders": "order_rows",
    "order_lines": "order_line_rows",
}

# Payload columns of each CSV entity, in file order.
PAYLOAD_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "city",
                  "country", "segment"],
    "products": ["product_id", "product_name", "category", "price", "stock"],
    "orders": ["order_id", "customer_id", "order_date", "status"],
    "order_lines": ["order_id", "product_id", "quantity", "total_price"],
}

LINEAGE_COLUMNS = ["batch_id", "file_name", "line_no", "extracted_at"]
ARRIVAL_ORDER = ["batch_id", "file_name", "line_no"]

RUNS_TABLE = "load_runs"
API_TABLE = "api_responses"


@dataclass(frozen=True)
class Landing:
    """Handle on a landing folder; tables are read lazily with column pruning."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def runs(self) -> DataFrame:
        return self.table(RUNS_TABLE)

    def entity_rows(self, entity: str) -> DataFrame:
        cols = LINEAGE_COLUMNS + PAYLOAD_COLUMNS[entity]
        return self.table(ENTITY_TABLES[entity]).select(*cols)

    def api_responses(self) -> DataFrame:
        return self.table(API_TABLE)
