"""Tables written by key: later loads join and group them where they lie."""

from dataclasses import replace

import pytest

from ledgerstar.plans import facts, ingest
from ledgerstar.plans.materialize import write_dealt
from ledgerstar.plans.warehouse import  table_differences
from ledgerstar.sources.landing import Landing


@pytest.fixture
def orders(spark):
    """Made-up headers: 40 orders, each delivered by three batches."""
    rows = [(b, "f", i, i % 40, i % 5, "2025-01-02", "Shipped") for b in (1, 2, 3) for i in range(40)]
    return spark.createDataFrame(rows, "batch_id long, file_name string, line_no int, order_id long, customer_id long, "
                                       "order_date string, status string")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_headers_and_order_lines_of_dealt_lines_need_no_exchange(spark, orders, tmp_path, capsys):
    dealt = write_dealt(orders, str(tmp_path / "orders"), "order_id", 4)
    assert sorted(dealt.collect()) == sorted(orders.collect())
    headers = facts.batch_headers(dealt)
    assert "Exchange" not in _plan(headers, capsys)
    kept = write_dealt(headers, str(tmp_path / "headers"), "order_id", 4)
    joined = dealt.join(kept.hint("merge"), ["order_id", "batch_id"]).groupBy("order_id", "batch_id").count()
    assert "Exchange" not in _plan(joined, capsys)
    assert joined.count() == 120


def test_buckets_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_BUCKET", 10)
    assert ingest.bucket_count(spark.range(5), spark.range(995)) == 100
    assert ingest.bucket_count(spark.range(5)) == spark.sparkContext.defaultParallelism


def test_stored_and_changed_sales_are_compared_by_blocks_of_their_files(spark, capsys):
    lines = spark.range(30_000).selectExpr("id % 2 AS batch_id", "concat('f', id % 3) AS file_name", "cast(id AS int) AS line_no",
                                           "id % 7 AS order_id")
    changed = lines.filter("line_no != 3").selectExpr("batch_id", "file_name", "line_no",
                                                      "if(line_no = 20000, -1L, order_id) AS order_id")
    found = table_differences("lines", lines, changed, ["batch_id", "file_name", "line_no"])
    assert tuple(found.first()) == ("lines", 30_000, 29_999, 2)
    plan = _plan(found, capsys)
    dealt = [part.split(", 8)")[0] for part in plan.split("hashpartitioning(")[1:]]
    assert len(dealt) == 2 and all("_block" in keys and "line_no" not in keys for keys in dealt)


def test_lines_are_judged_before_they_are_exchanged(spark, sf0001, capsys):
    report = ingest.Ingest(Landing(spark, sf0001)).ingest_report().filter("entity = 'customers'")
    _, found, below = _plan(report, capsys).partition("Exchange hashpartitioning(batch_id")
    assert found and "AS reasons" in below
