"""Operators against brute-force versions on small rows, including skewed keys."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerstar.operators.graph import connected_components
from ledgerstar.operators.keys import ordered_index
from ledgerstar.operators.ranking import ntile
from ledgerstar.plans.facts import LAST_BATCH, category_spans
from ledgerstar.plans.warehouse import WarehouseState
from ledgerstar.operators.scd import scd1_merge, scd2_merge
from ledgerstar.operators.sequence import asof_by_batch, chunked_lag
from ledgerstar.session import use_plan_settings


def test_ordered_index_equals_row_number(spark):
    df = spark.range(0, 2000).select(((F.col("id") * 7919) % 2000).alias("k"), (F.col("id") % 3).alias("g"))
    got = ordered_index(df, ["g", "k"], "rank", start=11, partitions=7)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy("g", "k")) + 10)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_large_exchanges_stay_in_partitions_that_fit_in_memory(spark):
    use_plan_settings(spark)
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    spark.conf.set(smallest, "1")
    try:
        rows = spark.range(3_000_000).select("id", F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(1)).alias("b"))
        assert rows.repartition("id").rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset(smallest)


def test_chunked_lag_equals_window_lag_on_a_hot_key(spark):
    # key 1 holds most rows, so it spans several range partitions
    rows = [(1 if i % 4 else i % 13, i, (i * 37) % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "key long, pos long, v long")
    got = chunked_lag(df, "key", ["pos"], "v", partitions=9)
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("key").orderBy("pos")))
    assert sorted(map(tuple, got.select("key", "pos", "v", "prev").collect())) == \
        sorted(map(tuple, want.collect()))


def test_asof_by_batch(spark):
    versions = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 15, "c")], "k long, batch_id long, v string")
    probe = spark.createDataFrame([(1, 5), (1, 10), (1, 19), (1, 25), (2, 14), (2, 15), (3, 30)],
                                  "k long, batch_id long")
    got = {(r["k"], r["batch_id"]): r["v"] for r in asof_by_batch(probe, versions, "k", ["v"]).collect()}
    assert got == {(1, 5): None, (1, 10): "a", (1, 19): "a", (1, 25): "b", (2, 14): None, (2, 15): "c",
                   (3, 30): None}


def test_ntile_sizes(spark):
    df = spark.range(1, 13).withColumnRenamed("id", "x")
    got = [r["q"] for r in ntile(df, ["x"], 5, "q").orderBy("x").collect()]
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]


def test_connected_components_chain_and_star(spark):
    edges = spark.createDataFrame([(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, "c"), (1, "c"),
                                   (20, "z"), (21, "z"), (22, "z"), (40, "solo")], "node long, value string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {5: 1, 3: 1, 9: 1, 1: 1, 20: 20, 21: 20, 22: 20, 40: 40}


def test_scd1_keeps_unchanged_and_replaces_changed(spark):
    current = spark.createDataFrame([(1, "x@a", "A", 1, 1)], "id long, email string, city string, "
                                                              "created_batch_id long, updated_batch_id long")
    incoming = spark.createDataFrame([(1, 2, "X@A", "A"), (1, 3, "y@a", "A"), (1, 4, "Y@A", "B"), (2, 3, "z", "C")],
                                     "id long, batch_id long, email string, city string")
    merged, writes = scd1_merge(current, incoming, "id", ["email", "city"],
                                [F.lower("email"), F.col("city")])
    got = {r["id"]: tuple(r) for r in merged.collect()}
    assert got[1] == (1, "Y@A", "B", 1, 4)
    assert got[2] == (2, "z", "C", 3, 3)
    assert sorted((r["id"], r["batch_id"]) for r in writes.collect()) == [(1, 3), (1, 4), (2, 3)]


def test_scd2_versions_and_skips(spark):
    t = dt.datetime
    versions = spark.createDataFrame([], "id long, version int, city string, segment string, "
                                         "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
                                         "batch_id long")
    incoming = spark.createDataFrame([(1, 1, t(2024, 1, 1), "MADRID", "A"), (1, 2, t(2024, 1, 2), "MADRID", "B"),
                                      (1, 3, t(2024, 1, 3), "LEON", "B")],
                                     "id long, batch_id long, as_of timestamp_ntz, city string, segment string")
    out, outcomes = scd2_merge(versions, incoming, "id", ["city"], ["segment"])
    rows = sorted(tuple(r) for r in out.select("version", "city", "segment", "valid_from", "valid_to",
                                                "is_current").collect())
    assert rows == [(1, "MADRID", "A", t(2024, 1, 1), t(2024, 1, 3), False),
                    (2, "LEON", "B", t(2024, 1, 3), t(9999, 12, 31), True)]
    assert sorted((r["batch_id"], r["outcome"]) for r in outcomes.collect()) == \
        [(1, "inserted"), (2, "skipped"), (3, "updated")]


def test_category_spans_open_only_when_the_category_changes(spark):
    changes = spark.createDataFrame([(1, 10, "A"), (1, 20, "A"), (1, 30, "B"), (2, 20, "C")],
                                    "product_id long, batch_id long, category string")
    cats = spark.createDataFrame([("A", 10), ("B", 30)], "category_name string, first_batch_id long")
    got = {tuple(r) for r in category_spans(changes, cats).select("product_id", "p_category", "_from", "_until", "_cat_from").collect()}
    assert got == {(1, "A", 10, 30, 10), (1, "B", 30, LAST_BATCH, 30), (2, "C", 20, LAST_BATCH, None)}


def test_a_first_load_plans_no_join_with_the_empty_warehouse(spark):
    stored = WarehouseState.empty(spark).fact_orders
    new = spark.range(5).withColumnRenamed("id", "order_id").join(stored.select("order_id"), "order_id", "left_anti")
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString() and new.count() == 5
