"""Numbering and grouping stay exact on inputs large enough to be sampled or chained."""

import pytest
from pyspark.sql import functions as F

from ledgerstar.functions.casts import is_digits, is_money
from ledgerstar.operators.graph import connected_components, edge_components
from ledgerstar.operators.keys import ordered_index


def test_numbers_are_consecutive_with_extra_columns(spark):
    n = 400_000
    rows = spark.range(n, numPartitions=7).select(
        F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"), "id")
    got = ordered_index(rows, ["k"], "number").agg(
        F.count_distinct("number"), F.min("number"), F.max("number")).first()
    assert tuple(got) == (n, 1, n)


def test_a_long_chain_is_one_group(spark):
    chain = spark.range(1000).select(F.explode(F.array("id", F.col("id") + 1)).alias("node"), F.concat(F.lit("v"), "id").alias("value"))
    got = connected_components(chain).agg(F.count("*"), F.max("component")).first()
    assert tuple(got) == (1001, 0)


def test_nulls_and_self_links_group_nothing(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (None, None), (5, 3), (3, 4)], "a long, b long")
    assert sorted(map(tuple, edge_components(edges).collect())) == [(3, 3), (4, 3), (5, 3)]


@pytest.mark.parametrize("text, digits, money", [("12", True, True), ("12\n", False, False), ("3.50\n", False, False), ("3.50", False, True)])
def test_a_final_newline_is_no_digit(spark, text, digits, money):
    row = spark.createDataFrame([(text,)], "t string").select(is_digits("t"), is_money("t")).first()
    assert tuple(row) == (digits, money)
