"""Column expressions and contract rules on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerstar.functions.casts import unit_price
from ledgerstar.functions.dates import lenient_date, lenient_layout, strict_date
from ledgerstar.functions.status import status_id
from ledgerstar.functions.text import clean_contact, clean_upper, full_name
from ledgerstar.plans.dimensions import dim_date
from ledgerstar.plans.ingest import validate_lines


def test_lenient_dates(spark):
    df = spark.createDataFrame([("03/04/2024",), ("12/31/2024",), ("31/02/2024",), (" 2024-05-06 ",),
                                ("2024-05-06 10:00:00",), ("ayer",), ("",)], "d string")
    got = {r["d"]: (r["p"], r["l"]) for r in df.select("d", lenient_date("d").alias("p"),
                                                      lenient_layout("d").alias("l")).collect()}
    assert got["03/04/2024"] == (dt.date(2024, 4, 3), "day_first")
    assert got["12/31/2024"] == (dt.date(2024, 12, 31), "month_first")
    assert got["31/02/2024"] == (None, None)
    assert got[" 2024-05-06 "] == (dt.date(2024, 5, 6), "iso")
    assert got["2024-05-06 10:00:00"] == (dt.date(2024, 5, 6), "iso_time")
    assert got["ayer"] == (None, None) and got[""] == (None, None)


def test_strict_date_takes_only_iso(spark):
    df = spark.createDataFrame([("2024-01-02",), (" 2024-01-02 ",), ("2024-01-02 23:59:59",), ("02/01/2024",),
                                ("2024-02-30",), ("\t2024-01-02",)], "d string")
    got = [r[0] for r in df.select(strict_date("d")).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None, None]


def test_unit_price_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 3), (Decimal("0.05"), 2), (Decimal("5.00"), 0)],
                               "t decimal(12,2), q int")
    assert [r[0] for r in df.select(unit_price("t", "q")).collect()] == [Decimal("3.33"), Decimal("0.03"),
                                                                        Decimal("0.00")]


def test_cleaning(spark):
    df = spark.createDataFrame([(" ana ", " ruiz", "", None, "\tmadrid ")], "f string, l string, e string, c string, t string")
    r = df.select(full_name("f", "l").alias("n"), clean_contact("e").alias("e"),
                  clean_upper("c", "DESCONOCIDO").alias("c"), clean_upper("t", "X").alias("t"),
                  clean_upper("t", "X", whitespace=True).alias("w")).first()
    assert (r["n"], r["e"], r["c"], r["t"], r["w"]) == ("ANA RUIZ", "N/A", "DESCONOCIDO", "\tMADRID", "MADRID")


def test_status_ids(spark):
    df = spark.createDataFrame([(" shipped ",), ("returned",), ("",), ("\tPending",), ("CANCELLED",)], "s string")
    assert [r[0] for r in df.select(status_id("s")).collect()] == [3, 1, 1, 1, 5]


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 1461
    assert cal.filter("is_weekend").count() == 417
    first = cal.filter(F.col("date") == dt.date(2023, 1, 1)).first()
    assert (first["weekday"], first["week"], first["is_weekend"], first["month_name"], first["day_name"]) == \
        (1, 1, True, "January", "Sunday")
    assert cal.filter(F.col("date") == dt.date(2024, 12, 31)).first()["week"] == 53


def _lines(spark, entity, rows, cols):
    base = "batch_id bigint, file_name string, line_no int, extracted_at timestamp_ntz, "
    schema = base + ", ".join(f"{c} string" for c in cols)
    data = [(1, "f.csv", i + 2, dt.datetime(2024, 1, 1)) + tuple(r) for i, r in enumerate(rows)]
    return validate_lines(spark.createDataFrame(data, schema), entity)


def test_customer_rules(spark):
    cols = ["customer_id", "first_name", "last_name", "email", "phone", "city", "country", "segment"]
    rows = [("0", "A", "B", "", "", "", "", None), ("-1", "A", "B", "", "", "", "", None),
            ("abc", "A", "B", "", "", "", "", None), ("1.5", "A", "B", "", "", "", "", None),
            ("", "A", "B", "", "", "", "", None), ("7", "", "B", "", "", "", "", None),
            ("8", " ", "B", "", "", "", "", ""), ("9", "A", "x" * 101, "e", "p", "c", "k", "s"),
            ("10", "A", "B", "e", "p", "c", "k", "s" * 51), ("007", "A", "B", "e", "p", "c", "k", "VIP")]
    got = [(r["customer_id"], r["valid"], list(r["reasons"])) for r in _lines(spark, "customers", rows, cols).collect()]
    assert got == [("0", False, ["customer_id"]), ("-1", False, ["customer_id"]), ("abc", False, ["customer_id"]),
                   ("1.5", False, ["customer_id"]), ("", False, ["customer_id"]), ("7", False, ["first_name"]),
                   ("8", True, []), ("9", False, ["last_name"]), ("10", False, ["segment"]), ("007", True, [])]


def test_product_and_line_rules(spark):
    prod = _lines(spark, "products", [("1", "P", "C", "-0.01", "0"), ("2", "P", "C", "0", "0"),
                                      ("3", "P", "C", "1,50", "1.5"), ("4", "P", "C", "1.505", "x")],
                  ["product_id", "product_name", "category", "price", "stock"]).collect()
    assert [list(r["reasons"]) for r in prod] == [["price"], [], ["price", "stock"], ["price", "stock"]]
    lines = _lines(spark, "order_lines", [("1", "1", "0", "1.00"), ("1", "1", "2", "abc"),
                                          ("1", "9223372036854775808", "1", "1")],
                   ["order_id", "product_id", "quantity", "total_price"]).collect()
    assert [list(r["reasons"]) for r in lines] == [["quantity"], ["total_price"], ["product_id"]]


def test_safe_casts(spark):
    from ledgerstar.functions.casts import safe_decimal, safe_float, safe_long
    df = spark.createDataFrame([("12",), ("1.5",), ("abc",), ("",), ("99999999999999999999",)], "s string")
    got = df.select(safe_long("s").alias("l"), safe_float("s").alias("f"), safe_decimal("s", 4, 2).alias("d")).collect()
    assert [r["l"] for r in got] == [12, None, None, None, None]
    assert [r["f"] for r in got] == [12.0, 1.5, 0.0, 0.0, 1e20]
    assert [r["d"] for r in got] == [Decimal("12.00"), Decimal("1.50"), None, None, None]
