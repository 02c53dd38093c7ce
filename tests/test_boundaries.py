"""Boundary rules of retention and the customer history mark, on small rows."""

import datetime as dt

from ledgerstar.plans import dimensions as dims


def test_line_stamped_at_the_mark_is_not_read(spark):
    t0 = dt.datetime(2024, 1, 1, 2, 0, 0)
    cols = ("batch_id long, file_name string, line_no int, extracted_at timestamp_ntz, customer_id long, "
            "first_name string, last_name string, email string, phone string, city string, country string, "
            "segment string")
    customers = spark.createDataFrame([
        (1, "c.csv", 2, t0, 7, "Ana", "Ruiz", "a@x", "1", "Madrid", "ES", None),
        (2, "c.csv", 2, t0, 7, "Ana", "Ruiz", "a@x", "1", "León", "ES", None),   # stamped at the mark
        (3, "c.csv", 2, t0 + dt.timedelta(days=2), 7, "Ana", "Ruiz", "a@x", "1", "Soria", "ES", None)], cols)
    runs = spark.createDataFrame([(b, dt.date(2024, 1, b), t0 + dt.timedelta(days=b)) for b in (1, 2, 3)],
                                 "batch_id long, run_date date, started_at timestamp_ntz")
    marks = dims.history_marks(customers, runs, dims.DEFAULT_MARK)
    got_marks = sorted((r["batch_id"], r["mark"], r["advanced"]) for r in marks.collect())
    assert got_marks == [(1, t0, True), (2, t0, False), (3, t0 + dt.timedelta(days=2), True)]
    empty = spark.createDataFrame([], "customer_id long, version int, first_name string, last_name string, "
                                      "email string, city string, country string, segment string, "
                                      "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
                                      "batch_id long")
    versions, outcomes = dims.apply_dim_customer_history(empty, customers, runs, marks)
    assert sorted((r["version"], r["city"]) for r in versions.collect()) == [(1, "MADRID"), (2, "SORIA")]
    assert sorted((r["batch_id"], r["outcome"]) for r in outcomes.collect()) == [(1, "inserted"), (3, "updated")]
