"""Archive replacement and restore, and order-independent current-state merges."""

from __future__ import annotations

import glob
import os
import tempfile
import threading

from pyspark.sql import functions as F
from pyspark.sql import types as T
from staygate.sinks.archive import archive_lines, read_archive, restore_file
from staygate.sinks.current_table import CurrentTable


def test_rearchiving_replaces_only_that_file(spark):
    # Made-up landed lines, including a blank line, a repeated line and non-ASCII text.
    a = [("landing/s1/reviews-2025-01-01.csv", i + 1, line) for i, line in
         enumerate(["review_id,listing_id", 'r1,"multi', 'line"', "", "r2,Ünïcode ✓", "r2,Ünïcode ✓"])]
    b = [("landing/s1/bookings-2025-01-01.csv", 1, "booking_id"), ("landing/s1/bookings-2025-01-01.csv", 2, "b1")]
    schema = "file_name string, line_no long, line string"
    root = tempfile.mkdtemp(prefix="run-archive-")
    archive_lines(spark.createDataFrame(a + b, schema), root)
    archive_lines(spark.createDataFrame(a[:2], schema), root)
    got = sorted(tuple(r) for r in read_archive(spark, root).collect())
    assert got == sorted(a[:2] + b)
    archive_lines(spark.createDataFrame(a, schema), root)
    out = os.path.join(tempfile.mkdtemp(prefix="run-restore-"), "file")
    restore_file(read_archive(spark, root), a[0][0], out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(out + "/part-*")))
    assert text == "\n".join(line for _, _, line in a) + "\n"


def test_current_table_merge_is_order_independent(spark):
    rows = [("k1", 1, 10.0, "x"), ("k1", 2, 5.0, "y"), ("k2", 1, float("nan"), "z"),
            ("k2", 1, 3.0, "w"), ("k3", 5, 1.0, None), (None, 9, 9.0, "dropped")]
    df = spark.createDataFrame(rows, "k string, v long, price double, payload string")
    first, second = df.filter(F.col("v") <= 1), df.filter(F.col("v") > 1)
    results = []
    for order in ([first, second], [second, first], [df, first, df]):
        t = CurrentTable(spark, tempfile.mkdtemp(prefix="run-current-") + "/t", "k", ["v", "price"], 4)
        for part in order:
            t.merge(part)
        results.append(sorted((r.k, r.v, str(r.price), r.payload) for r in t.read().collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [("k1", 2, "5.0", "y"), ("k2", 1, "nan", "z"), ("k3", 5, "1.0", None)]


def test_merging_known_versions_again_writes_nothing(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "state"), "id", ["at"], buckets=4)
    rows = spark.createDataFrame([(f"k{i}", i, None if i % 2 else 1.5) for i in range(20)], "id string, at int, price double")
    table.merge(rows)
    files = sorted(tmp_path.rglob("*.parquet"))
    table.merge(rows)
    table.merge(rows.withColumn("at", rows.at - 1))
    assert sorted(tmp_path.rglob("*.parquet")) == files
    table.merge(rows.filter("at = 3").withColumn("price", rows.at * 2.0))
    assert {r.id: r.price for r in table.read().collect()} == {f"k{i}": 6.0 if i == 3 else None if i % 2 else 1.5 for i in range(20)}
