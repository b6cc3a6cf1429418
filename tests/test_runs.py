"""Whole runs of landed files, the tables they leave behind, and the history of bookings.  Landed rows written
here are made up."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import itertools
import math
import random
import re

import pytest

from staygate.feeds import BOOKINGS
from staygate.sinks.history import VersionHistory

NAME = "landing/s1/bookings-2025-01-0{}.csv"


def booking(key, price="100", guests="2"):
    return f"{key},l1,g1,2025-01-01,2025-02-01,2025-02-03,{guests},{price}"


def lines(spark, files):
    return spark.createDataFrame([(name, i, line) for name, text in files.items() for i, line in enumerate(["header", *text], 1)],
                                 "file_name string, line_no long, line string")


def contents(warehouse, feed=BOOKINGS):
    """What every table holds, with the landed file of each row."""
    tables = warehouse.tables(feed)
    return {name: sorted(map(str, tables.read(name).collect())) for name in tables.tables}


def test_history_does_not_depend_on_the_order_of_files(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 1, day)
    files = [[("a", at(1), 1.0, None), ("a", at(1), 0.5, 9), ("b", at(1), math.nan, 2), (None, at(1), 1.0, 1)],
             [("a", at(2), 2.0, 1), ("b", at(2), math.nan, 2)],
             [("a", at(3), 1.0, None), ("c", at(3), 0.0, 1), ("c", None, 5.0, 1)]]
    want = {("a", 1, at(1), at(2), 1.0, None), ("a", 2, at(2), at(3), 2.0, 1), ("a", 3, at(3), None, 1.0, None),
            ("b", 1, at(1), None, "nan", 2), ("c", 1, at(3), None, 0.0, 1)}
    orders = [*itertools.permutations(range(3)), (1, 0, 1, 2, 0)]
    for n, order in enumerate(random.Random(1).sample(orders, 4)):
        history = VersionHistory(spark, f"{tmp_path}/{n}", "id", "at", ["price", "guests"])
        for i in order:
            history.merge(spark.createDataFrame(files[i], "id string, at timestamp, price double, guests int"))
        found = {tuple("nan" if v != v else v for v in r) for r in history.read().collect()}
        assert found == want
    assert {(r["id"], r["version"]) for r in history.as_of(at(2)).collect()} == {("a", 2), ("b", 1)}
