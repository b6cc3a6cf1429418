"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from pyspark.sql import functions as F

from staygate.operators.graph import connected_components
from staygate.operators.intervals import overlapping_stays
from staygate.operators.quantiles import exact_median
from staygate.operators.topk import top_k
from staygate.plans.gate import sample_per_stratum


def test_exact_median(spark):
    rnd = random.Random(5)
    rows = [("g%d" % (i % 4), rnd.choice([rnd.random() * 100, 7.0, 7.0])) for i in range(2001)]
    rows += [("single", 3.5), ("pair", 1.0), ("pair", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g][0] == len(vals)
        assert abs(got[g][1] - statistics.median(vals)) < 1e-9


def test_top_k_and_sample(spark):
    rows = [("a", i, float(i % 17)) for i in range(500)] + [("b", 1, 1.0), ("c", 2, None)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = top_k(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], 5).collect()
    assert sorted((r.g, r.rank) for r in got) == [("a", i) for i in range(1, 6)] + [("b", 1), ("c", 1)]
    a = sorted((r for r in got if r.g == "a"), key=lambda r: r.rank)
    brute = sorted((r for r in rows if r[0] == "a"), key=lambda r: (-r[2], r[1]))[:5]
    assert [r.id for r in a] == [r[1] for r in brute]
    sample = sample_per_stratum(df, ["g"], 20, seed=1).groupBy("g").count().collect()
    assert sorted((r.g, r["count"]) for r in sample) == [("a", 20), ("b", 1), ("c", 1)]


def test_overlapping_stays_brute_force(spark):
    rnd = random.Random(1)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(300):
        s = base + dt.timedelta(hours=rnd.randint(0, 24 * 60))
        e = s + dt.timedelta(hours=rnd.choice([0, 1, 5, 24, 48, 72, 200]))
        rows.append(("L%d" % rnd.randint(0, 4), "B%03d" % i, s, e))
    rows.append(("L0", "BX1", base + dt.timedelta(days=3), base + dt.timedelta(days=4)))
    rows.append(("L0", "BX2", base + dt.timedelta(days=3), base + dt.timedelta(days=4)))
    df = spark.createDataFrame(rows, "listing_id string, booking_id string, "
                                     "check_in_time timestamp, check_out_time timestamp")
    got = {r.booking_id: (r.overlaps, r.first_overlap) for r in overlapping_stays(df).collect()}
    want = {}
    for a in rows:
        if a[2] >= a[3]:
            continue
        others = [b for b in rows if b[0] == a[0] and b[1] != a[1] and b[2] < b[3]
                  and b[2] < a[3] and a[2] < b[3]]
        if others:
            want[a[1]] = (len(others), min(b[2] for b in others))
    assert got == want


def test_connected_components_union_find(spark):
    rnd = random.Random(9)
    nodes = ["n%03d" % i for i in range(200)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(120)]
    edges += [("n%03d" % i, "n%03d" % (i + 1)) for i in range(150, 180)]  # a long chain
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    got = connected_components(spark, spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.id: r.component for r in got.collect()} == want


def test_exact_median_with_heavy_ties(spark):
    rows = [("g", 5.0)] * 3000 + [("g", float(i)) for i in range(1000)] + [("h", 1.0), ("h", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    assert got["g"] == (4000, statistics.median([v for g, v in rows if g == "g"]))
    assert got["h"] == (2, 5.0)
