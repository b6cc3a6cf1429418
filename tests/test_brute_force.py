"""Queries without a fixed SQL statement, checked against brute-force versions on the tables."""

from __future__ import annotations

import csv
import io
import math
import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staygate.plans import dimensions, models, raw
from staygate.plans.common import CURRENT_BOOKINGS_SQL, UTC_DAY_SQL, agreed_sql
from staygate.plans.gate import stratified_reject_sample
from tests.statements import duck


@pytest.fixture(params=["scale", "odd"])
def tables(request, sf_dir, odd_dir):
    return sf_dir if request.param == "scale" else odd_dir


def test_review_lines_parse_matches_csv_module(spark, tables):
    con = duck(tables)
    lines = con.execute("SELECT file_name, line_no, line FROM feed_lines "
                        "WHERE file_name LIKE '%/reviews-%' ORDER BY 1, 2").fetchall()
    files = {}
    for name, no, line in lines:
        files.setdefault(name, []).append((no, line))
    want = set()
    for name, rows in files.items():
        text = "\n".join(line for _, line in rows)
        starts, pos = [], 0
        for no, line in rows:
            starts.append((pos, no))
            pos += len(line) + 1
        reader = csv.reader(io.StringIO(text, newline=""), strict=False)
        first_lines = []
        line_no = 1
        for rec in reader:
            first_lines.append((line_no, rec))
            line_no = reader.line_num + 1
        for no, rec in first_lines:
            if no == 1 or not rec:
                continue
            vals = [(rec[i] if i < len(rec) and rec[i] != "" else None) for i in range(5)]
            want.add((name, no, *vals[:4]))
    got = {(r.file_name, r.line_no, r.review_id, r.listing_id, r.guest_id, r.review_text)
           for r in raw.review_lines_parse(spark, tables).collect()}
    assert got == want


def test_guest_clusters_union_find(spark, tables):
    rows = duck(tables).execute("SELECT guestId, name, email, joinedOn FROM guests "
                                "WHERE guestId IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for gid, name, email, joined in rows:
        find(gid)
        if email is not None and "@" in email:
            by_key.setdefault(("e", email.strip().lower()), []).append(gid)
        if name is not None and joined is not None:
            by_key.setdefault(("n", name, joined), []).append(gid)
    for members in by_key.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for g in parent:
        comp.setdefault(find(g), []).append(g)
    want = {g: (min(comp[find(g)]), len(comp[find(g)])) for g in parent}
    got = {r.guestId: (r.cluster_id, r.cluster_size)
           for r in dimensions.guest_identity_clusters(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("query,table,key", [(dimensions.listing_dimension_current, "listings", "listingId"),
                                             (dimensions.guest_dimension_current, "guests", "guestId")])
def test_dimension_current_keeps_whole_rows(spark, tables, query, table, key):
    con = duck(tables)
    distinct = con.execute(f"SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL").fetchall()
    versions = {}
    for row in distinct:
        versions.setdefault(row[0], set()).add(tuple("nan" if isinstance(v, float) and math.isnan(v) else v
                                                    for v in row))
    got = query(spark, tables).collect()
    assert len(got) == len(versions)
    for r in got:
        row = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in list(r)[:-1])
        assert r.versions == len(versions[r[key]]) and row in versions[r[key]]


def test_stratified_sample_counts(spark, tables):
    got = {(r.feed, str(r.load_date)): r["count"] for r in
           stratified_reject_sample(spark, tables).groupBy("feed", "load_date").count().collect()}
    from staygate.plans import gate
    totals = {}
    for feed, fn in (("bookings", gate.booking_rejects), ("payments", gate.payment_rejects),
                     ("reviews", gate.review_rejects)):
        for r in fn(spark, tables).select(F.regexp_extract("feed_file", r"(\d{4}-\d{2}-\d{2})", 1)
                                          .alias("d")).collect():
            totals[(feed, r.d)] = totals.get((feed, r.d), 0) + 1
    assert got == {k: min(20, v) for k, v in totals.items()}


def test_models_meet_quality_bars(spark, sf_dir):
    import numpy as np
    p = models.booking_price_model(spark, sf_dir).toPandas()
    rows = models.price_features(spark, sf_dir)
    mean = rows.filter(~F.col("booking_id").endswith("0")).agg(F.avg("label")).first()[0]
    err = np.mean(np.abs(np.log(p.predicted_price) - np.log(p.price)))
    base = np.mean(np.abs(mean - np.log(p.price)))
    assert (p.predicted_price > 0).all() and err <= 0.8 * base
    s = models.review_sentiment_model(spark, sf_dir).toPandas()
    assert len(s) > 0 and (s.label == s.predicted).mean() >= 0.85


def test_demand_forecast_is_the_mean_of_four_like_weekdays(spark, tables):
    con = duck(tables)
    stays = con.execute(
        f"WITH {CURRENT_BOOKINGS_SQL}, {agreed_sql('listings', 'listingId', ['cityId'], 'la')} "
        f"SELECT cityId, {UTC_DAY_SQL.format('booking_date')}, {UTC_DAY_SQL.format('check_in_time')}, "
        f"{UTC_DAY_SQL.format('check_out_time')} FROM cur LEFT JOIN la ON listingId = listing_id").fetchall()
    origin = max(booked for _, booked, _, _ in stays)
    nights = Counter((city, start + timedelta(n)) for city, _, start, end in stays if city is not None
                     for n in range((end - start).days))
    want = {}
    for city in {city for city, _ in nights}:
        for ahead in range(1, 29):
            day = origin + timedelta(ahead)
            like = [day - timedelta(7 * w) for w in range(1, 9)]
            mean = sum(nights[city, d] for d in [d for d in like if d <= origin][:4]) / 4
            want[city, day] = (nights[city, day], max(mean, nights[city, day]))
    got = {(r.cityId, r.day): (r.on_the_books, r.forecast_nights)
           for r in models.nightly_demand_forecast(spark, tables).collect()}
    assert got == want
