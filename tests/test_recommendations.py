"""Similar listings against a SQL statement, and similar keys against brute force."""

import random
import re

import pytest

from staygate.operators import similar
from staygate.operators.similar import most_similar
from staygate.plans.recommendations import RECOMMENDATIONS_SQL, listing_recommendations
from tests.statements import assert_same, duck


@pytest.mark.parametrize("which", ["scale", "odd"])
def test_recommendations_match_statement(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "scale" else odd_dir
    assert_same(listing_recommendations(spark, d), duck(d), RECOMMENDATIONS_SQL)


@pytest.mark.parametrize("busy", [0, 4, 12, 1000])
def test_similar_keys_equal_brute_force(spark, busy):
    draw = random.Random(busy)
    # Members 0 to 4 are in most keys, the others in few.
    rows = [(key, m) for key in range(45) for m in range(5) if draw.random() < 0.6]
    rows += [(draw.randrange(45), draw.randrange(5, 60)) for _ in range(150)]
    sets = {}
    for key, m in rows:
        sets.setdefault(key, set()).add(m)
    want = {}
    for a in sets:
        scored = sorted((-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in sets if a != b and len(sets[a] & sets[b]) >= 2)
        for rank, (less, b) in enumerate(scored[:3], 1):
            want[a, rank] = (b, len(sets[a] & sets[b]), -less)
    table = spark.createDataFrame([*rows, *rows[:9], (None, 1), (1, None)], "key long, member int")
    found = most_similar(table, "key", "member", k=3, busy=busy).collect()
    assert {(r["key"], r["rank"]): (r["other"], r["shared"], r["similarity"]) for r in found} == want


def test_similar_keys_of_nothing(spark):
    assert most_similar(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "PAIRS_PER_TASK", 50, raising=False)
    # 10 members with 20 keys each make 1900 pairs.
    found = most_similar(spark.range(200).selectExpr("id % 20 AS key", "id div 20 AS member"), "key", "member", k=1)
    assert {(r["key"], r["other"], r["shared"]) for r in found.collect()} == {(k, 0 if k else 1, 10) for k in range(20)}
    assert re.search(r"hashpartitioning\(member#\d+L?, 38\)", found._jdf.queryExecution().executedPlan().toString())
