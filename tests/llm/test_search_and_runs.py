"""Ranked search, exact inner products and periodic runs against brute force, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from staygate.llm import exact_top_k, ranked_search
from staygate.llm.exact_top_k import highest_scores
from staygate.llm.periodic_runs import collapse_runs, find_runs
from staygate.llm.ranked_search import rank_documents


def terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked_by_brute_force(docs, asked, k):
    found = {key: Counter(terms(text)) for key, text in docs.items() if terms(text)}
    n_docs, n_words = len(found), sum(c.total() for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for query, text in asked.items():
        scores = []
        for key, counts in found.items():
            m = 10 + 90 * counts.total() * n_docs // n_words
            score = sum(weight[t] * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(terms(text)) if t in counts)
            scores += [(-score, key)] if score else []
        rows += [(query, rank, key, -less) for rank, (less, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard_words,block_terms", [(2_000_000, 500_000), (3000, 200)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, shard_words, block_terms):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    draw = random.Random(5)
    words = [f"W{int(draw.paretovariate(0.7))}" for _ in range(6000)] + ["Ärger", "中文", "x_y", "ÄRGER"]
    docs = {i: " ".join(draw.choices(words, k=draw.choice([1, 5, 40]))) for i in range(300)}
    docs |= {300 + i: docs[7] for i in range(60)} | {400: None, 401: "", 402: "?! .", 403: "w1 " * 20_000}
    asked = {i: " ".join(draw.choices(words, k=25)) for i in range(20)} | {20: None, 21: "nowhere", 22: docs[7], 23: "w1 W1"}
    table = spark.createDataFrame([(k, t, "old") for k, t in docs.items()], "doc_id long, text string, Term string").repartition(3)
    queries = spark.createDataFrame([(k, t, 1) for k, t in asked.items()], "item_id int, text string, df int")
    found = rank_documents(table, queries, k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_by_brute_force(docs, asked, 10)


def test_ranked_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "b a"), (3, "a b"), (None, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "a"), ("x", "a"), ("x", "B"), (None, "c")], "item_id string, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, asked).collect()]
    assert Counter(found) == Counter([(q, r, d) for q in (None, "x") for r, d in ((1, 3), (2, None), (3, None))])
    assert rank_documents(docs.limit(0), asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0


def highest_by_brute_force(vectors, queries, k):
    rows = []
    for query in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), key) for key, v in vectors.items()
                        if key != query and len(v) == len(vectors[query]))
        rows += [(query, rank, key, -less) for rank, (less, key) in enumerate(scores[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("size", [1.0, 1e-4, 3e5])
def test_highest_scores_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(exact_top_k, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(exact_top_k, "VECTORS_AT_ONCE", 50)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 8)) * size
    vectors[100:400] = vectors[100]  # far more ties than are asked for
    rows = {i: v.tolist() for i, v in enumerate(vectors)} | {700: [size] * 3, 710: [-size] * 3, 720: [0.0] * 8}
    odd = [(800, None), (810, [float("nan")] * 8), (820, [None] + [1.0] * 7), (830, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(k, v, 5) for k, v in [*rows.items(), *odd]], "vec_id long, embedding array<double>, rank int")
    found = highest_scores(table.repartition(4), table.filter("vec_id % 10 = 0"), k=10)
    whole = {key: [math.floor(1024 * x) for x in v] for key, v in rows.items()}
    assert sorted(map(tuple, found.collect())) == highest_by_brute_force(whole, [i for i in rows if i % 10 == 0], 10)
    assert highest_scores(table.limit(0), table).count() == highest_scores(table, table.limit(0)).count() == 0


def runs_by_brute_force(words, min_length=6, min_periods=4):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            whole = end - start >= max(min_length, min_periods * period)
            # A run of a smaller period that covers this one holds the smallest period.
            if whole and not any(s <= start and s + n >= end and period % p == 0 for s, n, p in found):
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed_by_brute_force(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_brute_force(spark):
    draw = random.Random(9)
    texts = [None, "", " \t\n", "ha " * 5, "ha\n" * 6, "a b " * 4, "x" * 50_000, "é é " * 9, "a b c d e f " * 300 + "a b"]
    for _ in range(150):
        words = [draw.choice("ab" if draw.random() < 0.5 else "abcdef") for _ in range(draw.randrange(90))]
        block = draw.choices("abc", k=draw.randrange(1, 12))
        at = draw.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + block * draw.randrange(2, 7) + words[at:]))
    table = spark.createDataFrame([(i, t, "old", "own") for i, t in enumerate(texts)], "doc_id long, text string, Runs string, _id string")
    rows = {r["doc_id"]: r for r in collapse_runs(table).collect()}
    assert len(rows) == len(texts) and rows[0]["_id"] == "own"
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_brute_force(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs, text
        assert rows[i]["collapsed"] == collapsed_by_brute_force(words, runs)
    assert collapse_runs(table.limit(0)).count() == 0


def test_shorter_runs_on_demand():
    draw = random.Random(2)
    for _ in range(300):
        words = draw.choices([b"a", b"b"], k=draw.randrange(40))
        found = [tuple(r) for r in find_runs([words], 3, 3).tolist()]
        assert found == runs_by_brute_force(words, 3, 3)
