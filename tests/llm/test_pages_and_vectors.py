"""Page archives, main text and nearest neighbours on small rows made up for the tests."""

import base64
import hashlib
import zipfile

import numpy as np
from pyarrow import fs

from staygate.llm.main_text import extract_main_text, main_text
from staygate.llm.page_tree import read_page
from staygate.llm.permutation_index import nearest
from staygate.llm.warc_zip import central_directory, mark_revisits, read_archives, write_archives


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/x", "same"), (2, None, "same"), (3, "http://a/ü?b=%20", "ö" * 200_000), (4, "", None), (5, "http://a", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = write_archives(mark_revisits(table.repartition(3)), str(tmp_path), "2025-01-01T00:00:00Z")
    rows = {r["page_id"]: r for r in read_archives(manifest, with_payload=True).collect()}
    for key, url, html in pages:
        data = (html or "").encode()
        assert rows[key]["url"] == url and rows[key]["payload_bytes"] == len(data)
        assert rows[key]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[key]["payload"] == (None if key in (1, 4) else data)
    assert {k: r["refers_to"] for k, r in rows.items()} == {1: 2, 2: None, 3: None, 4: 5, 5: None}
    assert read_archives(write_archives(mark_revisits(table.limit(0)), str(tmp_path), "2025")).count() == 0
    kept = {r["id"]: r["refers_to"] for r in mark_revisits(table, min_bytes=5).collect()}
    assert set(kept.values()) == {None}


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for i in range(5):
            archive.writestr(f"member{i}", b"x" * (i * 90))
        archive.comment = b"a comment"
    assert b"PK\6\6" in path.read_bytes()
    with fs.LocalFileSystem().open_input_file(str(path)) as source:
        found = central_directory(source, source.size())
    assert {n: m.size for n, m in found.items()} == {f"member{i}": i * 90 for i in range(5)}
    assert [m.header for m in found.values()] == [i.header_offset for i in zipfile.ZipFile(path).infolist()]


def test_main_text_without_the_site(spark):
    article = "<article><h1>T{0} &amp; more</h1><p>First\n line {0}<br>goes <b>on<p>Second<div class='share'>Share</div></article>"
    site = "<div><span>Our site</span> since 1999</div>"
    pages = [(i, f"https://Site.example/{i}", f"<title>t</title><script>'<p>'</script><nav>Menu</nav>{site}{article.format(i)}<footer>end")
             for i in range(12)]
    bare = [(i, "https://other.example/", f"<body>{site}<div><p>Only {i}</div><div id=comments>Nice!</div>") for i in range(20, 32)]
    odd = [(40, None, None), (41, "no address", ""), (42, "http://x/", "just <i>text"), (43, "http://x/", "<p>a &lt; b<!-- c --></p>" * 3000)]
    table = spark.createDataFrame([(*r, "old") for r in pages + bare + odd], "page_id long, url string, html string, main_text string")
    rows = {r["page_id"]: r["main_text"] for r in extract_main_text(table).collect()}
    assert rows[3] == "T3 & more\nFirst line 3 goes on\nSecond"
    assert rows[20] == "Only 20"
    assert [rows[i] for i in (40, 41, 42)] == ["", "", "just text"] and rows[43] == "\n".join(["a < b"] * 3000)
    assert extract_main_text(table.limit(0)).count() == 0


def test_main_text_keeps_copies(spark):
    site = "<div>Our site since 1999</div>"
    copied = f"<body>{site}<div>A long story<ul><li>with a list</li></ul></div><footer>Read {{0}} times</footer>"
    article = f"{site}<article><h1>Title</h1><section><div>Its text</div></section></article><footer>{{0}}</footer>"
    pages = [(i, "http://a/", copied.format(i)) for i in range(12)] + [(i, "http://a/", article.format(i)) for i in range(20, 32)]
    pages += [(i, "http://a/", f"<body>{site}<div>Page {i}</div>") for i in range(40, 52)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: r["main_text"] for r in extract_main_text(table).collect()}
    assert {rows[i] for i in range(12)} == {"A long story\nwith a list"}
    assert {rows[i] for i in range(20, 32)} == {"Title\nIts text"}
    assert rows[45] == "Page 45"


def test_hidden_elements_end_where_they_should():
    cases = {
        "a <svg/>b <math />c": "a b c",
        "a <svg><title/><g><path d='x'/><text>no</text></g><svg>no</svg>no</svg>b": "a b",
        "<div>a <object data=x>b</div><p>c</p><object>no<p>no</object>": "a b\nc",
        "<div>a <select class=ad>b</div><p>c": "a b\nc",
        "<svg-icon></svg-icon>a<title-bar>b</title-bar><p>c": "a\nb\nc",
        "a<script>'<p>'</script > b<style>no": "a b",
    }
    for html, text in cases.items():
        assert main_text(read_page(html), frozenset()) == text


def test_names_of_the_layout_do_not_drop_the_page():
    cases = {
        "<html class=no-comments><body class='right-sidebar'><p>Text</p><div class=sidebar>no</div>": "Text",
        "<nav>Menu</nav><div>Our site</div><article class='post share-enabled'><p>A long text</p><div class=share>no</div></article>": "A long text",
        "<div>A long line about our site</div><article class='post share'>Text</article>": "A long line about our site\nText",
        "<div>A long line about our site</div><article class='post share-enabled'>Text</article>": "Text",
        "<div class='page has-sidebar'><p>A long text</p><div class=related>no</div></div>": "A long text",
        "<div class=menu><a>A long link</a><a>and another</a></div><div>Text</div>": "Text",
    }
    for html, text in cases.items():
        assert main_text(read_page(html), frozenset()) == text


def test_names_of_the_text_do_not_drop_it():
    page = "<article><p>A text that is much longer than the part beside it</p><div class='{}'>part</div></article>"
    for name, kept in {"social-history": True, "ad-hoc": True, "related-work": True, "cookie-banner": False, "ad_slot-2": False,
                       "related-posts": False, "x social": False, "site-footer": False}.items():
        assert main_text(read_page(page.format(name)), frozenset()).endswith("part") == kept, name


def test_main_text_beside_columns_with_names_of_its_own(spark):
    site = "<div>Our site since 1999</div>"
    pages = spark.createDataFrame([(i, "http://a/", f"{site}<div>Page {i}</div>", i, "x", "y") for i in range(12)],
                                  "page_id long, url string, html string, _id int, _template string, MAIN_TEXT string")
    rows = extract_main_text(pages).collect()
    assert {(r["page_id"], r["main_text"], r["_id"], r["_template"]) for r in rows} == {(i, f"Page {i}", i, "x") for i in range(12)}


def test_neighbours_reach_recall(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 16))
    vectors[700:760] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1500, 20)) and all(len(f) == 20 for f in found.values())
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 12)))[:20]
        hits += len(set(best.tolist()) & {i for i, _ in near})
        assert all(abs(s - vectors[i] @ vectors[query]) < 1e-9 for i, s in near)
    assert hits / (20 * len(found)) >= 0.9
    assert [i for i, _ in found[720]] == [i for i in range(700, 721) if i != 720]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
    few = table.filter("vec_id < 4")
    assert nearest(few, few.filter("vec_id = 0")).count() == 3


def test_neighbours_in_large_groups(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(6000, 16))
    kind = random.permutation(6000) % 3
    vectors[kind == 0] = vectors[0]
    vectors[kind == 1] = vectors[1] + 1e-3 * random.normal(size=((kind == 1).sum(), 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, table.filter("vec_id % 40 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = {0: [], 1: [], 2: []}
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(6000), -scores))[:20].tolist()
        hits[kind[query]].append(len(set(best) & set(near)) / 20)
        assert kind[query] or near == best
    assert all(np.mean(h) >= 0.95 for h in hits.values())
