"""Main text of web pages by removal of site templates.

Every page's elements are hashed with all that is in them, and Spark counts with how many different
main contents of a host each hash occurs.  Subtrees that recur with many belong to the site's
template and are deleted.  Copies of a page have one content, so they count once; paragraphs of an
article are exempt, since they recur in near copies as well.  What is left of menus, notices,
adverts and the like is known by element or class name.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygate.llm.page_tree import Page, blocks, read_page, text_hash
from staygate.llm.rows import add_columns, free_name
from staygate.session import new_work_dir

# Elements, and words of names in class, id or role, that mark what is not part of the main text.
SIDE_ELEMENTS = frozenset("head nav footer aside form button dialog menu".split())
SIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice
    popup promo related share sidebar social sponsor sponsored subscribe widget""".split())
# Words that only say where or how large a part of the page is; with any other word, as in 'social-history' or
# 'ad-hoc', a name tells of the text instead.
LAYOUT_WORDS = frozenset("""area bar block body bottom box button buttons column container content form global group header
    inner item items left link links list main message module overlay page panel post posts right section signup site
    slot top unit wrap wrapper""".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption table tr td th dl dt dd".split())
MAIN_ELEMENTS = ("article", "main")


def host_of(url: Column) -> Column:
    """The host of an address in lower case; null and odd addresses share the empty host."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_pages: int = 10) -> DataFrame:
    """``pages`` with ``main_text``: the blocks of the article, one a line; empty if there is none.

    A subtree on at least ``min_pages`` pages of a host that differ in their main content is part of
    its template.  A null page is empty; a page with a null id keeps what recurs.  A page is read
    whole, whatever its size.
    """
    spark = pages.sparkSession
    seen = add_columns(pages.select(F.col(id_col).alias("_id"), host_of(F.col(url_col)).alias("_host"),
                                    F.col(html_col).alias("_html")), ["_html"], "_content long, _subtrees array<long>", _hashes)
    subtrees = (seen.filter(F.col("_id").isNotNull())
                .select("_id", "_host", "_content", F.explode("_subtrees").alias("_subtree")))
    # Few subtrees are on enough pages at all, so contents are told apart for those only.
    frequent = (subtrees.groupBy("_host", "_subtree").agg(F.count(F.lit(1)).alias("_pages"))
                .filter(F.col("_pages") >= min_pages).drop("_pages"))
    # Written, so that their size decides how they are joined: small ones spare the pages a shuffle.
    folder = new_work_dir(spark, "page-templates")
    subtrees.join(frequent, ["_host", "_subtree"]).write.parquet(f"{folder}/frequent")
    found = spark.read.parquet(f"{folder}/frequent")
    recurring = (found.select("_host", "_subtree", "_content").distinct().groupBy("_host", "_subtree")
                 .agg(F.count(F.lit(1)).alias("_contents")).filter(F.col("_contents") >= min_pages))
    (found.join(recurring, ["_host", "_subtree"]).groupBy("_id").agg(F.collect_list("_subtree").alias("_template"))
     .write.parquet(f"{folder}/recurring"))
    key, template = free_name(pages, "_id"), free_name(pages, "_template")
    templates = spark.read.parquet(f"{folder}/recurring").toDF(key, template)
    marked = pages.join(templates, F.col(f"`{id_col}`") == F.col(key), "left").drop(key)
    return add_columns(marked, [html_col, template], "main_text string", _texts).drop(template)


def _hashes():
    def compute(htmls):
        pages = [read_page(h or "") for h in htmls]
        return [pa.array([text_hash(main_text(p, frozenset())) for p in pages], pa.int64()),
                pa.array([subtree_hashes(p) for p in pages], pa.list_(pa.int64()))]
    return compute


def _texts():
    def compute(htmls, templates):
        return [pa.array([main_text(read_page(h or ""), frozenset(t or ())) for h, t in zip(htmls, templates)],
                         pa.string())]
    return compute


@lru_cache(10_000)
def is_side_name(name: str) -> bool:
    """Whether a name such as 'ad', 'cookie-banner' or 'sidebar_left-2' is made of side and layout words alone."""
    words = [w for w in re.split(r"[_-]+", name) if w and not w[0].isdigit()]
    return not SIDE_NAMES.isdisjoint(words) and all(w in SIDE_NAMES or w in LAYOUT_WORDS for w in words)


def _named_aside(page: Page) -> set[int]:
    """Elements that class, id or role marks as side matter.

    On the page itself, or on what holds most of its text, words such as 'right-sidebar' tell of the
    layout instead.  Links and ``SIDE_ELEMENTS`` do not count as text here.
    """
    named = {i for i, e in enumerate(page.elements) if any(map(is_side_name, e.names)) and e.tag not in ("html", "body")}
    if not named:
        return named
    sizes = [0] * len(page.elements)
    for i, text in page.runs:
        sizes[i] += len(text.strip()) if text else 0
    for i in range(len(page.elements) - 1, 0, -1):
        if page.elements[i].tag != "a" and page.elements[i].tag not in SIDE_ELEMENTS:
            sizes[page.elements[i].parent] += sizes[i]
    return {i for i in named if 2 * sizes[i] <= sizes[0]}


def _main_element(page: Page, aside: set[int]) -> int:
    """The longest article, else the longest main element, else the whole page."""
    for tag in MAIN_ELEMENTS:
        if found := [(e.start - e.end, i) for i, e in enumerate(page.elements) if e.tag == tag and i not in aside]:
            return min(found)[1]
    return 0


def _inside(page: Page, top: int) -> list[bool]:
    """Whether each element is ``top`` or below it; parents come before their children."""
    inside = [top == 0]
    for i, element in enumerate(page.elements[1:], 1):
        inside.append(i == top or inside[element.parent])
    return inside


def template_candidates(page: Page) -> list[int]:
    """Elements that may belong to a template: all but links, what holds the main text and its prose."""
    main = _main_element(page, _named_aside(page))
    held, above = _inside(page, main), set()
    while main > 0:
        above.add(main)
        main = page.elements[main].parent
    prose = held if above else [False] * len(held)
    return [i for i, e in enumerate(page.elements[1:], 1)
            if i not in above and e.tag not in ("a", "head", "body", "li") and not (prose[i] and e.tag in PROSE)]


def subtree_hashes(page: Page) -> list[int]:
    return list({page.digest(page.elements[i]) for i in template_candidates(page)})


def main_text(page: Page, template: frozenset[int]) -> str:
    """Text of the main element less template subtrees and side matter."""
    aside = _named_aside(page)
    main = _main_element(page, aside)
    # The only article or main element is text of the page, whatever its names.
    for tag in MAIN_ELEMENTS:
        if len(found := [i for i, e in enumerate(page.elements) if e.tag == tag]) == 1:
            aside.discard(found[0])
    kept = _inside(page, main)
    recurring = {i for i in template_candidates(page) if page.digest(page.elements[i]) in template} if template else ()
    for i, element in enumerate(page.elements[1:], 1):
        side = (element.tag in SIDE_ELEMENTS or i in aside
                or element.tag == "header" and page.elements[main].tag != "article")
        if i != main and kept[i] and (i in recurring or side or not kept[element.parent]):
            kept[i] = False
    return "\n".join(blocks(page.runs, kept))
