"""Removal of long lines that many documents share.

Lines are exploded, normalised and hashed; the number of distinct documents per hash decides which
lines go, and the rest are put together again by position.  For the count a document contributes each
of its long lines once, so counting rows counts documents and combines map-side, however common
a line is.  Everything runs in the JVM, in time that grows in proportion with a document's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space trimmed from a line before it is compared.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The normalised form by which lines are compared."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def line_hash(key: Column) -> Column:
    """128 bits of a line's key: at billions of lines, 64 bits alone would collide."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with ``text_col`` less its common lines, and ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``min_length`` characters and stands in at least
    ``min_documents`` documents stays only in the document with the largest id that holds it.
    A null or empty text is one empty line and comes back empty.  ``id_col`` is unique; a document
    with a null id neither counts nor loses lines.
    """
    lines = F.split(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), "\n", -1)
    own = docs.select(F.col(f"`{id_col}`").alias("id"), lines.alias("lines")).filter(F.col("id").isNotNull())
    once = own.select("id", F.explode(F.array_distinct(F.transform("lines", line_key))).alias("key"))
    common = (once.filter(_is_long(F.col("key"), min_length)).groupBy(line_hash(F.col("key")).alias("hash"))
              .agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
              .filter(F.col("documents") >= min_documents))
    placed = own.select("id", F.posexplode("lines").alias("place", "line")).select("id", "place", line_key(F.col("line")).alias("key"))
    lost = (placed.filter(_is_long(F.col("key"), min_length)).select("id", "place", line_hash(F.col("key")).alias("hash"))
            .join(common, "hash").filter(F.col("id") != F.col("keeper"))
            .groupBy("id").agg(F.collect_list("place").alias("lost")))

    # The other columns travel as one, so that no name of theirs can clash.
    results = {text_col.lower(), "n_lines", "n_dropped"}
    others = [c for c in docs.columns if c.lower() not in results]
    whole = docs.select(F.col(f"`{id_col}`").alias("id"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"), lines.alias("lines"))
    joined = whole.join(lost, "id", "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("lost"))
    kept = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(F.transform(places, lambda place: F.col("lines")[place]))
    done = joined.select("others", F.size("lines").cast("long").alias("total"),
                         F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("dropped"), F.array_join(kept, "\n").alias("text"))
    return done.select(*[F.col("others")[c].alias(c) for c in others], F.col("total").alias("n_lines"),
                       F.col("dropped").alias("n_dropped"), F.col("text").alias(text_col))


def _is_long(key: Column, min_length: int) -> Column:
    return F.char_length(key) >= min_length
