"""Reports over the raw physical lines of landed files: typed parses, header checks, the archive
and missing delivery days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygate.feeds import FEEDS
from staygate.functions.times import file_date, file_feed, file_source
from staygate.session import new_work_dir
from staygate.sinks.archive import archive_lines, read_archive
from staygate.sources import raw_lines
from staygate.sources.tables import read_table
from staygate.plans.gate import FEED_TABLES


def _lines(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def booking_lines_parse(spark, tables_dir):
    """Landed bookings files read with the fixed 8-column schema and permissive field rules."""
    return raw_lines.booking_records(_lines(spark, tables_dir))


def payment_lines_parse(spark, tables_dir):
    """Landed payments files read with the fixed 4-column schema; quoted fields unquoted."""
    return raw_lines.payment_records(_lines(spark, tables_dir))


def review_lines_parse(spark, tables_dir):
    """Landed reviews files read as CSV whose quoted text may span lines, text kept exactly."""
    return raw_lines.review_records(_lines(spark, tables_dir))


def raw_header_check(spark, tables_dir):
    """Each landed file's header line against its feed's declared column list."""
    lines = _lines(spark, tables_dir)
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), 1)).alias("data_lines"))
    expected = F.create_map(*[x for name, h in raw_lines.HEADERS.items() for x in (F.lit(name), F.lit(h))])
    feed = file_feed("file_name")
    out = per_file.select("file_name", feed.alias("feed"), "header",
                          F.element_at(expected, feed).alias("expected"), "data_lines")
    return out.select("file_name", "feed", "header", "expected",
                      F.coalesce(F.col("header") == F.col("expected"), F.lit(False)).alias("matches"),
                      F.col("data_lines").cast("long"))


def raw_feed_archive(spark, tables_dir):
    """Archive every landed file's lines compressed, archive them a second time (which replaces,
    never duplicates) and read the archive back."""
    archive_dir = new_work_dir(spark, "raw-archive")
    lines = _lines(spark, tables_dir)
    archive_lines(lines, archive_dir)
    archive_lines(lines, archive_dir)
    return read_archive(spark, archive_dir)


def missing_feed_days(spark, tables_dir):
    """Per feed and landing source: days between its first and last file with no file."""
    parts = []
    for name, feed in FEEDS.items():
        files = (read_table(spark, tables_dir, FEED_TABLES[name]).select("feed_file").distinct()
                 .select(file_source("feed_file").alias("source"), file_date("feed_file").alias("d"))
                 .filter(F.col("d").isNotNull()).distinct())
        span = files.groupBy("source").agg(F.min("d").alias("a"), F.max("d").alias("b"))
        days = span.select("source", F.explode(F.sequence("a", "b")).alias("d"))
        missing = days.join(files, ["source", "d"], "left_anti")
        parts.append(missing.select(F.lit(name).alias("feed"), "source", F.col("d").alias("missing_date")))
    return reduce(DataFrame.unionByName, parts)


# --- result statements (DuckDB SQL) ----------------------------------------------------------

_INT = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"
_DBL = ("CASE WHEN regexp_full_match({0}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "OR {0} = 'NaN' THEN TRY_CAST({0} AS DOUBLE) END")
_TS = ("CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
       "THEN timezone('UTC', TRY_CAST(TRY_CAST({0} AS DATE) AS TIMESTAMP)) "
       "WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
       "THEN timezone('UTC', TRY_CAST({0} AS TIMESTAMP)) "
       "WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})') "
       "THEN TRY_CAST({0} AS TIMESTAMPTZ) END")


def _f(i: int) -> str:
    return f"nullif(f[{i}], '')"


BOOKING_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM feed_lines
           WHERE file_name LIKE '%/bookings-%' AND line_no > 1 AND line <> '')
SELECT file_name, line_no, {_f(1)} AS booking_id, {_f(2)} AS listing_id, {_f(3)} AS guest_id,
       {_TS.format(_f(4))} AS booking_date, {_TS.format(_f(5))} AS check_in_time,
       {_TS.format(_f(6))} AS check_out_time, {_INT.format(_f(7))} AS no_of_guests,
       {_DBL.format(_f(8))} AS price
FROM l"""

_UNQ = ("CASE WHEN regexp_full_match({0}, '\"([^\"]|\"\")*\"') "
        "THEN replace(substr({0}, 2, length({0}) - 2), '\"\"', '\"') ELSE {0} END")

PAYMENT_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: {_UNQ.format('x')}) AS f
           FROM feed_lines WHERE file_name LIKE '%/payments-%' AND line_no > 1 AND line <> '')
SELECT file_name, line_no, {_f(1)} AS payment_id, {_f(2)} AS booking_id,
       {_DBL.format(_f(3))} AS amount, {_f(4)} AS payment_method
FROM l"""

HEADER_CHECK_SQL = """
WITH e(feed, expected) AS (VALUES
  ('bookings', 'booking_id,listing_id,guest_id,booking_date,check_in_time,check_out_time,no_of_guests,price'),
  ('payments', 'payment_id,booking_id,amount,payment_method'),
  ('reviews', 'review_id,listing_id,guest_id,review_text,rating')),
f AS (SELECT file_name, regexp_extract(file_name, '([A-Za-z_]+)-\\d{4}-\\d{2}-\\d{2}[^/]*$', 1) AS feed,
             max(CASE WHEN line_no = 1 THEN line END) AS header,
             count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
      FROM feed_lines GROUP BY 1)
SELECT file_name, f.feed, header, expected, coalesce(header = expected, false) AS matches, data_lines
FROM f LEFT JOIN e USING (feed)"""

ARCHIVE_SQL = "SELECT file_name, line_no, line FROM feed_lines"

MISSING_DAYS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (WITH f AS (SELECT DISTINCT regexp_extract(feed_file, '([^/]+)/[^/]+$', 1) AS source,
                   CAST(regexp_extract(feed_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})[^/]*$', 1) AS DATE) AS d
                   FROM {table}),
  s AS (SELECT source, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
        FROM f GROUP BY 1)
  SELECT '{feed}' AS feed, source, d AS missing_date FROM s
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.source = s.source AND f.d = s.d))"""
    for feed, table in FEED_TABLES.items())
