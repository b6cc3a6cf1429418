"""Quality-gate reports over the landed feed tables.

Each landed feed table holds the rows of every landed file, typed as the CSV reader delivers them,
with ``feed_file`` and ``landed_at``.  These reports expose the gate's two outputs (accepted and
rejected rows), the enrichment and fact shaping applied to accepted rows, and load statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygate.feeds import BOOKINGS, FEEDS, PAYMENTS, REVIEWS, Feed
from staygate.functions import rules as R
from staygate.functions.times import file_date, file_source
from staygate.operators import quality
from staygate.operators.conform import conform, loadable
from staygate.plans.common import (BOOKING_BAD_SQL, FILE_DATE_SQL, PAYMENT_BAD_SQL, REVIEW_BAD_SQL,
                                   unicode_lower_sql)
from staygate.sources.tables import read_table

FEED_TABLES = {"bookings": "booking_feed", "payments": "payment_feed", "reviews": "review_feed"}
EXTRA = ["feed_file", "landed_at"]


def landed(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, tables_dir, FEED_TABLES[feed.name])


# --- accepted / rejected rows --------------------------------------------------------------

def booking_accepted(spark, tables_dir):
    """Bookings rows that pass every rule, each distinct row once."""
    return quality.accepted(landed(spark, tables_dir, BOOKINGS), BOOKINGS)


def payment_accepted(spark, tables_dir):
    """Payments rows that pass every rule, each distinct row once."""
    return quality.accepted(landed(spark, tables_dir, PAYMENTS), PAYMENTS)


def review_accepted(spark, tables_dir):
    """Reviews rows that pass every rule, each distinct row once (text compared exactly)."""
    return quality.accepted(landed(spark, tables_dir, REVIEWS), REVIEWS)


def booking_rejects(spark, tables_dir):
    """Every failing bookings row, repeats kept, labelled with the rules it broke."""
    return quality.rejected(landed(spark, tables_dir, BOOKINGS), BOOKINGS)


def payment_rejects(spark, tables_dir):
    """Every failing payments row, repeats kept, labelled with the rules it broke."""
    return quality.rejected(landed(spark, tables_dir, PAYMENTS), PAYMENTS)


def review_rejects(spark, tables_dir):
    """Every failing reviews row, repeats kept, labelled with the rules it broke."""
    return quality.rejected(landed(spark, tables_dir, REVIEWS), REVIEWS)


# --- enrichment and fact shaping -------------------------------------------------------------

def booking_enrichment(spark, tables_dir):
    """Accepted bookings with stay length, booking week and weekday, price per guest and weekend
    flag.  ``booking_date`` becomes its UTC date."""
    acc = booking_accepted(spark, tables_dir)
    cols = BOOKINGS.columns + ["booking_duration", "week_of_year", "day_of_week",
                               "price_per_guest", "is_weekend_booking"] + EXTRA
    return BOOKINGS.enrich(acc).select(*cols)


def payment_method_normalized(spark, tables_dir):
    """Accepted payments with the method lower-cased; de-duplication happens first."""
    return PAYMENTS.enrich(payment_accepted(spark, tables_dir))


def review_enrichment(spark, tables_dir):
    """Accepted reviews with missing rating 0.0, missing text '' and a lower-cased text copy."""
    acc = review_accepted(spark, tables_dir)
    return REVIEWS.enrich(acc).select(*REVIEWS.columns, "review_text_lowercase", *EXTRA)


def booking_fact_conform(spark, tables_dir):
    """Accepted bookings in the Booking fact's shape, with rows lacking a guest count routed to
    the quarantine instead of the fact."""
    return conform(booking_accepted(spark, tables_dir), BOOKINGS, keep=["feed_file"])


# --- statistics --------------------------------------------------------------------------------

def rule_hit_counts(spark, tables_dir):
    """How often each quality rule of each feed fires over all landed rows (zeros included)."""
    parts = [quality.rule_hits(landed(spark, tables_dir, f), f) for f in FEEDS.values()]
    return reduce(DataFrame.unionByName, parts)


def _file_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Per landed file: input, rejected, accepted (distinct), duplicates and diverted rows.

    Rows are first collapsed to distinct whole rows with their multiplicity (one shuffle, combined
    map-side), then counted per file, so an exact row repeated many times costs one group entry.
    """
    bad = R.any_fired([r for _, r in feed.rules()])
    diverted = ~loadable(df, feed) if feed is BOOKINGS else F.lit(False)
    counted = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                 .withColumns({"_bad": bad, "_div": (~bad) & diverted}))
    per_file = counted.groupBy("feed_file").agg(
        F.sum("_n").alias("input_rows"),
        F.sum(F.when(F.col("_bad"), F.col("_n")).otherwise(0)).alias("rejected_rows"),
        F.sum(F.when(~F.col("_bad"), 1).otherwise(0)).alias("accepted_rows"),
        F.sum(F.when(F.col("_div"), 1).otherwise(0)).alias("diverted_rows"))
    return per_file.select(
        F.lit(feed.name).alias("feed"), "feed_file",
        F.col("input_rows").cast("long"), F.col("rejected_rows").cast("long"),
        F.col("accepted_rows").cast("long"),
        (F.col("input_rows") - F.col("rejected_rows") - F.col("accepted_rows"))
        .cast("long").alias("duplicates_removed"),
        F.col("diverted_rows").cast("long"))


def feed_load_counts(spark, tables_dir):
    """Load report: per feed and landed file, input, rejected, accepted, de-duplicated and
    diverted row counts.  input = rejected + accepted + duplicates_removed."""
    parts = [_file_counts(landed(spark, tables_dir, f), f) for f in FEEDS.values()]
    return reduce(DataFrame.unionByName, parts)


def _reason_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """(load_date, reason) per broken rule of each rejected row, repeats counted."""
    named = feed.rules()
    hits = df.select(file_date("feed_file").alias("load_date"), F.explode(F.array_compact(F.array(
        *[F.when(R.fired(rule), F.lit(name)) for name, rule in named]))).alias("reason"))
    if feed is not BOOKINGS:
        return hits
    # Accepted rows that the fact would refuse, once per distinct row per file.
    diverted = (quality.passing(df, feed).filter(~loadable(df, feed)).distinct()
                .select(file_date("feed_file").alias("load_date"),
                        F.lit("not_null:noOfGuests").alias("reason")))
    return hits.unionByName(diverted)


def quarantine_reasons_summary(spark, tables_dir):
    """Quarantined rows per feed, load date and reason; a row breaking two rules counts twice."""
    parts = [_reason_rows(landed(spark, tables_dir, f), f)
             .groupBy("load_date", "reason").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(f.name).alias("feed"), "load_date", "reason", "rows")
             for f in FEEDS.values()]
    return reduce(DataFrame.unionByName, parts)


def feed_quality_trend(spark, tables_dir):
    """Per feed, landing source and week (Monday) of the load date: landed files, input rows,
    rejected rows and the rejected share, to see whether a source's quality drifts."""
    parts = []
    for feed in FEEDS.values():
        df = landed(spark, tables_dir, feed)
        day = file_date("feed_file")
        monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
        bad = R.any_fired([r for _, r in feed.rules()])
        per = df.groupBy(F.lit(feed.name).alias("feed"), file_source("feed_file").alias("source"),
                         monday.alias("week_start")).agg(
            F.count_distinct("feed_file").alias("files"), F.count(F.lit(1)).alias("input_rows"),
            F.count(F.when(bad, 1)).alias("rejected_rows"))
        parts.append(per)
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("reject_share", F.col("rejected_rows") / F.col("input_rows"))


def reject_reason_trend(spark, tables_dir):
    """Per feed, broken rule and week (Monday) of the load date: quarantined rows, counted as in
    the quarantine summary, to tell which rule drives a change in a feed's reject share."""
    parts = []
    for f in FEEDS.values():
        rows = _reason_rows(landed(spark, tables_dir, f), f)
        monday = F.date_sub("load_date", F.pmod(F.dayofweek("load_date") + 5, F.lit(7)))
        parts.append(rows.groupBy(F.lit(f.name).alias("feed"), "reason", monday.alias("week_start"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, parts)


SAMPLE_PER_STRATUM = 20


def stratified_reject_sample(spark, tables_dir, per_stratum: int = SAMPLE_PER_STRATUM,
                             seed: int | None = None):
    """A uniform sample without replacement of ``min(per_stratum, n)`` rejected rows per feed and
    load date, for manual review.

    Each row gets an independent uniform random key; keeping the ``per_stratum`` smallest keys of a
    stratum is a uniform sample without replacement.  Ranking a whole stratum by key would put it
    in one task, so :func:`sample_per_stratum` ranks within salted buckets first.
    """
    parts = []
    for feed in FEEDS.values():
        rej = quality.rejected(landed(spark, tables_dir, feed), feed)
        parts.append(rej.select(F.lit(feed.name).alias("feed"),
                                file_date("feed_file").alias("load_date"),
                                F.col(feed.id_column).alias("record_id"), "feed_file"))
    rows = reduce(DataFrame.unionByName, parts)
    return sample_per_stratum(rows, ["feed", "load_date"], per_stratum, seed)


def sample_per_stratum(rows: DataFrame, strata: list[str], k: int, seed: int | None = None,
                       salts: int = 64) -> DataFrame:
    """Uniform sample of min(k, n) rows per stratum, without replacement, in two bounded steps.

    Step 1 ranks rows by a random key within (stratum, salt) buckets and keeps the k best of each
    bucket; step 2 ranks the at most ``k * salts`` survivors per stratum.  The k smallest keys of a
    stratum are always among the survivors, so the result equals a global top-k by key.
    """
    from pyspark.sql import Window

    key = F.rand(seed) if seed is not None else F.rand()
    keyed = rows.withColumn("_key", key).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col("_key")), F.lit(salts)))
    w1 = Window.partitionBy(*strata, "_salt").orderBy("_key")
    local = keyed.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*strata).orderBy("_key")
    best = local.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= k)
    return best.drop("_key", "_salt", "_r")


def quarantine_follow_up(spark, tables_dir):
    """Per quarantined record, when a valid row of the same id landed after its last rejected one;
    records without such a row are still open for review."""
    return reduce(DataFrame.unionByName, [_follow_up(landed(spark, tables_dir, feed), feed)
                                          for feed in FEEDS.values()])


def _follow_up(rows: DataFrame, feed: Feed) -> DataFrame:
    bad = R.any_fired([rule for _, rule in feed.rules()])
    if feed is BOOKINGS:  # the fact refuses bookings without a guest count
        bad = bad | F.col("no_of_guests").isNull()
    rows = rows.select(F.col(feed.id_column).alias("record_id"), "landed_at", bad.alias("bad")) \
        .filter(F.col("record_id").isNotNull())
    held = rows.filter("bad").groupBy("record_id").agg(
        F.count(F.lit(1)).alias("quarantined_rows"), F.max("landed_at").alias("last_quarantined_at"))
    # One row per id and landing time, so that an id repeated in many rows stays small in the join.
    valid = rows.filter("NOT bad").select(F.col("record_id").alias("valid_id"),
                                          F.col("landed_at").alias("valid_at")).distinct()
    later = (F.col("record_id") == F.col("valid_id")) & (F.col("valid_at") >= F.col("last_quarantined_at"))
    return (held.join(valid, later, "left")
            .groupBy(F.lit(feed.name).alias("feed"), "record_id", "quarantined_rows", "last_quarantined_at")
            .agg(F.min("valid_at").alias("resolved_at")))


# --- result statements (DuckDB SQL) ----------------------------------------------------------

_BAD = {"bookings": BOOKING_BAD_SQL, "payments": PAYMENT_BAD_SQL, "reviews": REVIEW_BAD_SQL}
_REASONS = {
    "bookings": [("required", "booking_id IS NULL OR listing_id IS NULL OR guest_id IS NULL OR "
                  "booking_date IS NULL OR check_in_time IS NULL OR check_out_time IS NULL OR price IS NULL"),
                 ("price", "price <= 0"), ("stay_order", "check_in_time > check_out_time")],
    "payments": [("required", "payment_id IS NULL OR booking_id IS NULL OR amount IS NULL OR "
                  "payment_method IS NULL"), ("amount", "amount <= 0")],
    "reviews": [("required", "review_id IS NULL OR listing_id IS NULL"),
                ("rating", "rating < 1 OR rating > 5")],
}


def _accepted_sql(feed: str) -> str:
    return f"SELECT DISTINCT * FROM {FEED_TABLES[feed]} WHERE NOT {_BAD[feed]}"


def _rejects_sql(feed: str) -> str:
    reasons = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END"
                        for name, cond in _REASONS[feed])
    return f"SELECT *, concat_ws(',', {reasons}) AS reject_reasons FROM {FEED_TABLES[feed]} WHERE {_BAD[feed]}"


ACCEPTED_BOOKINGS_SQL = _accepted_sql("bookings")
ACCEPTED_PAYMENTS_SQL = _accepted_sql("payments")
ACCEPTED_REVIEWS_SQL = _accepted_sql("reviews")
REJECTED_BOOKINGS_SQL = _rejects_sql("bookings")
REJECTED_PAYMENTS_SQL = _rejects_sql("payments")
REJECTED_REVIEWS_SQL = _rejects_sql("reviews")

ENRICHED_BOOKINGS_SQL = f"""
SELECT booking_id, listing_id, guest_id, CAST(timezone('UTC', booking_date) AS DATE) AS booking_date,
       check_in_time, check_out_time, no_of_guests, price,
       (floor(epoch(check_out_time)) - floor(epoch(check_in_time))) / 3600 AS booking_duration,
       CAST(weekofyear(timezone('UTC', booking_date)) AS INT) AS week_of_year,
       CAST(dayofweek(timezone('UTC', booking_date)) + 1 AS INT) AS day_of_week,
       price / nullif(CAST(no_of_guests AS DOUBLE), 0) AS price_per_guest,
       dayofweek(timezone('UTC', booking_date)) IN (0, 6) AS is_weekend_booking,
       feed_file, landed_at
FROM ({ACCEPTED_BOOKINGS_SQL}) a"""

NORMALIZED_PAYMENTS_SQL = f"""
SELECT payment_id, booking_id, amount, lower(payment_method) AS payment_method, feed_file, landed_at
FROM ({ACCEPTED_PAYMENTS_SQL}) a"""

ENRICHED_REVIEWS_SQL = f"""
SELECT review_id, listing_id, guest_id, coalesce(review_text, '') AS review_text,
       coalesce(rating, 0.0) AS rating, {unicode_lower_sql("coalesce(review_text, '')")} AS review_text_lowercase,
       feed_file, landed_at
FROM ({ACCEPTED_REVIEWS_SQL}) a"""

CONFORMED_BOOKINGS_SQL = f"""
SELECT booking_id AS bookingId, listing_id AS listingId, guest_id AS guestId,
       booking_date AS bookingDate, check_in_time AS checkInTime, check_out_time AS checkOutTime,
       CAST(no_of_guests AS BIGINT) AS noOfGuests, price, feed_file,
       CASE WHEN no_of_guests IS NULL THEN 'quarantine' ELSE 'fact' END AS target,
       CASE WHEN no_of_guests IS NULL THEN 'not_null:noOfGuests' END AS reason
FROM ({ACCEPTED_BOOKINGS_SQL}) a"""

RULE_HITS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{name}' AS rule, "
    f"CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) AS hits FROM {FEED_TABLES[feed]}"
    for feed, rules in _REASONS.items() for name, cond in rules)

LOAD_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, i.feed_file, i.n AS input_rows, i.bad AS rejected_rows,
       coalesce(a.acc, 0) AS accepted_rows, i.n - i.bad - coalesce(a.acc, 0) AS duplicates_removed,
       coalesce(a.div, 0) AS diverted_rows
FROM (SELECT feed_file, count(*) AS n, count(*) FILTER (WHERE {_BAD[feed]}) AS bad
      FROM {FEED_TABLES[feed]} GROUP BY feed_file) i
LEFT JOIN (SELECT feed_file, count(*) AS acc,
                  {"count(*) FILTER (WHERE no_of_guests IS NULL)" if feed == "bookings" else "0"} AS div
           FROM ({_accepted_sql(feed)}) x GROUP BY feed_file) a USING (feed_file)"""
    for feed in _REASONS)

QUARANTINE_REASONS_SQL = " UNION ALL ".join(
    [f"SELECT '{feed}' AS feed, {FILE_DATE_SQL.format('feed_file')} AS load_date, '{name}' AS reason, "
     f"count(*) AS rows FROM {FEED_TABLES[feed]} WHERE coalesce({cond}, false) GROUP BY 1, 2, 3"
     for feed, rules in _REASONS.items() for name, cond in rules]
    + [f"SELECT 'bookings', {FILE_DATE_SQL.format('feed_file')}, 'not_null:noOfGuests', count(*) "
       f"FROM ({ACCEPTED_BOOKINGS_SQL}) a WHERE no_of_guests IS NULL GROUP BY 1, 2, 3"])

QUALITY_TREND_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, regexp_extract(feed_file, '([^/]+)/[^/]+$', 1) AS source,
       CAST(date_trunc('week', {FILE_DATE_SQL.format('feed_file')}) AS DATE) AS week_start,
       count(DISTINCT feed_file) AS files, count(*) AS input_rows,
       count(*) FILTER (WHERE {_BAD[feed]}) AS rejected_rows,
       count(*) FILTER (WHERE {_BAD[feed]}) / count(*) AS reject_share
FROM {FEED_TABLES[feed]} GROUP BY 1, 2, 3""" for feed in _REASONS)

REASON_TREND_SQL = f"""
SELECT feed, reason, CAST(date_trunc('week', load_date) AS DATE) AS week_start, CAST(sum(rows) AS BIGINT) AS rows
FROM ({QUARANTINE_REASONS_SQL}) q GROUP BY 1, 2, 3"""

FOLLOW_UP_SQL = f"""
WITH r AS (
  SELECT 'bookings' AS feed, booking_id AS record_id, landed_at, {BOOKING_BAD_SQL} OR no_of_guests IS NULL AS bad
  FROM booking_feed
  UNION ALL SELECT 'payments', payment_id, landed_at, {PAYMENT_BAD_SQL} FROM payment_feed
  UNION ALL SELECT 'reviews', review_id, landed_at, {REVIEW_BAD_SQL} FROM review_feed),
w AS (SELECT *, max(CASE WHEN bad THEN landed_at END) OVER (PARTITION BY feed, record_id) AS last_bad
      FROM r WHERE record_id IS NOT NULL)
SELECT feed, record_id, count(*) FILTER (WHERE bad) AS quarantined_rows, max(last_bad) AS last_quarantined_at,
       min(landed_at) FILTER (WHERE NOT bad AND landed_at >= last_bad) AS resolved_at
FROM w GROUP BY 1, 2 HAVING count(*) FILTER (WHERE bad) > 0"""
