"""Dimension reports: current versions, identity clusters, integrity and calendar checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygate.operators.current import collapse_versions
from staygate.operators.graph import connected_components
from staygate.sources.tables import read_table


def listing_dimension_current(spark, tables_dir):
    """One row per listing id with one whole distinct row and the number of distinct versions."""
    return collapse_versions(read_table(spark, tables_dir, "listings"), "listingId")


def guest_dimension_current(spark, tables_dir):
    """One row per guest id with one whole distinct row and the number of distinct versions."""
    return collapse_versions(read_table(spark, tables_dir, "guests"), "guestId")


def guest_identity_clusters(spark, tables_dir):
    """Guest accounts of one person: linked by the same trimmed, lower-cased e-mail (with '@') or
    the same name and join date, transitively; the cluster id is the smallest guest id."""
    g = read_table(spark, tables_dir, "guests").filter(F.col("guestId").isNotNull())
    email = F.lower(F.regexp_replace("email", r"^(?U)\s+|(?U)\s+$", ""))
    by_mail = g.filter(F.col("email").contains("@")).select(
        "guestId", F.concat(F.lit("e:"), email).alias("_k"))
    by_name = g.filter(F.col("name").isNotNull() & F.col("joinedOn").isNotNull()).select(
        "guestId", F.concat(F.lit("n:"), F.to_json(F.struct("name", "joinedOn"))).alias("_k"))
    # Link every member of a shared key to the key's smallest id: a star, never all pairs.
    keys = by_mail.unionByName(by_name).distinct()
    hub = keys.groupBy("_k").agg(F.min("guestId").alias("_hub"))
    edges = keys.join(hub, "_k").select(F.col("guestId").alias("src"), F.col("_hub").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct()
    nodes = g.select(F.col("guestId").alias("id")).distinct()
    comp = connected_components(spark, nodes, edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(size, "component").select(F.col("id").alias("guestId"),
                                               F.col("component").alias("cluster_id"), "cluster_size")


RELATIONS = [
    ("booking_listing", "booking_feed", "listing_id", "listings", "listingId"),
    ("booking_guest", "booking_feed", "guest_id", "guests", "guestId"),
    ("payment_booking", "payment_feed", "booking_id", "booking_feed", "booking_id"),
    ("review_listing", "review_feed", "listing_id", "listings", "listingId"),
    ("review_guest", "review_feed", "guest_id", "guests", "guestId"),
    ("listing_property_type", "listings", "propertyTypeId", "property_types", "propertyTypeId"),
    ("listing_city", "listings", "cityId", "cities", "cityId"),
    ("listing_country", "listings", "countryId", "countries", "countryId"),
    ("guest_country", "guests", "country", "countries", "countryId"),
]


def referential_integrity_report(spark, tables_dir):
    """Per relation: child rows with a value, those pointing at no parent, and distinct orphans.

    The child side is first collapsed to one row per value with its count, so the anti-join moves
    one row per distinct value however skewed the values are.
    """
    parts = []
    for name, child, ccol, parent, pcol in RELATIONS:
        vals = (read_table(spark, tables_dir, child).filter(F.col(ccol).isNotNull())
                .groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
        keys = read_table(spark, tables_dir, parent).select(F.col(pcol).alias("_v")).distinct()
        flagged = vals.join(keys.withColumn("_hit", F.lit(True)), "_v", "left")
        orphan = F.col("_hit").isNull()
        parts.append(flagged.agg(
            F.lit(name).alias("relation"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.when(orphan, 1)).cast("long").alias("orphan_keys")))
    return reduce(DataFrame.unionByName, parts)


CALENDAR_FIRST = "2024-01-01"
CALENDAR_LAST = "2026-12-31"


def calendar_coverage_gaps(spark, tables_dir, first: str = CALENDAR_FIRST, last: str = CALENDAR_LAST):
    """One row per calendar problem: missing, duplicate, wrong_day, wrong_month, wrong_year for
    each date of the range, and out_of_range for rows with NULL or outside dates."""
    cal = read_table(spark, tables_dir, "calendar_days")
    lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    inside = cal.filter(F.col("date").between(lo, hi))
    outside = cal.filter(F.col("date").isNull() | ~F.col("date").between(lo, hi)) \
        .select(F.lit(None).cast("date").alias("date"), F.lit("out_of_range").alias("problem"))
    wrong = inside.select("date", F.array_compact(F.array(
        F.when(F.col("dayOfWeek").isNull() | (F.col("dayOfWeek") != F.date_format("date", "EEE")),
               F.lit("wrong_day")),
        F.when(F.col("month").isNull() | (F.col("month") != F.date_format("date", "MMM")),
               F.lit("wrong_month")),
        F.when(F.col("year").isNull() | (F.col("year") != F.year("date")), F.lit("wrong_year"))
    )).alias("_p"))
    per_row = wrong.select("date", F.explode("_p").alias("problem")).distinct()
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("date"))
    counts = inside.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    per_day = days.join(counts, "date", "left").select("date", F.when(F.col("_n").isNull(), "missing")
                                                        .when(F.col("_n") > 1, "duplicate").alias("problem")) \
        .filter(F.col("problem").isNotNull())
    return per_day.unionByName(per_row).unionByName(outside)


def dimension_quality_report(spark, tables_dir):
    """Null ids, conflicting ids, broken references and bad values in listings and guests."""
    l = read_table(spark, tables_dir, "listings").distinct()
    g = read_table(spark, tables_dir, "guests").distinct()
    ids = lambda t, c: read_table(spark, tables_dir, t).select(F.col(c).alias("_ref")).distinct()

    rating = F.col("reviewRatingAverage")
    email = F.regexp_replace("email", r"^(?U)\s+|(?U)\s+$", "")
    bad_email = F.col("email").isNull() | ~email.rlike(r"^[^@\s]+@[^@\s]+$")

    def conflicting(df, key):
        return df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)

    checks = [
        ("listings", "null_id", l.filter(F.col("listingId").isNull())),
        ("listings", "conflicting_id", conflicting(l, "listingId")),
        ("listings", "unknown_property_type", _unknown(l, "propertyTypeId", ids("property_types", "propertyTypeId"))),
        ("listings", "unknown_city", _unknown(l, "cityId", ids("cities", "cityId"))),
        ("listings", "unknown_country", _unknown(l, "countryId", ids("countries", "countryId"))),
        ("listings", "nonpositive_bedrooms", l.filter(F.col("numberOfBedrooms") <= 0)),
        ("listings", "rating_out_of_range", l.filter(F.isnan(rating) | (rating < 1) | (rating > 5))),
        ("guests", "null_id", g.filter(F.col("guestId").isNull())),
        ("guests", "conflicting_id", conflicting(g, "guestId")),
        ("guests", "bad_email", g.filter(bad_email)),
        ("guests", "unknown_country", _unknown(g, "country", ids("countries", "countryId"))),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("failures"))
             .select(F.lit(dim).alias("dimension"), F.lit(check).alias("check"), "failures")
             for dim, check, df in checks]
    return reduce(DataFrame.unionByName, parts)


def _unknown(df: DataFrame, col: str, refs: DataFrame) -> DataFrame:
    return df.filter(F.col(col).isNotNull()).join(refs, F.col(col) == F.col("_ref"), "left_anti")


def location_grid_density(spark, tables_dir):
    """Distinct valid locations per one-degree latitude and longitude cell."""
    loc = read_table(spark, tables_dir, "locations")
    valid = loc.filter(F.col("locationId").isNotNull() & F.col("latitude").between(-90, 90)
                       & F.col("longitude").between(-180, 180))
    cells = valid.select(F.floor("latitude").cast("int").alias("lat_cell"),
                         F.floor("longitude").cast("int").alias("lon_cell"), "locationId").distinct()
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("locations"))


# --- result statements (DuckDB SQL) ----------------------------------------------------------

REFERENTIAL_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})) AS BIGINT)
         AS orphan_rows,
       CAST(count(DISTINCT c.{ccol}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p
         WHERE p.{pcol} = c.{ccol})) AS BIGINT) AS orphan_keys
FROM {child} c WHERE c.{ccol} IS NOT NULL""" for name, child, ccol, parent, pcol in RELATIONS)

CALENDAR_GAPS_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '{CALENDAR_FIRST}', DATE '{CALENDAR_LAST}',
                                                INTERVAL 1 DAY)) AS DATE) AS date),
inside AS (SELECT * FROM calendar_days WHERE date BETWEEN DATE '{CALENDAR_FIRST}' AND DATE '{CALENDAR_LAST}'),
cnt AS (SELECT date, count(*) AS n FROM inside GROUP BY 1)
SELECT days.date, CASE WHEN n IS NULL THEN 'missing' ELSE 'duplicate' END AS problem
FROM days LEFT JOIN cnt USING (date) WHERE n IS NULL OR n > 1
UNION ALL SELECT DISTINCT date, 'wrong_day' FROM inside WHERE dayOfWeek IS NULL OR dayOfWeek <> strftime(date, '%a')
UNION ALL SELECT DISTINCT date, 'wrong_month' FROM inside WHERE month IS NULL OR month <> strftime(date, '%b')
UNION ALL SELECT DISTINCT date, 'wrong_year' FROM inside WHERE year IS NULL OR year <> year(date)
UNION ALL SELECT NULL, 'out_of_range' FROM calendar_days
  WHERE date IS NULL OR date NOT BETWEEN DATE '{CALENDAR_FIRST}' AND DATE '{CALENDAR_LAST}'"""

DIMENSION_QUALITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM listings), g AS (SELECT DISTINCT * FROM guests)
SELECT 'listings' AS dimension, 'null_id' AS "check", count(*) AS failures FROM l WHERE listingId IS NULL
UNION ALL SELECT 'listings', 'conflicting_id', count(*) FROM
  (SELECT listingId FROM l WHERE listingId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'listings', 'unknown_property_type', count(*) FROM l WHERE propertyTypeId IS NOT NULL
  AND propertyTypeId NOT IN (SELECT propertyTypeId FROM property_types WHERE propertyTypeId IS NOT NULL)
UNION ALL SELECT 'listings', 'unknown_city', count(*) FROM l WHERE cityId IS NOT NULL
  AND cityId NOT IN (SELECT cityId FROM cities WHERE cityId IS NOT NULL)
UNION ALL SELECT 'listings', 'unknown_country', count(*) FROM l WHERE countryId IS NOT NULL
  AND countryId NOT IN (SELECT countryId FROM countries WHERE countryId IS NOT NULL)
UNION ALL SELECT 'listings', 'nonpositive_bedrooms', count(*) FROM l WHERE numberOfBedrooms <= 0
UNION ALL SELECT 'listings', 'rating_out_of_range', count(*) FROM l
  WHERE isnan(reviewRatingAverage) OR reviewRatingAverage < 1 OR reviewRatingAverage > 5
UNION ALL SELECT 'guests', 'null_id', count(*) FROM g WHERE guestId IS NULL
UNION ALL SELECT 'guests', 'conflicting_id', count(*) FROM
  (SELECT guestId FROM g WHERE guestId IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'guests', 'bad_email', count(*) FROM g WHERE email IS NULL
  OR NOT regexp_full_match(regexp_replace(email, '^\\s+|\\s+$', '', 'g'), '[^@\\s]+@[^@\\s]+')
UNION ALL SELECT 'guests', 'unknown_country', count(*) FROM g WHERE country IS NOT NULL
  AND country NOT IN (SELECT countryId FROM countries WHERE countryId IS NOT NULL)"""

LOCATION_GRID_SQL = """
SELECT CAST(floor(latitude) AS INT) AS lat_cell, CAST(floor(longitude) AS INT) AS lon_cell,
       count(DISTINCT locationId) AS locations
FROM locations WHERE locationId IS NOT NULL AND latitude BETWEEN -90 AND 90
  AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2"""

GUEST_CLUSTERS_SQL = """
WITH RECURSIVE g AS (SELECT * FROM guests WHERE guestId IS NOT NULL),
keys AS (SELECT DISTINCT guestId, 'e:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS k
         FROM g WHERE email LIKE '%@%'
         UNION SELECT DISTINCT guestId, 'n:' || name || '|' || CAST(joinedOn AS VARCHAR) FROM g
         WHERE name IS NOT NULL AND joinedOn IS NOT NULL),
hub AS (SELECT k, min(guestId) AS h FROM keys GROUP BY k),
e AS (SELECT keys.guestId AS a, hub.h AS b FROM keys JOIN hub USING (k) WHERE keys.guestId <> hub.h),
edges AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
cc(id, comp) AS (SELECT DISTINCT guestId, guestId FROM g
                 UNION SELECT edges.b, cc.comp FROM cc JOIN edges ON edges.a = cc.id),
best AS (SELECT id, min(comp) AS cluster_id FROM cc GROUP BY id)
SELECT id AS guestId, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM best"""
