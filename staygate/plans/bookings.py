"""Reports over current bookings (latest landed version of each accepted booking).

Aggregations that need a listing attribute first aggregate bookings per listing (combined
map-side, so the listing that holds a large share of all bookings collapses to one row early) and
only then join the one-row-per-listing attribute table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staygate.functions.times import month_of, nights, stay_hours, utc_date, utc_month
from staygate.operators.intervals import overlapping_stays
from staygate.operators.prefix import blocked_scan
from staygate.operators.quantiles import exact_median
from staygate.operators.stays import occupied_nights
from staygate.operators.topk import top_k
from staygate.plans.common import (bookings_now, finite_price, guest_attrs, listing_attrs, names,
                                   share)
from staygate.sources.tables import read_table
from staygate.plans.common import CURRENT_BOOKINGS_SQL as _CUR, agreed_sql as _agreed


def _per_listing(cur: DataFrame, extra_keys: list = (), **aggs) -> DataFrame:
    return cur.groupBy("listing_id", *extra_keys).agg(*[v.alias(k) for k, v in aggs.items()])


# --- revenue ------------------------------------------------------------------------------

def daily_booking_revenue(spark, tables_dir):
    """Bookings, revenue, mean price and guests per UTC day the bookings were made."""
    cur = bookings_now(spark, tables_dir, ["booking_date"])
    return (cur.groupBy(utc_date("booking_date").alias("booking_day"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum(finite_price()).alias("revenue"),
                 F.avg(finite_price()).alias("avg_price"),
                 F.sum("no_of_guests").cast("long").alias("guests")))


def city_revenue_rollup(spark, tables_dir):
    """Bookings and revenue by country, city and property type with subtotals and a grand total."""
    cur = bookings_now(spark, tables_dir)
    per = _per_listing(cur, n=F.count(F.lit(1)), rev=F.sum(finite_price()))
    attrs = listing_attrs(spark, tables_dir, ["countryId", "cityId", "propertyTypeId"])
    rows = per.join(attrs, "listing_id", "left")
    rolled = (rows.rollup("countryId", "cityId", "propertyTypeId")
              .agg(F.sum("n").cast("long").alias("bookings"), F.sum("rev").alias("revenue"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "city")
             .when(F.col("_g") == 3, "country").otherwise("all"))
    return rolled.select(level.alias("level"), "countryId", "cityId", "propertyTypeId",
                         "bookings", "revenue")


def top_listings_by_city(spark, tables_dir, k: int = 10):
    """The ``k`` listings with the highest booking revenue in each city."""
    cur = bookings_now(spark, tables_dir)
    per = _per_listing(cur, bookings=F.count(F.lit(1)), revenue=F.sum(finite_price()))
    city = listing_attrs(spark, tables_dir, ["cityId"]).filter(F.col("cityId").isNotNull())
    rows = per.join(city, "listing_id")
    best = top_k(rows, ["cityId"], [F.col("revenue").desc_nulls_last(), F.col("listing_id")], k,
                 salt_by=F.xxhash64("listing_id"))
    return best.select("cityId", F.col("rank").cast("int"), "listing_id", "revenue", "bookings")


def host_portfolio_summary(spark, tables_dir):
    """Per host: listings owned, bookings, nights, revenue and mean stored rating of the listings."""
    cur = bookings_now(spark, tables_dir)
    per = _per_listing(cur, bookings=F.count(F.lit(1)),
                       nights=F.sum(nights("check_in_time", "check_out_time")),
                       revenue=F.sum(finite_price()))
    attrs = listing_attrs(spark, tables_dir, ["hostId", "reviewRatingAverage"]) \
        .filter(F.col("hostId").isNotNull())
    rows = attrs.join(per, "listing_id", "left")
    rating = F.when(~F.isnan("reviewRatingAverage"), F.col("reviewRatingAverage"))
    return (rows.groupBy("hostId")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.coalesce(F.sum("bookings"), F.lit(0)).cast("long").alias("bookings"),
                 F.coalesce(F.sum("nights"), F.lit(0)).cast("long").alias("nights"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                 F.avg(rating).alias("avg_stored_rating")))


def weekend_vs_weekday_price(spark, tables_dir):
    """Per city: bookings and mean price of bookings made on weekends versus weekdays."""
    cur = bookings_now(spark, tables_dir)
    weekend = F.dayofweek(utc_date("booking_date")).isin(1, 7)
    per = _per_listing(cur.withColumn("is_weekend", weekend), ["is_weekend"],
                       n=F.count(F.lit(1)), s=F.sum(finite_price()), c=F.count(finite_price()))
    city = listing_attrs(spark, tables_dir, ["cityId"]).filter(F.col("cityId").isNotNull())
    return (per.join(city, "listing_id").groupBy("cityId", "is_weekend")
            .agg(F.sum("n").cast("long").alias("bookings"),
                 F.try_divide(F.sum("s"), F.sum("c").cast("double")).alias("avg_price")))


def _nightly(cur: DataFrame) -> DataFrame:
    n = nights("check_in_time", "check_out_time")
    return (cur.withColumn("_nights", n)
            .filter((F.col("_nights") >= 1) & ~F.isnan("price"))
            .withColumn("nightly_price", F.col("price") / F.col("_nights")))


def median_nightly_price_by_type(spark, tables_dir):
    """Exact median nightly price per property type."""
    cur = _nightly(bookings_now(spark, tables_dir))
    ptype = listing_attrs(spark, tables_dir, ["propertyTypeId"]) \
        .filter(F.col("propertyTypeId").isNotNull())
    rows = cur.select("listing_id", "nightly_price").join(ptype, "listing_id")
    med = exact_median(rows, ["propertyTypeId"], "nightly_price", out="median_nightly",
                       count_col="bookings")
    return med.select("propertyTypeId", F.col("bookings").cast("long"), "median_nightly")


def price_outliers_by_city(spark, tables_dir):
    """Bookings whose nightly price is above three times or below a third of the city median."""
    cur = _nightly(bookings_now(spark, tables_dir))
    city = listing_attrs(spark, tables_dir, ["cityId"]).filter(F.col("cityId").isNotNull())
    rows = cur.select("booking_id", "listing_id", "nightly_price").join(city, "listing_id")
    med = exact_median(rows, ["cityId"], "nightly_price", out="city_median").drop("n")
    out = rows.join(med, "cityId")
    far = (F.col("nightly_price") > 3 * F.col("city_median")) | \
          (F.col("nightly_price") < F.col("city_median") / 3)
    return out.filter(far).select("booking_id", "cityId", "nightly_price", "city_median")


def listing_price_index(spark, tables_dir):
    """Per city and check-in month: the exact median nightly price, the city's median over all
    months, and their ratio, a seasonal price index for pricing reviews."""
    cur = _nightly(bookings_now(spark, tables_dir))
    city = listing_attrs(spark, tables_dir, ["cityId"]).filter(F.col("cityId").isNotNull())
    rows = (cur.select("listing_id", "nightly_price", utc_month("check_in_time").alias("month"))
            .join(city, "listing_id"))
    monthly = exact_median(rows, ["cityId", "month"], "nightly_price", out="median_nightly",
                           count_col="bookings")
    overall = exact_median(rows, ["cityId"], "nightly_price", out="city_median").drop("n")
    return (monthly.join(overall, "cityId")
            .select("cityId", "month", F.col("bookings").cast("long"), "median_nightly",
                    "city_median", (F.col("median_nightly") / F.col("city_median")).alias("price_index")))


# --- wide table and travel flows -------------------------------------------------------------

def booking_star_join(spark, tables_dir):
    """Current bookings with listing, host, place, property type and guest attributes."""
    cur = bookings_now(spark, tables_dir)
    la = listing_attrs(spark, tables_dir, ["hostId", "propertyTypeId", "cityId", "countryId"])
    ga = guest_attrs(spark, tables_dir, ["name", "country"])
    pt = names(spark, tables_dir, "property_types", "propertyTypeId", "property_type")
    ci = names(spark, tables_dir, "cities", "cityId", "city")
    co = names(spark, tables_dir, "countries", "countryId", "country")
    gco = co.withColumnRenamed("countryId", "_gc").withColumnRenamed("country", "guest_country")
    wide = (cur.join(la, "listing_id", "left")
            .join(pt, "propertyTypeId", "left")
            .join(ci, "cityId", "left")
            .join(co, "countryId", "left")
            .join(ga.withColumnRenamed("country", "_gc").withColumnRenamed("name", "guest_name"),
                  "guest_id", "left")
            .join(gco, "_gc", "left"))
    return wide.select("booking_id", "listing_id", "guest_id", "check_in_time", "check_out_time",
                       "price", F.col("hostId").alias("host_id"), "property_type", "city",
                       "country", "guest_name", "guest_country")


def cross_border_bookings(spark, tables_dir):
    """Bookings and revenue by guest country and listing country; domestic versus cross-border."""
    cur = bookings_now(spark, tables_dir)
    per = cur.groupBy("listing_id", "guest_id").agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum(finite_price()).alias("rev"))
    lc = listing_attrs(spark, tables_dir, ["countryId"]).withColumnRenamed("countryId", "listing_country")
    gc = guest_attrs(spark, tables_dir, ["country"]).withColumnRenamed("country", "guest_country")
    rows = per.join(lc, "listing_id", "left").join(gc, "guest_id", "left")
    out = rows.groupBy("guest_country", "listing_country").agg(
        F.sum("n").cast("long").alias("bookings"), F.sum("rev").alias("revenue"))
    domestic = F.when(F.col("guest_country").isNotNull() & F.col("listing_country").isNotNull(),
                      F.col("guest_country") == F.col("listing_country"))
    return out.withColumn("domestic", domestic)


def guest_country_mix_by_city(spark, tables_dir):
    """Per city and guest country (NULL when unknown): current bookings and their share of the
    city's bookings, to show where each city's guests come from."""
    cur = bookings_now(spark, tables_dir)
    per = cur.groupBy("listing_id", "guest_id").agg(F.count(F.lit(1)).alias("n"))
    city = listing_attrs(spark, tables_dir, ["cityId"]).filter(F.col("cityId").isNotNull())
    gc = guest_attrs(spark, tables_dir, ["country"]).withColumnRenamed("country", "guest_country")
    mix = (per.join(city, "listing_id").join(gc, "guest_id", "left")
           .groupBy("cityId", "guest_country").agg(F.sum("n").cast("long").alias("bookings")))
    # One row per city and country: the city total is a window over a small aggregate.
    return mix.withColumn("share", F.col("bookings") / F.sum("bookings").over(Window.partitionBy("cityId")))


# --- nights and occupancy --------------------------------------------------------------------

def listing_nights_booked(spark, tables_dir):
    """One row per listing and occupied night with the number of bookings occupying it."""
    n = occupied_nights(bookings_now(spark, tables_dir), ["listing_id"])
    return n.groupBy("listing_id", "night").agg(F.count(F.lit(1)).alias("bookings"))


def _listing_nights(spark, tables_dir) -> DataFrame:
    return occupied_nights(bookings_now(spark, tables_dir), ["listing_id"]).distinct()


def listing_occupancy_monthly(spark, tables_dir):
    """Share of each calendar month's nights that each listing is booked."""
    ln = _listing_nights(spark, tables_dir)
    per = ln.groupBy("listing_id", month_of("night").alias("month"),
                     F.dayofmonth(F.last_day("night")).alias("days_in_month")) \
        .agg(F.count(F.lit(1)).alias("booked_nights"))
    return per.select("listing_id", "month", "booked_nights", F.col("days_in_month").cast("int"),
                      (F.col("booked_nights") / F.col("days_in_month")).alias("occupancy"))


def monthly_active_listings(spark, tables_dir):
    """Per month: listings with an occupied night, those occupied for the first time, and nights."""
    ln = _listing_nights(spark, tables_dir).withColumn("month", month_of("night"))
    lm = ln.groupBy("listing_id", "month").agg(F.count(F.lit(1)).alias("n"))
    first = ln.groupBy("listing_id").agg(month_of(F.min("night")).alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_listings"))
    act = lm.groupBy("month").agg(F.count(F.lit(1)).alias("active_listings"),
                                  F.sum("n").alias("booked_nights"))
    return (act.join(new, "month", "left")
            .select("month", F.col("active_listings").cast("long"),
                    F.coalesce("new_listings", F.lit(0)).cast("long").alias("new_listings"),
                    F.col("booked_nights").cast("long")))


def overlapping_bookings(spark, tables_dir):
    """Current bookings whose stay overlaps another booking of the same listing."""
    return overlapping_stays(bookings_now(spark, tables_dir))


# --- distributions -----------------------------------------------------------------------------

LEAD_BUCKETS = ["negative", "0", "1-7", "8-30", "31-90", "91-180", "181+"]


def booking_lead_time_histogram(spark, tables_dir):
    """Current bookings by days between booking and check-in, in seven fixed buckets."""
    cur = bookings_now(spark, tables_dir)
    lead = F.datediff(utc_date("check_in_time"), utc_date("booking_date"))
    bucket = (F.when(lead < 0, "negative").when(lead == 0, "0").when(lead <= 7, "1-7")
              .when(lead <= 30, "8-30").when(lead <= 90, "31-90").when(lead <= 180, "91-180")
              .otherwise("181+"))
    b = cur.select(bucket.alias("b"))
    one = b.agg(F.count(F.lit(1)).alias("_all"),
                *[F.count(F.when(F.col("b") == name, 1)).alias(f"_{i}")
                  for i, name in enumerate(LEAD_BUCKETS)])
    rows = one.select("_all", F.explode(F.array(*[
        F.struct(F.lit(name).alias("bucket"), F.col(f"_{i}").alias("bookings"))
        for i, name in enumerate(LEAD_BUCKETS)])).alias("r"))
    return rows.select("r.bucket", F.col("r.bookings").cast("long").alias("bookings"),
                       share(F.col("r.bookings"), F.col("_all")).alias("share"))


def stay_length_by_property_type(spark, tables_dir):
    """Mean and longest stay in hours per property type (NULL type included)."""
    cur = bookings_now(spark, tables_dir)
    h = stay_hours("check_in_time", "check_out_time")
    per = _per_listing(cur, n=F.count(F.lit(1)), s=F.sum(h), m=F.max(h))
    pt = listing_attrs(spark, tables_dir, ["propertyTypeId"])
    return (per.join(pt, "listing_id", "left").groupBy("propertyTypeId")
            .agg(F.sum("n").cast("long").alias("bookings"),
                 (F.sum("s") / F.sum("n")).alias("avg_hours"), F.max("m").alias("max_hours")))


def rolling_7day_bookings_by_city(spark, tables_dir):
    """Daily bookings per city, every day from its first to its last, with a trailing 7-day sum."""
    cur = bookings_now(spark, tables_dir)
    per = _per_listing(cur, [utc_date("booking_date").alias("day")], n=F.count(F.lit(1)))
    city = listing_attrs(spark, tables_dir, ["cityId"]).filter(F.col("cityId").isNotNull())
    daily = per.join(city, "listing_id").groupBy("cityId", "day").agg(F.sum("n").alias("bookings"))
    span = daily.groupBy("cityId").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = span.select("cityId", F.explode(F.sequence("a", "b")).alias("day"))
    full = days.join(daily, ["cityId", "day"], "left").fillna(0, ["bookings"])
    w = Window.partitionBy("cityId").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return full.select("cityId", "day", F.col("bookings").cast("long"),
                       F.sum("bookings").over(w).cast("long").alias("bookings_7d"))


def seasonality_matrix(spark, tables_dir):
    """Check-ins per month (UTC check-in date) by weekday, with a total."""
    cur = bookings_now(spark, tables_dir)
    d = utc_date("check_in_time")
    days = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
    wd = F.dayofweek(d)  # 1 = Sunday
    spark_day = {"sun": 1, "mon": 2, "tue": 3, "wed": 4, "thu": 5, "fri": 6, "sat": 7}
    out = cur.groupBy(month_of(d).alias("month")).agg(
        *[F.count(F.when(wd == spark_day[x], 1)).alias(x) for x in days],
        F.count(F.lit(1)).alias("total"))
    return out.select("month", *[F.col(x).cast("long") for x in days], F.col("total").cast("long"))


def late_bookings(spark, tables_dir):
    """All landed bookings rows by days between making the booking and its file landing."""
    feed = read_table(spark, tables_dir, "booking_feed").filter(F.col("booking_date").isNotNull())
    lag = F.datediff(utc_date("landed_at"), utc_date("booking_date"))
    per_file = feed.groupBy(lag.alias("lag_days"), "feed_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("lag_days").agg(F.sum("n").cast("long").alias("rows"),
                                            F.count(F.lit(1)).alias("files"))


# --- guests ------------------------------------------------------------------------------------

def guest_lifetime_value(spark, tables_dir):
    """Per guest: first and last booking, bookings, total spent and nights."""
    cur = bookings_now(spark, tables_dir)
    return cur.groupBy("guest_id").agg(
        F.min("booking_date").alias("first_booking"), F.max("booking_date").alias("last_booking"),
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum(finite_price()), F.lit(0.0)).alias("total_spent"),
        F.sum(nights("check_in_time", "check_out_time")).cast("long").alias("nights"))


def repeat_guest_rate_by_city(spark, tables_dir):
    """Share of each city's guests who booked there more than once."""
    cur = bookings_now(spark, tables_dir)
    per = cur.groupBy("listing_id", "guest_id").agg(F.count(F.lit(1)).alias("n"))
    city = listing_attrs(spark, tables_dir, ["cityId"]).filter(F.col("cityId").isNotNull())
    g = per.join(city, "listing_id").groupBy("cityId", "guest_id").agg(F.sum("n").alias("n"))
    out = g.groupBy("cityId").agg(F.count(F.lit(1)).alias("guests"),
                                  F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_guests"))
    return out.withColumn("repeat_rate", share(F.col("repeat_guests"), F.col("guests")))


def guest_cohort_retention(spark, tables_dir):
    """Guests by join month, with how many of them booked in each month relative to it."""
    joined = guest_attrs(spark, tables_dir, ["joinedOn"]).filter(F.col("joinedOn").isNotNull())
    cohorts = joined.select("guest_id", F.year("joinedOn").alias("_y"), F.month("joinedOn").alias("_m"))
    size = cohorts.groupBy("_y", "_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    cur = bookings_now(spark, tables_dir)
    bd = utc_date("booking_date")
    active = cur.select("guest_id", F.year(bd).alias("_by"), F.month(bd).alias("_bm")).distinct()
    rows = active.join(cohorts, "guest_id")
    offset = (F.col("_by") * 12 + F.col("_bm")) - (F.col("_y") * 12 + F.col("_m"))
    per = rows.groupBy("_y", "_m", offset.alias("offset")).agg(F.count(F.lit(1)).alias("active_guests"))
    out = per.join(size, ["_y", "_m"])
    return out.select(F.format_string("%04d-%02d", "_y", "_m").alias("cohort"),
                      F.col("offset").cast("int"), F.col("cohort_size").cast("long"),
                      F.col("active_guests").cast("long"))


def guest_trips(spark, tables_dir, gap_hours: int = 24):
    """Each guest's stays chained into trips: a stay joins the current trip when it starts at most
    ``gap_hours`` after the latest check-out so far."""
    cur = bookings_now(spark, tables_dir).select("guest_id", "booking_id", "listing_id",
                                                 "check_in_time", "check_out_time")
    day = F.floor(F.unix_micros("check_in_time") / F.lit(86_400_000_000))
    order = ["check_in_time", "booking_id"]
    # A new trip starts when no earlier stay ends within the gap before this check-in; the latest
    # earlier check-out decides, since trips never interleave.
    prev = blocked_scan(cur, ["guest_id"], day, order,
                        {"_prev_out": ("max", F.col("check_out_time"))}, inclusive=False)
    starts = prev.withColumn("_start", (F.col("_prev_out").isNull() | (
        F.col("check_in_time") > F.col("_prev_out") + F.expr(f"INTERVAL {gap_hours} HOURS"))).cast("int"))
    numbered = blocked_scan(starts, ["guest_id"], day, order, {"trip_no": ("sum", F.col("_start"))})
    return (numbered.groupBy("guest_id", F.col("trip_no").cast("int").alias("trip_no"))
            .agg(F.min("check_in_time").alias("trip_start"), F.max("check_out_time").alias("trip_end"),
                 F.count(F.lit(1)).alias("stays"), F.count_distinct("listing_id").alias("listings")))


# --- result statements (DuckDB SQL) ----------------------------------------------------------

_DAY = "CAST(timezone('UTC', {}) AS DATE)"
_FIN = "CASE WHEN NOT isnan(price) THEN price END"
_NIGHTS = f"date_diff('day', {_DAY.format('check_in_time')}, {_DAY.format('check_out_time')})"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_LA = lambda cols: _agreed("listings", "listingId", cols, "la")

DAILY_REVENUE_SQL = _with(_CUR) + f"""
SELECT {_DAY.format('booking_date')} AS booking_day, count(*) AS bookings, sum({_FIN}) AS revenue,
       avg({_FIN}) AS avg_price, CAST(sum(no_of_guests) AS BIGINT) AS guests
FROM cur GROUP BY 1"""

CITY_ROLLUP_SQL = _with(_CUR, _LA(["countryId", "cityId", "propertyTypeId"])) + f"""
SELECT CASE grouping(countryId, cityId, propertyTypeId) WHEN 0 THEN 'type' WHEN 1 THEN 'city'
            WHEN 3 THEN 'country' ELSE 'all' END AS level,
       countryId, cityId, propertyTypeId, count(*) AS bookings, sum({_FIN}) AS revenue
FROM cur LEFT JOIN la ON la.listingId = cur.listing_id
GROUP BY ROLLUP (countryId, cityId, propertyTypeId)"""

TOP_LISTINGS_SQL = _with(_CUR, _LA(["cityId"])) + f"""
SELECT cityId, CAST(rank AS INT) AS rank, listing_id, revenue, bookings FROM (
  SELECT la.cityId, cur.listing_id, sum({_FIN}) AS revenue, count(*) AS bookings,
         row_number() OVER (PARTITION BY la.cityId ORDER BY sum({_FIN}) DESC NULLS LAST,
                            cur.listing_id) AS rank
  FROM cur JOIN la ON la.listingId = cur.listing_id WHERE la.cityId IS NOT NULL
  GROUP BY la.cityId, cur.listing_id) t
WHERE rank <= 10"""

HOST_PORTFOLIO_SQL = _with(_CUR, _LA(["hostId", "reviewRatingAverage"])) + f"""
, per AS (SELECT listing_id, count(*) AS b, sum({_NIGHTS}) AS n, sum({_FIN}) AS r FROM cur GROUP BY 1)
SELECT hostId, count(*) AS listings, CAST(coalesce(sum(b), 0) AS BIGINT) AS bookings,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS nights, coalesce(sum(r), 0.0) AS revenue,
       avg(CASE WHEN NOT isnan(reviewRatingAverage) THEN reviewRatingAverage END) AS avg_stored_rating
FROM la LEFT JOIN per ON per.listing_id = la.listingId WHERE hostId IS NOT NULL GROUP BY hostId"""

WEEKEND_PRICE_SQL = _with(_CUR, _LA(["cityId"])) + f"""
SELECT la.cityId, dayofweek({_DAY.format('booking_date')}) IN (0, 6) AS is_weekend,
       count(*) AS bookings, avg({_FIN}) AS avg_price
FROM cur JOIN la ON la.listingId = cur.listing_id WHERE la.cityId IS NOT NULL GROUP BY 1, 2"""

_NIGHTLY = f"""nightly AS (
  SELECT cur.booking_id, cur.listing_id, price / {_NIGHTS} AS nightly_price FROM cur
  WHERE {_NIGHTS} >= 1 AND NOT isnan(price))"""

MEDIAN_NIGHTLY_SQL = _with(_CUR, _LA(["propertyTypeId"]), _NIGHTLY) + """
SELECT propertyTypeId, count(*) AS bookings, median(nightly_price) AS median_nightly
FROM nightly JOIN la ON la.listingId = nightly.listing_id WHERE propertyTypeId IS NOT NULL GROUP BY 1"""

PRICE_OUTLIERS_SQL = _with(_CUR, _LA(["cityId"]), _NIGHTLY) + """
, n AS (SELECT nightly.*, cityId FROM nightly JOIN la ON la.listingId = nightly.listing_id
        WHERE cityId IS NOT NULL)
, m AS (SELECT cityId, median(nightly_price) AS city_median FROM n GROUP BY 1)
SELECT booking_id, n.cityId, nightly_price, city_median FROM n JOIN m USING (cityId)
WHERE nightly_price > 3 * city_median OR nightly_price < city_median / 3"""

STAR_JOIN_SQL = _with(
    _CUR, _LA(["hostId", "propertyTypeId", "cityId", "countryId"]),
    _agreed("guests", "guestId", ["name", "country"], "ga"),
    _agreed("property_types", "propertyTypeId", ["name"], "pt"),
    _agreed("cities", "cityId", ["name"], "ci"),
    _agreed("countries", "countryId", ["name"], "co")) + """
SELECT booking_id, listing_id, guest_id, check_in_time, check_out_time, price, la.hostId AS host_id,
       pt.name AS property_type, ci.name AS city, co.name AS country, ga.name AS guest_name,
       gco.name AS guest_country
FROM cur LEFT JOIN la ON la.listingId = cur.listing_id
LEFT JOIN pt ON pt.propertyTypeId = la.propertyTypeId LEFT JOIN ci ON ci.cityId = la.cityId
LEFT JOIN co ON co.countryId = la.countryId LEFT JOIN ga ON ga.guestId = cur.guest_id
LEFT JOIN co AS gco ON gco.countryId = ga.country"""

CROSS_BORDER_SQL = _with(_CUR, _LA(["countryId"]), _agreed("guests", "guestId", ["country"], "ga")) + f"""
SELECT ga.country AS guest_country, la.countryId AS listing_country, count(*) AS bookings,
       sum({_FIN}) AS revenue,
       CASE WHEN ga.country IS NOT NULL AND la.countryId IS NOT NULL THEN ga.country = la.countryId END
         AS domestic
FROM cur LEFT JOIN la ON la.listingId = cur.listing_id LEFT JOIN ga ON ga.guestId = cur.guest_id
GROUP BY 1, 2"""

_NIGHT_ROWS = f"""nights AS (
  SELECT listing_id, CAST(unnest(generate_series({_DAY.format('check_in_time')},
         {_DAY.format('check_out_time')} - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM cur WHERE {_DAY.format('check_out_time')} > {_DAY.format('check_in_time')})"""

LISTING_NIGHTS_SQL = _with(_CUR, _NIGHT_ROWS) + """
SELECT listing_id, night, count(*) AS bookings FROM nights GROUP BY 1, 2"""

OCCUPANCY_SQL = _with(_CUR, _NIGHT_ROWS) + """
SELECT listing_id, strftime(night, '%Y-%m') AS month, count(DISTINCT night) AS booked_nights,
       CAST(day(last_day(min(night))) AS INT) AS days_in_month,
       count(DISTINCT night) / day(last_day(min(night))) AS occupancy
FROM nights GROUP BY 1, 2"""

ACTIVE_LISTINGS_SQL = _with(_CUR, _NIGHT_ROWS) + """
, ln AS (SELECT DISTINCT listing_id, night FROM nights)
, first AS (SELECT listing_id, strftime(min(night), '%Y-%m') AS month FROM ln GROUP BY 1)
, act AS (SELECT strftime(night, '%Y-%m') AS month, count(DISTINCT listing_id) AS active_listings,
               count(*) AS booked_nights FROM ln GROUP BY 1)
SELECT act.month, active_listings, coalesce(n.new_listings, 0) AS new_listings, booked_nights
FROM act LEFT JOIN (SELECT month, count(*) AS new_listings FROM first GROUP BY 1) n USING (month)"""

OVERLAPS_SQL = _with(_CUR) + """
, s AS (SELECT booking_id, listing_id, check_in_time, check_out_time FROM cur
        WHERE check_in_time < check_out_time)
SELECT a.booking_id, a.listing_id, count(*) AS overlaps, min(b.check_in_time) AS first_overlap
FROM s a JOIN s b ON a.listing_id = b.listing_id AND a.booking_id <> b.booking_id
  AND a.check_in_time < b.check_out_time AND b.check_in_time < a.check_out_time
GROUP BY 1, 2"""

_LEAD = f"date_diff('day', {_DAY.format('booking_date')}, {_DAY.format('check_in_time')})"
LEAD_TIME_SQL = _with(_CUR) + f"""
, b AS (SELECT CASE WHEN {_LEAD} < 0 THEN 'negative' WHEN {_LEAD} = 0 THEN '0'
                    WHEN {_LEAD} <= 7 THEN '1-7' WHEN {_LEAD} <= 30 THEN '8-30'
                    WHEN {_LEAD} <= 90 THEN '31-90' WHEN {_LEAD} <= 180 THEN '91-180'
                    ELSE '181+' END AS bucket FROM cur)
SELECT k.bucket, count(b.bucket) AS bookings, count(b.bucket) / (SELECT count(*) FROM cur) AS share
FROM (VALUES ('negative'), ('0'), ('1-7'), ('8-30'), ('31-90'), ('91-180'), ('181+')) k(bucket)
LEFT JOIN b ON b.bucket = k.bucket GROUP BY 1"""

_HOURS = "(floor(epoch(check_out_time)) - floor(epoch(check_in_time))) / 3600"
STAY_LENGTH_SQL = _with(_CUR, _LA(["propertyTypeId"])) + f"""
SELECT propertyTypeId, count(*) AS bookings, avg({_HOURS}) AS avg_hours, max({_HOURS}) AS max_hours
FROM cur LEFT JOIN la ON la.listingId = cur.listing_id GROUP BY 1"""

ROLLING_7DAY_SQL = _with(_CUR, _LA(["cityId"])) + f"""
, d AS (SELECT cityId, {_DAY.format('booking_date')} AS day, count(*) AS bookings
        FROM cur JOIN la ON la.listingId = cur.listing_id WHERE cityId IS NOT NULL GROUP BY 1, 2)
, span AS (SELECT cityId, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
           FROM d GROUP BY 1)
SELECT span.cityId, span.day, coalesce(d.bookings, 0) AS bookings,
       CAST(sum(coalesce(d.bookings, 0)) OVER (PARTITION BY span.cityId ORDER BY span.day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS bookings_7d
FROM span LEFT JOIN d USING (cityId, day)"""

SEASONALITY_SQL = _with(_CUR) + f"""
, c AS (SELECT strftime({_DAY.format('check_in_time')}, '%Y-%m') AS month,
               dayofweek({_DAY.format('check_in_time')}) AS wd FROM cur)
SELECT month, count(*) FILTER (WHERE wd = 1) AS mon, count(*) FILTER (WHERE wd = 2) AS tue,
       count(*) FILTER (WHERE wd = 3) AS wed, count(*) FILTER (WHERE wd = 4) AS thu,
       count(*) FILTER (WHERE wd = 5) AS fri, count(*) FILTER (WHERE wd = 6) AS sat,
       count(*) FILTER (WHERE wd = 0) AS sun, count(*) AS total
FROM c GROUP BY 1"""

LATE_BOOKINGS_SQL = f"""
SELECT CAST(date_diff('day', {_DAY.format('booking_date')}, {_DAY.format('landed_at')}) AS INT) AS lag_days,
       count(*) AS rows, count(DISTINCT feed_file) AS files
FROM booking_feed WHERE booking_date IS NOT NULL GROUP BY 1"""

LIFETIME_VALUE_SQL = _with(_CUR) + f"""
SELECT guest_id, min(booking_date) AS first_booking, max(booking_date) AS last_booking,
       count(*) AS bookings, coalesce(sum({_FIN}), 0.0) AS total_spent,
       CAST(sum({_NIGHTS}) AS BIGINT) AS nights
FROM cur GROUP BY 1"""

REPEAT_GUESTS_SQL = _with(_CUR, _LA(["cityId"])) + """
, g AS (SELECT cityId, guest_id, count(*) AS n FROM cur JOIN la ON la.listingId = cur.listing_id
        WHERE cityId IS NOT NULL GROUP BY 1, 2)
SELECT cityId, count(*) AS guests, count(*) FILTER (WHERE n >= 2) AS repeat_guests,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM g GROUP BY 1"""

COHORT_RETENTION_SQL = _with(_CUR, _agreed("guests", "guestId", ["joinedOn"], "ga")) + f"""
, c AS (SELECT guestId, strftime(joinedOn, '%Y-%m') AS cohort,
               year(joinedOn) * 12 + month(joinedOn) AS m0 FROM ga WHERE joinedOn IS NOT NULL)
, size AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
, act AS (SELECT DISTINCT guest_id, year({_DAY.format('booking_date')}) * 12
                 + month({_DAY.format('booking_date')}) AS m FROM cur)
SELECT c.cohort, CAST(act.m - c.m0 AS INT) AS "offset", size.cohort_size,
       count(*) AS active_guests
FROM act JOIN c ON c.guestId = act.guest_id JOIN size USING (cohort) GROUP BY 1, 2, 3"""

GUEST_TRIPS_SQL = _with(_CUR) + """
, p AS (SELECT guest_id, listing_id, check_in_time, check_out_time,
               max(check_out_time) OVER (PARTITION BY guest_id ORDER BY check_in_time, booking_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_out,
               booking_id FROM cur)
, s AS (SELECT *, CASE WHEN prev_out IS NULL OR check_in_time > prev_out + INTERVAL 24 HOUR
                       THEN 1 ELSE 0 END AS st FROM p)
, t AS (SELECT *, sum(st) OVER (PARTITION BY guest_id ORDER BY check_in_time, booking_id
                                ROWS UNBOUNDED PRECEDING) AS trip_no FROM s)
SELECT guest_id, CAST(trip_no AS INT) AS trip_no, min(check_in_time) AS trip_start,
       max(check_out_time) AS trip_end, count(*) AS stays, count(DISTINCT listing_id) AS listings
FROM t GROUP BY 1, 2"""

PRICE_INDEX_SQL = _with(_CUR, _LA(["cityId"]), _NIGHTLY) + """
, n AS (SELECT nightly.*, cityId, strftime(timezone('UTC', c.check_in_time), '%Y-%m') AS month
        FROM nightly JOIN la ON la.listingId = nightly.listing_id
        JOIN cur c ON c.booking_id = nightly.booking_id WHERE cityId IS NOT NULL)
, m AS (SELECT cityId, month, count(*) AS bookings, median(nightly_price) AS median_nightly
        FROM n GROUP BY 1, 2)
, o AS (SELECT cityId, median(nightly_price) AS city_median FROM n GROUP BY 1)
SELECT m.cityId, month, bookings, median_nightly, city_median, median_nightly / city_median AS price_index
FROM m JOIN o USING (cityId)"""

COUNTRY_MIX_SQL = _with(_CUR, _LA(["cityId"]), _agreed("guests", "guestId", ["country"], "ga")) + """
, m AS (SELECT la.cityId, ga.country AS guest_country, count(*) AS bookings
        FROM cur JOIN la ON la.listingId = cur.listing_id LEFT JOIN ga ON ga.guestId = cur.guest_id
        WHERE la.cityId IS NOT NULL GROUP BY 1, 2)
SELECT cityId, guest_country, bookings, bookings / sum(bookings) OVER (PARTITION BY cityId) AS share FROM m"""
