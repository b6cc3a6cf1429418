"""Inputs shared by the reports: current bookings and agreed dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staygate.feeds import BOOKINGS
from staygate.operators.current import agreed_attributes, current_bookings
from staygate.sources.tables import read_table


def bookings_now(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted bookings, latest landed version of each booking id, with the feed's columns and the landing
    time, or with those named beside the id, landing time, price and guest count.  The long name of the
    landed file is never shuffled."""
    return current_bookings(read_table(spark, tables_dir, "booking_feed"), BOOKINGS.columns[1:] if columns is None else columns)


def listing_attrs(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """``listing_id`` plus each listed attribute that all rows of the listing agree on."""
    attrs = agreed_attributes(read_table(spark, tables_dir, "listings"), "listingId", columns)
    return attrs.withColumnRenamed("listingId", "listing_id")


def guest_attrs(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    attrs = agreed_attributes(read_table(spark, tables_dir, "guests"), "guestId", columns)
    return attrs.withColumnRenamed("guestId", "guest_id")


def names(spark: SparkSession, tables_dir: str, table: str, key: str, out: str) -> DataFrame:
    """Id -> agreed name of a small lookup dimension."""
    return agreed_attributes(read_table(spark, tables_dir, table), key, ["name"]) \
        .withColumnRenamed("name", out)


def finite_price(col: str = "price") -> Column:
    """The price when it is a number; NaN prices count as bookings but not in sums or means."""
    return F.when(~F.isnan(F.col(col)), F.col(col))


def share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


# --- SQL fragments for the result statements (DuckDB dialect) ------------------------------------
# Statements of what the reports compute, over the tables registered as views under their names.
# Timestamps are read as UTC instants; timezone('UTC', t) gives their UTC wall-clock time.

BOOKING_BAD_SQL = (
    "(booking_id IS NULL OR listing_id IS NULL OR guest_id IS NULL OR booking_date IS NULL "
    "OR check_in_time IS NULL OR check_out_time IS NULL OR price IS NULL "
    "OR coalesce(price <= 0, false) OR coalesce(check_in_time > check_out_time, false))")
PAYMENT_BAD_SQL = (
    "(payment_id IS NULL OR booking_id IS NULL OR amount IS NULL OR payment_method IS NULL "
    "OR coalesce(amount <= 0, false))")
REVIEW_BAD_SQL = (
    "(review_id IS NULL OR listing_id IS NULL OR coalesce(rating < 1 OR rating > 5, false))")

UTC_DAY_SQL = "CAST(timezone('UTC', {}) AS DATE)"
FILE_DATE_SQL = "CAST(regexp_extract({}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})[^/]*$', 1) AS DATE)"

CURRENT_BOOKINGS_SQL = f"""
cur AS (
  SELECT * FROM booking_feed WHERE NOT {BOOKING_BAD_SQL}
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed_at DESC, price DESC,
    no_of_guests DESC NULLS LAST, listing_id DESC, guest_id DESC, booking_date DESC,
    check_in_time DESC, check_out_time DESC, feed_file DESC) = 1)"""


def agreed_sql(table: str, key: str, columns: list[str], alias: str) -> str:
    """CTE: per non-NULL id, each attribute all its rows share (NULL if they differ or miss)."""
    cols = ", ".join(f"CASE WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) END AS {c}"
                     for c in columns)
    return f"{alias} AS (SELECT {key}, {cols} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})"


def unicode_lower_sql(expr: str) -> str:
    """Unicode lower-casing in DuckDB: 'İ' becomes 'i' with a combining dot above, and a capital
    sigma ending a word becomes the final form 'ς', as Unicode's full case mapping says."""
    return (f"lower(regexp_replace(replace({expr}, 'İ', 'i\u0307'), "
            f"'(\\p{{L}})Σ($|[^\\p{{L}}])', '\\1ς\\2', 'g'))")
