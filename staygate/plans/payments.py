"""Payment reports: reconciliation against bookings, orphans, method shares and refunds."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from staygate.feeds import BOOKINGS, PAYMENTS
from staygate.functions import rules as R
from staygate.functions.times import utc_date, utc_month
from staygate.operators import quality
from staygate.operators.current import latest_versions
from staygate.plans.common import bookings_now
from staygate.sources.tables import read_table
from staygate.plans.common import (BOOKING_BAD_SQL, CURRENT_BOOKINGS_SQL, PAYMENT_BAD_SQL,
                                   UTC_DAY_SQL)


def _payments(spark, tables_dir):
    return read_table(spark, tables_dir, "payment_feed")


def payment_reconciliation(spark, tables_dir):
    """Each current booking's price against what was paid for it: unknown, unpaid, paid, partial
    or overpaid.  Each payment id counts once, with its greatest accepted amount."""
    cur = bookings_now(spark, tables_dir, []).select("booking_id", "price")
    acc = quality.passing(_payments(spark, tables_dir), PAYMENTS).filter(~F.isnan("amount"))
    per_id = latest_versions(acc.select("payment_id", "amount", "booking_id"), "payment_id",
                             ["amount", "booking_id"])
    paid = per_id.groupBy("booking_id").agg(F.count(F.lit(1)).alias("payments"),
                                            F.sum("amount").alias("paid"))
    rows = cur.join(paid, "booking_id", "left").select(
        "booking_id", "price", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("paid", F.lit(0.0)).alias("paid"))
    status = (F.when(F.isnan("price"), "unknown").when(F.col("payments") == 0, "unpaid")
              .when(F.abs(F.col("paid") - F.col("price")) <= 0.01 * F.col("payments"), "paid")
              .when(F.col("paid") < F.col("price"), "partial").otherwise("overpaid"))
    return rows.withColumn("status", status)


def orphan_payments(spark, tables_dir):
    """Accepted payments whose booking id matches no accepted booking."""
    pays = quality.accepted(_payments(spark, tables_dir), PAYMENTS)
    books = quality.passing(read_table(spark, tables_dir, "booking_feed"), BOOKINGS) \
        .select("booking_id").distinct()
    return pays.join(books, "booking_id", "left_anti").select(*pays.columns)


def payment_method_share_monthly(spark, tables_dir):
    """Monthly payment count and amount per normalised method, with its share of the month."""
    acc = quality.accepted(_payments(spark, tables_dir), PAYMENTS).filter(~F.isnan("amount"))
    method = F.lower(F.regexp_replace("payment_method", r"^(?U)\s+|(?U)\s+$", ""))
    per = acc.groupBy(utc_month("landed_at").alias("month"), method.alias("method")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    # One row per month and method: the month total is a window over a tiny aggregate.
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("amount") / month_total)


def refunds_by_month(spark, tables_dir):
    """Monthly refunds: complete payments rows with a negative amount, exact repeats once."""
    pays = _payments(spark, tables_dir)
    refunds = pays.filter(~R.fired(PAYMENTS.rules()[0][1]) & (F.col("amount") < 0)).distinct()
    per = refunds.groupBy(utc_month("landed_at").alias("month"), "booking_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(-F.col("amount")).alias("r"))
    return per.groupBy("month").agg(F.sum("n").cast("long").alias("refunds"),
                                    F.sum("r").alias("refunded"),
                                    F.count(F.lit(1)).alias("bookings"))


def guest_money_balances(spark, tables_dir):
    """Month-end balances over all current bookings: money received for nights not yet stayed
    (prepaid) and money due for nights already stayed (owed).

    A booking's balance only changes in months with a payment or a night.  The changes of its prepaid
    and owed parts are summed per month, and their running totals are the balances.
    """
    stays = bookings_now(spark, tables_dir, ["check_in_time", "check_out_time"]).filter(~F.isnan("price"))
    first, month = utc_date("check_in_time"), F.col("month")
    stays = stays.select("booking_id", "price", first.alias("first"),
                         F.greatest(first, F.date_sub(utc_date("check_out_time"), 1)).alias("last"))
    nights = F.date_diff(F.least("last", F.last_day(month)), F.greatest("first", month)) + 1
    earned = stays.withColumn("month", F.explode(F.sequence(
        F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH")))).select(
        "booking_id", "month", F.lit(0.0).alias("received"),
        (F.col("price") * nights / (F.date_diff("last", "first") + 1)).alias("earned"))

    paid = _payments(spark, tables_dir).dropna(subset=["booking_id", "amount", "payment_method"])
    paid = latest_versions(paid.select("payment_id", "landed_at", "amount", "booking_id"), "payment_id",
                           ["landed_at", "amount", "booking_id"])
    received = paid.join(stays.select("booking_id"), "booking_id", "left_semi").select(
        "booking_id", F.trunc(utc_date("landed_at"), "month").alias("month"),
        F.col("amount").alias("received"), F.lit(0.0).alias("earned"))

    changes = earned.unionByName(received).groupBy("booking_id", "month").agg(
        F.sum("earned").alias("earned"), F.sum("received").alias("received"))
    change, so_far = F.col("received") - F.col("earned"), Window.partitionBy("booking_id").orderBy("month")
    after = F.sum(change).over(so_far)
    balances = changes.withColumn("after", after).withColumn(
        "before", F.coalesce(F.lag("after").over(so_far), F.lit(0.0)))
    zero = F.lit(0.0)
    per_month = balances.groupBy("month").agg(
        F.sum("earned").alias("earned"), F.sum("received").alias("received"),
        F.sum(F.greatest("after", zero) - F.greatest("before", zero)).alias("prepaid"),
        F.sum(F.least("before", zero) - F.least("after", zero)).alias("owed"))
    # One row per month is left.
    months = Window.orderBy("month")
    return per_month.select(F.date_format("month", "yyyy-MM").alias("month"), "earned", "received",
                            F.sum("prepaid").over(months).alias("prepaid"), F.sum("owed").over(months).alias("owed"))


# --- result statements (DuckDB SQL) ----------------------------------------------------------

_MONTH = "strftime(timezone('UTC', landed_at), '%Y-%m')"

RECONCILIATION_SQL = f"""WITH {CURRENT_BOOKINGS_SQL},
p AS (SELECT payment_id, booking_id, amount FROM payment_feed
      WHERE NOT {PAYMENT_BAD_SQL} AND NOT isnan(amount)
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY amount DESC, booking_id DESC) = 1),
paid AS (SELECT booking_id, count(*) AS payments, sum(amount) AS paid FROM p GROUP BY 1)
SELECT cur.booking_id, price, coalesce(payments, 0) AS payments, coalesce(paid, 0.0) AS paid,
       CASE WHEN isnan(price) THEN 'unknown' WHEN coalesce(payments, 0) = 0 THEN 'unpaid'
            WHEN abs(paid - price) <= 0.01 * payments THEN 'paid'
            WHEN paid < price THEN 'partial' ELSE 'overpaid' END AS status
FROM cur LEFT JOIN paid USING (booking_id)"""

ORPHAN_PAYMENTS_SQL = f"""
SELECT DISTINCT * FROM payment_feed p WHERE NOT {PAYMENT_BAD_SQL}
  AND NOT EXISTS (SELECT 1 FROM booking_feed b WHERE NOT {BOOKING_BAD_SQL.replace('booking_id', 'b.booking_id')}
                  AND b.booking_id = p.booking_id)"""

METHOD_SHARE_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM payment_feed WHERE NOT {PAYMENT_BAD_SQL} AND NOT isnan(amount)),
m AS (SELECT {_MONTH} AS month,
             lower(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g')) AS method,
             count(*) AS payments, sum(amount) AS amount FROM a GROUP BY 1, 2)
SELECT month, method, payments, amount, amount / sum(amount) OVER (PARTITION BY month) AS share FROM m"""

REFUNDS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM payment_feed WHERE payment_id IS NOT NULL AND booking_id IS NOT NULL
             AND amount IS NOT NULL AND payment_method IS NOT NULL AND amount < 0)
SELECT {_MONTH} AS month, count(*) AS refunds, sum(-amount) AS refunded,
       count(DISTINCT booking_id) AS bookings
FROM r GROUP BY 1"""

MONEY_BALANCES_SQL = f"""
WITH {CURRENT_BOOKINGS_SQL},
b AS (SELECT booking_id, price, {UTC_DAY_SQL.format('check_in_time')} AS a,
             greatest({UTC_DAY_SQL.format('check_in_time')}, {UTC_DAY_SQL.format('check_out_time')} - 1) AS z
      FROM cur WHERE NOT isnan(price)),
p AS (SELECT * FROM payment_feed WHERE payment_id IS NOT NULL AND booking_id IS NOT NULL AND amount IS NOT NULL
        AND payment_method IS NOT NULL AND NOT isnan(amount)
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY landed_at DESC, amount DESC, booking_id DESC) = 1),
d AS (SELECT booking_id, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day,
             price / (z - a + 1) AS earned, 0.0 AS received FROM b
      UNION ALL SELECT booking_id, {UTC_DAY_SQL.format('landed_at')}, 0.0, amount FROM p SEMI JOIN b USING (booking_id)),
e AS (SELECT booking_id, strftime(day, '%Y-%m') AS month, sum(earned) AS earned, sum(received) AS received
      FROM d GROUP BY ALL),
m AS (SELECT month, sum(earned) AS earned, sum(received) AS received FROM e GROUP BY 1),
s AS (SELECT m.month, booking_id, sum(e.received - e.earned) AS balance FROM m JOIN e ON e.month <= m.month GROUP BY ALL)
SELECT month, any_value(earned) AS earned, any_value(received) AS received,
       sum(greatest(balance, 0)) AS prepaid, sum(greatest(-balance, 0)) AS owed
FROM m JOIN s USING (month) GROUP BY 1"""
