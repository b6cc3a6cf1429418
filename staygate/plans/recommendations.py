"""Listings to recommend beside a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygate.operators.similar import most_similar
from staygate.plans.common import CURRENT_BOOKINGS_SQL, bookings_now


def listing_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listing up to ten others that the same guests book, the most similar first.

    Similarity is the share of common guests among the guests of either listing; one common guest is
    chance and doesn't count."""
    guests = bookings_now(spark, tables_dir, ["listing_id", "guest_id"]).select("listing_id", "guest_id")
    return most_similar(guests, "listing_id", "guest_id", k=10, min_shared=2).select(
        "listing_id", "rank", F.col("other").alias("recommended_id"), F.col("shared").alias("shared_guests"), "similarity")


# --- result statements (DuckDB SQL) ----------------------------------------------------------

RECOMMENDATIONS_SQL = f"""
WITH {CURRENT_BOOKINGS_SQL},
g AS (SELECT DISTINCT listing_id, guest_id FROM cur),
n AS (SELECT listing_id, count(*) AS guests FROM g GROUP BY 1),
p AS (SELECT a.listing_id, b.listing_id AS recommended_id, count(*) AS shared_guests
      FROM g AS a JOIN g AS b ON a.guest_id = b.guest_id AND a.listing_id <> b.listing_id GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT p.*, shared_guests / (n.guests + m.guests - shared_guests)::DOUBLE AS similarity
      FROM p JOIN n USING (listing_id) JOIN n AS m ON m.listing_id = recommended_id)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY similarity DESC, recommended_id) AS rank,
       recommended_id, shared_guests, similarity
FROM s QUALIFY rank <= 10"""
