"""Models trained with Spark ML on the warehouse data: booking prices, review sentiment, and a
nightly demand forecast.  Training and scoring are distributed; nothing is collected.

Held-out rows are chosen by id (ids ending in '0' are scored, the others may train), so a
model's quality can be measured on rows it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from staygate.feeds import REVIEWS
from staygate.functions.times import nights, utc_date
from staygate.operators import quality
from staygate.operators.stays import occupied_nights
from staygate.plans.common import bookings_now, listing_attrs
from staygate.sources.tables import read_table


def _held_out(id_col: str):
    return F.col(id_col).endswith("0")


# --- booking price --------------------------------------------------------------------------

PRICE_FEATURES_NUM = ["nights", "guests", "guests_known", "lead_days", "weekday", "month",
                      "bedrooms", "bathrooms"]
PRICE_FEATURES_CAT = ["property_type", "city"]


def price_features(spark, tables_dir):
    """Current bookings with a finite price and what is known when the booking is made."""
    cur = bookings_now(spark, tables_dir).filter(~F.isnan("price"))
    la = listing_attrs(spark, tables_dir, ["propertyTypeId", "cityId", "numberOfBedrooms",
                                           "numberOfBathrooms"])
    day = utc_date("booking_date")
    rows = cur.join(la, "listing_id", "left")
    return rows.select(
        "booking_id", "price",
        nights("check_in_time", "check_out_time").cast("double").alias("nights"),
        F.coalesce("no_of_guests", F.lit(0)).cast("double").alias("guests"),
        F.col("no_of_guests").isNotNull().cast("double").alias("guests_known"),
        F.datediff(utc_date("check_in_time"), day).cast("double").alias("lead_days"),
        F.dayofweek(day).cast("double").alias("weekday"),
        F.month(day).cast("double").alias("month"),
        F.coalesce("numberOfBedrooms", F.lit(-1)).cast("double").alias("bedrooms"),
        F.coalesce("numberOfBathrooms", F.lit(-1.0)).alias("bathrooms"),
        F.coalesce("propertyTypeId", F.lit("?")).alias("property_type"),
        F.coalesce("cityId", F.lit("?")).alias("city"),
        F.log("price").alias("label"))


MIN_BINS = 512


def booking_price_model(spark, tables_dir):
    """Gradient-boosted trees on the log price; predictions for the held-out bookings."""
    rows = price_features(spark, tables_dir)
    train, test = rows.filter(~_held_out("booking_id")), rows.filter(_held_out("booking_id"))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in PRICE_FEATURES_CAT]
    assembler = VectorAssembler(inputCols=PRICE_FEATURES_NUM + [f"{c}_ix" for c in PRICE_FEATURES_CAT],
                                outputCol="features")
    # Trees need a bin for every category, and one for those unseen in training.
    categories = train.agg(*[F.count_distinct(c) for c in PRICE_FEATURES_CAT]).first()
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=6,
                       maxBins=max(MIN_BINS, *(n + 1 for n in categories)), stepSize=0.1, seed=7)
    model = Pipeline(stages=[*indexers, assembler, gbt]).fit(train)
    scored = model.transform(test)
    return scored.select("booking_id", "price", F.exp("prediction").alias("predicted_price"))


# --- review sentiment -----------------------------------------------------------------------

def sentiment_rows(spark, tables_dir):
    """Accepted reviews with non-empty text rated at least 4 (label 1) or at most 2 (label 0)."""
    acc = quality.accepted(read_table(spark, tables_dir, "review_feed"), REVIEWS)
    text = F.trim(F.lower("review_text"))
    labelled = acc.filter(F.col("review_text").isNotNull() & (F.length(text) > 0)
                          & ((F.col("rating") >= 4) | (F.col("rating") <= 2)))
    return labelled.select("review_id", text.alias("text"),
                           F.when(F.col("rating") >= 4, 1).otherwise(0).alias("label"))


def review_sentiment_model(spark, tables_dir):
    """Logistic regression on TF-IDF of lower-cased word tokens; scores the held-out reviews."""
    rows = sentiment_rows(spark, tables_dir)
    train, test = rows.filter(~_held_out("review_id")), rows.filter(_held_out("review_id"))
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, maxIter=100),
    ])
    scored = pipe.fit(train).transform(test)
    return scored.select("review_id", F.col("label").cast("int"),
                         F.col("prediction").cast("int").alias("predicted"),
                         vector_to_array("probability")[1].alias("probability"))


# --- nightly demand ----------------------------------------------------------------------------

HORIZON_DAYS = 28
SEASON_WEEKS = 4


def nightly_demand_forecast(spark, tables_dir, horizon: int = HORIZON_DAYS, weeks: int = SEASON_WEEKS):
    """Booked nights per city for each of the ``horizon`` days after the last booking day.

    History is the number of occupied listing-nights per city and date from current bookings.
    The forecast for a day is the mean of the same weekday over the ``weeks`` weeks before the
    forecast origin (seasonal naive), never below the nights already on the books for that day.
    """
    cur = bookings_now(spark, tables_dir)
    origin = cur.select(F.max(utc_date("booking_date"))).scalar()
    city = listing_attrs(spark, tables_dir, ["cityId"]).filter(F.col("cityId").isNotNull())
    per_listing = occupied_nights(cur, ["listing_id"]).groupBy("listing_id", "night") \
        .agg(F.count(F.lit(1)).alias("n"))
    daily = per_listing.join(city, "listing_id").groupBy("cityId", "night").agg(F.sum("n").alias("nights"))
    hist = daily.filter((F.col("night") <= origin) & (F.col("night") > F.date_sub(origin, 7 * weeks)))
    season = hist.groupBy("cityId", F.dayofweek("night").alias("wd")).agg(
        (F.sum("nights") / F.lit(weeks)).alias("seasonal"))
    cities = daily.select("cityId").distinct()
    days = cities.select("cityId", F.explode(F.sequence(F.date_add(origin, 1), F.date_add(origin, horizon)))
                         .alias("day"))
    books = daily.withColumnRenamed("night", "day").withColumnRenamed("nights", "on_the_books")
    out = (days.withColumn("wd", F.dayofweek("day"))
           .join(season, ["cityId", "wd"], "left").join(books, ["cityId", "day"], "left")
           .fillna(0, ["on_the_books"]).fillna(0.0, ["seasonal"]))
    return out.select("cityId", "day", F.col("on_the_books").cast("long"),
                      F.greatest(F.col("seasonal"), F.col("on_the_books").cast("double"))
                      .alias("forecast_nights"))
