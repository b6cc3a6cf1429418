"""CSV-backed dimension tables registered in the session catalog over their folders.

Each dimension is every ``*.csv`` file of one folder, first line of each file skipped, all
columns nullable, schema declared.  Registration is ``CREATE TABLE IF NOT EXISTS``, so it can run
every day; it ends with ``REFRESH TABLE`` so files added since the last run are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    name: str       # table name
    folder: str     # folder under the dimensions root
    ddl: str        # column list; the first column is the id


DIMENSIONS = [
    Dimension("listings", "listings",
              "listingId STRING, hostId STRING, neighborhood STRING, propertyTypeId STRING, "
              "cityId STRING, countryId STRING, numberOfBedrooms BIGINT, numberOfBathrooms DOUBLE, "
              "reviewRatingAverage DOUBLE"),
    Dimension("guests", "guests",
              "guestId STRING, name STRING, email STRING, country STRING, joinedOn DATE"),
    Dimension("property_types", "property-types", "propertyTypeId STRING, name STRING"),
    Dimension("cities", "cities", "cityId STRING, name STRING"),
    Dimension("countries", "countries", "countryId STRING, name STRING"),
    Dimension("calendar_days", "time", "date DATE, dayOfWeek STRING, month STRING, year BIGINT"),
    Dimension("locations", "locations", "locationId STRING, latitude DOUBLE, longitude DOUBLE"),
]

# Text may hold commas, doubled quotes and line breaks within quotes.
CSV_OPTIONS = {"header": "true", "pathGlobFilter": "*.csv", "timeZone": "UTC", "escape": '"', "multiLine": "true"}


def register_dimensions(spark: SparkSession, root: str, database: str) -> list[str]:
    """Register (if absent) and refresh every dimension over ``<root>/<folder>``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    opts = ", ".join(f"{k} '{v}'" for k, v in CSV_OPTIONS.items())
    names = []
    for d in DIMENSIONS:
        name = f"{database}.{d.name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({d.ddl}) USING csv OPTIONS ({opts}) "
                  f"LOCATION '{root.rstrip('/')}/{d.folder}'")
        spark.sql(f"REFRESH TABLE {name}")
        names.append(name)
    return names


def profile_dimensions(spark: SparkSession, database: str) -> DataFrame:
    """Per dimension: rows, distinct non-NULL ids and rows with a NULL id."""
    parts = []
    for d in DIMENSIONS:
        t = spark.table(f"{database}.{d.name}")
        key = F.col(t.columns[0])
        per_id = t.groupBy(key.alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_id.agg(
            F.lit(d.name).alias("dimension"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count("_id").alias("distinct_ids"),
            F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0)).cast("long")
            .alias("null_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
