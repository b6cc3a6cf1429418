"""Stays as sets of nights: one row per booking and occupied UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygate.functions.times import utc_date


def occupied_nights(bookings: DataFrame, keep: list[str]) -> DataFrame:
    """One row per booking and date d with date(check-in) <= d < date(check-out), in UTC.

    Same-day stays occupy no night.  ``sequence`` expands each stay inside its task, so the work
    is spread exactly like the bookings themselves.
    """
    start, end = utc_date("check_in_time"), utc_date("check_out_time")
    stay = bookings.select(*keep, start.alias("_s"), end.alias("_e")).filter(F.col("_e") > F.col("_s"))
    return stay.select(*keep, F.explode(F.sequence(F.col("_s"), F.date_sub(F.col("_e"), 1)))
                       .alias("night"))
