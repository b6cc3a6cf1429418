"""Date arithmetic in UTC that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_of(date_col) -> Column:
    """'yyyy-MM' of a date."""
    d = _col(date_col)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def utc_month(ts) -> Column:
    """'yyyy-MM' of the UTC date of a timestamp."""
    return month_of(utc_date(ts))


def stay_hours(check_in, check_out) -> Column:
    """Whole epoch seconds of check-out minus those of check-in, over 3600, unrounded."""
    return (F.unix_timestamp(_col(check_out)) - F.unix_timestamp(_col(check_in))) / F.lit(3600)


def nights(check_in, check_out) -> Column:
    """Days from the UTC date of check-in to the UTC date of check-out."""
    return F.datediff(utc_date(check_out), utc_date(check_in))


def file_date(file_name) -> Column:
    """The yyyy-MM-dd date carried by a landed file name such as ``.../bookings-2025-01-02.csv``."""
    return F.try_to_date(
        F.regexp_extract(_col(file_name), r"(\d{4}-\d{2}-\d{2})[^/]*$", 1), "yyyy-MM-dd")


def file_source(file_name) -> Column:
    """The folder that delivered a landed file: the path segment before the file name."""
    return F.regexp_extract(_col(file_name), r"([^/]+)/[^/]+$", 1)


def file_feed(file_name) -> Column:
    """The feed word before the date in a landed file name ('bookings', 'payments', 'reviews')."""
    return F.regexp_extract(_col(file_name), r"([A-Za-z_]+)-\d{4}-\d{2}-\d{2}[^/]*$", 1)
