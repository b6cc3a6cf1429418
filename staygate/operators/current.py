"""Current state: the latest version of each booking and agreed attributes of dimension ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygate.feeds import BOOKINGS
from staygate.operators.quality import passing


def latest_versions(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row that is greatest by ``order`` (then by the remaining
    columns, so the pick is deterministic).  NaN sorts greatest and NULL lowest.

    Written as a grouped ``max`` over a struct, so rows are combined map-side before the shuffle
    and a key holding many versions never has to be gathered whole in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key).agg(F.max(packed).alias("_v"))
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in order + rest])
              .select(*df.columns))


VERSION_ORDER = ["landed_at", "price", "no_of_guests"]


def current_bookings(booking_feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted bookings, one per booking_id: latest landed_at, then greatest price, then greatest
    guest count.  Corrections landed later replace earlier versions.

    A report that names the further ``columns`` it needs does not shuffle the others."""
    rows = passing(booking_feed, BOOKINGS)
    if columns is not None:
        rows = rows.select("booking_id", *VERSION_ORDER, *[c for c in columns if c not in VERSION_ORDER])
    return latest_versions(rows, "booking_id", VERSION_ORDER)


def agreed(column: str):
    """Aggregate: the value every row of the group shares, or NULL if any row differs or is NULL."""
    c = F.col(column)
    return F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c))


def agreed_attributes(dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-NULL id of a dimension with each attribute it carries consistently."""
    return (dim.filter(F.col(key).isNotNull())
               .groupBy(key)
               .agg(*[agreed(c).alias(c) for c in columns]))


def collapse_versions(dim: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL id: one whole distinct row of it, plus ``versions``, the number of
    distinct rows that id has.  Two aggregations, both combined map-side."""
    rest = [c for c in dim.columns if c != key]
    distinct_rows = dim.filter(F.col(key).isNotNull()).distinct()
    return (distinct_rows.groupBy(key)
            .agg(F.min(F.struct(*rest)).alias("_v"), F.count(F.lit(1)).alias("versions"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in rest], "versions"))
