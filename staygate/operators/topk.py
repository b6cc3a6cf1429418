"""Top-k rows per group in two bounded steps, so a huge group is never ranked in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_col: str = "rank",
          salts: int = 64, salt_by: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order), with a
    1-based ``rank_col``.

    Rows are first ranked within (group, salt) buckets and only the best ``k`` of each bucket
    survive; the survivors (at most ``k * salts`` per group) are then ranked per group.  The true
    top k of a group are always among the survivors, so the result is exact.
    """
    salt = salt_by if salt_by is not None else F.xxhash64(*[c for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salts)))
    local = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(*groups, "_salt").orderBy(*order))).filter(F.col("_r") <= k))
    ranked = local.withColumn(rank_col, F.row_number().over(
        Window.partitionBy(*groups).orderBy(*order))).filter(F.col(rank_col) <= k)
    return ranked.drop("_salt", "_r")
