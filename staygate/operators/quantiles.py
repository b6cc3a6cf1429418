"""Exact per-group quantiles without collecting a group in one place.

``percentile`` (exact) keeps every value of a group in one aggregation buffer.  Instead:

1. ``percentile_approx`` per group gives, with its guaranteed rank error of ``n / accuracy``,
   two values ``lo`` and ``hi`` whose ranks bracket the wanted ranks.
2. One pass counts, per group, the values below ``lo`` and keeps only values in ``[lo, hi]``:
   about ``10 n / accuracy`` of them.
3. The kept values are counted per distinct value and scanned in order per group; adding the
   count below gives each value's exact range of global ranks, so ties never pile up in a task.

Groups are one row each in the small tables, so the joins stay cheap; the only per-group sort is
over the bracketed candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000
_PAD = 5.0 / ACCURACY


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median",
                 count_col: str = "n") -> DataFrame:
    """One row per group with non-NULL ``value``: ``count_col`` and the exact median
    (mean of the two middle values when the count is even).  NaN values must be removed first."""
    v = F.col(value)
    vals = df.filter(v.isNotNull()).select(*groups, value)
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_col),
        F.percentile_approx(v, [max(0.0, 0.5 - _PAD), min(1.0, 0.5 + _PAD)], ACCURACY).alias("_b"))
    stats = stats.select(*groups, count_col, F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))

    with_bounds = vals.join(stats, on=groups, how="inner")
    below = (with_bounds.groupBy(*groups)
             .agg(F.sum((v < F.col("_lo")).cast("long")).alias("_below")))
    # Candidates are counted per distinct value, so heavy ties at the median cost one row each.
    cand = (with_bounds.filter((v >= F.col("_lo")) & (v <= F.col("_hi")))
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (cand.withColumn("_cum", F.sum("_c").over(w)).join(below, on=groups)
              .join(stats.select(*groups, count_col), on=groups)
              .withColumn("_last", F.col("_cum") + F.col("_below"))
              .withColumn("_first", F.col("_last") - F.col("_c") + 1))
    # Middle ranks: (n+1)/2 rounded down and up; equal when n is odd.
    k1 = F.floor((F.col(count_col) + 1) / 2)
    k2 = F.ceil((F.col(count_col) + 1) / 2)
    hit = lambda k: (F.col("_first") <= k) & (k <= F.col("_last"))
    picked = ranked.select(*groups, count_col, F.when(hit(k1), v).alias("_v1"),
                           F.when(hit(k2), v).alias("_v2"))
    return picked.groupBy(*groups, count_col).agg(
        ((F.max("_v1") + F.max("_v2")) / 2).alias(out))
