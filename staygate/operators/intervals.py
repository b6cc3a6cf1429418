"""Overlapping stays of the same listing, found by sweeping sorted events instead of pairing rows.

For a stay A = [a_in, a_out) of positive length, the other stays it overlaps are those B with
b_in < a_out and b_out > a_in.  Every stay ending at or before a_in also starts before a_out, so

    overlaps(A) = #{B : b_in < a_out} - #{B : b_out <= a_in} - 1        (A itself is in the first set)

Both counts are running counts over events sorted by time, computed with
:func:`staygate.operators.prefix.blocked_scan`, so a listing with a huge share of the bookings is
processed block by block (one UTC day of events at a time) and no pair of bookings is ever formed.

The earliest overlapping check-in comes from a suffix minimum: among stays ending after a_in, the
least (check-in, id).  If that is A itself, every overlapping stay starts at or after A, and the
answer is the next stay in (check-in, id) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygate.operators.prefix import blocked_scan

_DAY = 86_400_000_000


def _day(t: str):
    return F.floor(F.unix_micros(F.col(t)) / F.lit(_DAY))


def overlapping_stays(stays: DataFrame, key: str = "listing_id", ident: str = "booking_id",
                      start: str = "check_in_time", end: str = "check_out_time") -> DataFrame:
    """One row per stay overlapping at least one other stay of the same ``key``:
    ``key``, ``ident``, ``overlaps`` (number of other stays) and ``first_overlap`` (earliest
    check-in among them).  Zero-length stays overlap nothing and are left out."""
    s = stays.select(key, ident, start, end).filter(F.col(start) < F.col(end))

    # Both counts in one sweep.  At equal times events sort as: check-out (0), query at a_in (1),
    # query at a_out (2), check-in (3).  A query at a_out then counts only check-ins strictly
    # before it, and a query at a_in counts check-outs at or before it.
    def ev(t, typ, is_in, is_out, qid):
        return s.select(key, F.col(t).alias("_t"), F.lit(typ).alias("_typ"),
                        F.lit(is_in).alias("_in"), F.lit(is_out).alias("_out"),
                        (F.col(ident) if qid else F.lit(None).cast("string")).alias("_qid"))
    events = (ev(end, 0, 0, 1, False).unionByName(ev(start, 1, 0, 0, True))
              .unionByName(ev(end, 2, 0, 0, True)).unionByName(ev(start, 3, 1, 0, False)))
    swept = blocked_scan(events, [key], _day("_t"), ["_t", "_typ"],
                         {"_ins": ("sum", F.col("_in")), "_outs": ("sum", F.col("_out"))})
    queries = swept.filter(F.col("_qid").isNotNull())
    # Both answers of a stay come from one pass over the sweep; joining them would run it twice.
    counts = (queries.groupBy(key, F.col("_qid").alias(ident))
              .agg((F.max(F.when(F.col("_typ") == 2, F.col("_ins"))) - F.max(F.when(F.col("_typ") == 1, F.col("_outs"))) - 1)
                   .cast("long").alias("overlaps"))
              .filter(F.col("overlaps") > 0))

    # Least (b_in, id) over stays with b_out > a_in: sweep by time descending; queries at a_in sort
    # before check-outs at the same instant, so a stay ending exactly at a_in is not counted.
    pair = F.struct(F.col(start).alias("s"), F.col(ident).alias("i"))
    o2 = s.select(key, F.col(end).alias("_t"), F.lit(1).alias("_typ"), pair.alias("_v"),
                  F.lit(None).cast("string").alias("_qid"))
    q2 = s.select(key, F.col(start).alias("_t"), F.lit(0).alias("_typ"),
                  F.lit(None).cast(o2.schema["_v"].dataType).alias("_v"), F.col(ident).alias("_qid"))
    least = blocked_scan(o2.unionByName(q2), [key], -_day("_t"), [F.col("_t").desc(), "_typ"],
                         {"_m": ("min", F.col("_v"))})
    least = least.filter(F.col("_qid").isNotNull()).select(key, F.col("_qid").alias(ident),
                                                           F.col("_m").alias("_least"))

    # The next stay after A in (check-in, id) order: exclusive running min in descending order.
    nxt = blocked_scan(s.withColumn("_v", pair), [key], -_day(start),
                       [F.col(start).desc(), F.col(ident).desc()],
                       {"_n": ("min", F.col("_v"))}, inclusive=False)
    nxt = nxt.select(key, ident, F.col("_n").alias("_next"))

    first = (least.join(nxt, on=[key, ident])
             .select(key, ident, F.when(F.col("_least.i") != F.col(ident), F.col("_least.s"))
                     .otherwise(F.col("_next.s")).alias("first_overlap")))
    return counts.join(first, on=[key, ident]).select(ident, key, "overlaps", "first_overlap")
