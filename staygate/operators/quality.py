"""The quality gate: label rows with broken rules, split them, and count rule hits.

Rejected rows keep their repeats (each landed line is quarantined); accepted rows are a set, so
whole-row repeats collapse.  The accepted side is written as ``filter(NOT any rule).distinct()``
which is what ``EXCEPT DISTINCT`` against the rejected rows amounts to, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygate.feeds import Feed
from staygate.functions import rules as R

REASONS = "reject_reasons"
BAD = "_rejected"


def label(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``_rejected`` (a rule is TRUE) and ``reject_reasons`` (broken rule names, in order)."""
    named = feed.rules()
    return df.withColumns({
        BAD: R.any_fired([rule for _, rule in named]),
        REASONS: R.reasons(named),
    })


def rejected(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows breaking at least one rule, repeats kept, with their comma-joined reasons."""
    named = feed.rules()
    return (df.filter(R.any_fired([rule for _, rule in named]))
              .withColumn(REASONS, R.reasons(named)))


def passing(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows breaking no rule, repeats kept (NULL rule values do not reject)."""
    return df.filter(~R.any_fired([rule for _, rule in feed.rules()]))


def accepted(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows breaking no rule, as a set over every column (NULLs compare equal)."""
    return passing(df, feed).distinct()


def split(df: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) from one labelled input; callers persist ``df`` to scan it once."""
    labelled = label(df, feed)
    acc = labelled.filter(~F.col(BAD)).drop(BAD, REASONS).distinct()
    rej = labelled.filter(F.col(BAD)).drop(BAD)
    return acc, rej


def rule_hits(df: DataFrame, feed: Feed) -> DataFrame:
    """One row per rule of the feed with the number of rows on which it fires (zero included).

    A single aggregation pass computes every rule's count; the result is then unpivoted.
    """
    named = feed.rules()
    sums = df.agg(*[F.sum(R.fired(rule).cast("long")).alias(name) for name, rule in named])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(name), F.lit(0)).alias("hits"))
        for name, _ in named])).alias("r"))
    return stacked.select(F.lit(feed.name).alias("feed"), "r.rule", "r.hits")
