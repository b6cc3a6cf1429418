"""Quality rules: each builder returns a Column that is TRUE on a bad row.

A rule whose value is NULL does not reject the row (it is only counted when TRUE), so callers
always read rules through :func:`fired`.  NaN compares above every number in Spark, which makes
``NaN <= 0`` false and ``NaN > 5`` true.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def required(*columns: str) -> Column:
    """Any of the columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def not_positive(column: str) -> Column:
    """The value is zero or negative."""
    return F.col(column) <= F.lit(0.0)


def after(first: str, second: str) -> Column:
    """``first`` is strictly later than ``second``."""
    return F.col(first) > F.col(second)


def outside(column: str, low: float, high: float) -> Column:
    """The value lies below ``low`` or above ``high``; bounds pass, NaN is above ``high``."""
    return (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high))


def fired(rule: Column) -> Column:
    """TRUE exactly when the rule is TRUE; NULL counts as not broken."""
    return F.coalesce(rule, F.lit(False))


def any_fired(rules: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [fired(r) for r in rules])


def reasons(named_rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in declaration order, joined by commas ('' when none)."""
    return F.concat_ws(",", *[F.when(fired(rule), F.lit(name)) for name, rule in named_rules])
