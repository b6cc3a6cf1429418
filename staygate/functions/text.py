"""Text normalisation and tokenisation done with JVM string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise(text) -> Column:
    """Trimmed, lower-cased, every run of white space (line breaks included) made one space."""
    collapsed = F.regexp_replace(F.lower(_col(text)), r"(?U)\s+", " ")
    return F.trim(collapsed)


def tokens(text) -> Column:
    """Maximal runs of Unicode letters or digits in the lower-cased text, as an array."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{N}]+"), 0)
