"""staygate: validated ingestion and analytics for short-stay rental feeds on Spark.

Three daily CSV feeds (bookings, payments, reviews) are read against fixed schemas, checked by
named quality rules, split into accepted and quarantined rows, de-duplicated, enriched and loaded
into fact tables partitioned by load date, beside CSV-backed dimension tables.  Everything is
expressed with DataFrame, SQL and Structured Streaming primitives so Catalyst plans the work.

Sub-packages:

* ``functions``  column expressions: quality rules, UTC date arithmetic, text normalisation, parsing
* ``sources``    readers: project tables, landed CSV files, raw feed lines, dimension registration
* ``operators``  DataFrame -> DataFrame building blocks (quality gate, enrichment, current state, ...)
* ``plans``      runnable jobs and reports that take ``(spark, tables_dir)``
* ``streaming``  incremental ingestion of landed files with Structured Streaming
"""

from staygate.feeds import BOOKINGS, FEEDS, PAYMENTS, REVIEWS, Feed

__all__ = ["BOOKINGS", "FEEDS", "PAYMENTS", "REVIEWS", "Feed"]
