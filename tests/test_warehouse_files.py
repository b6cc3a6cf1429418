"""Landed files in the warehouse and in streams: each is processed whole, whatever its age or name.
The bookings, reviews and dimension rows are made up for the tests."""

from __future__ import annotations

import os

from staygate.feeds import BOOKINGS
from staygate.operators.graph import connected_components
from staygate.sources.dimensions import register_dimensions


def landed(spark, *files):
    """One valid booking for each (file, booking id); id None makes the row invalid."""
    rows = ", ".join(f"({'NULL' if b is None else repr(b)}, '{f}')" for f, b in files)
    return spark.sql(f"""SELECT booking_id, 'l' AS listing_id, 'g' AS guest_id, TIMESTAMP '2025-01-01 10:00:00' AS booking_date,
        TIMESTAMP '2025-02-01 10:00:00' AS check_in_time, TIMESTAMP '2025-02-03 10:00:00' AS check_out_time,
        2 AS no_of_guests, 100.0D AS price, feed_file, TIMESTAMP '2025-01-02 00:00:00' AS landed_at
        FROM VALUES {rows} AS t(booking_id, feed_file)""")


def booking_ids(warehouse):
    return sorted(r.bookingId for r in warehouse.read_fact(BOOKINGS).collect())


def test_quoted_dimension_text_reads_back(spark, tmp_path):
    folder = tmp_path / "listings"
    folder.mkdir()
    (folder / "a.csv").write_text('listingId,hostId,neighborhood,propertyTypeId,cityId,countryId,b,c,d\n'
                                  'L1,H1,"The ""Old"", Town\nEast",PT1,C1,N1,2,1.0,4.5\n')
    register_dimensions(spark, str(tmp_path), "quoted_dims")
    row = spark.table("quoted_dims.listings").first()
    assert tuple(row) == ("L1", "H1", 'The "Old", Town\nEast', "PT1", "C1", "N1", 2, 1.0, 4.5)


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    found = connected_components(spark, spark.range(305), edges).collect()
    assert {r.id: r.component for r in found} == {i: 0 if i <= 300 else i for i in range(305)}


def test_calendar_reports_a_wrong_date_once(spark, tmp_path):
    from staygate.plans.dimensions import calendar_coverage_gaps
    spark.sql("""SELECT DATE '2025-01-01' AS date, 'Mon' AS dayOfWeek, 'Jan' AS month, 2025L AS year FROM range(2)""") \
        .write.parquet(str(tmp_path / "calendar_days.parquet"))
    found = calendar_coverage_gaps(spark, str(tmp_path), "2025-01-01", "2025-01-02").collect()
    assert sorted((str(r.date), r.problem) for r in found) == [
        ("2025-01-01", "duplicate"), ("2025-01-01", "wrong_day"), ("2025-01-02", "missing")]
