"""Physical plans: the gate stays in the JVM, shuffles once on the accepted side, pushes filters
into the scan, and reports pre-aggregate before joining; plus the command line."""

from __future__ import annotations

import os
import tempfile

from staygate.__main__ import main
from staygate.operators.intervals import overlapping_stays
from staygate.plans import bookings, gate


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_accepted_side_one_exchange_no_join_no_python(spark, sf_dir):
    plan = _plan(gate.booking_accepted(spark, sf_dir))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan
    assert "PushedFilters" in plan or "DataFilters" in plan


def test_rollup_aggregates_before_the_join(spark, sf_dir):
    plan = _plan(bookings.city_revenue_rollup(spark, sf_dir))
    join_at = plan.index("Join")
    # The per-listing partial aggregate of bookings sits below (after, in the text) the join.
    assert "partial_count" in plan[join_at:]
    assert "Python" not in plan


def test_daily_revenue_shuffles_only_what_it_needs(spark, sf_dir):
    plan = _plan(bookings.daily_booking_revenue(spark, sf_dir))
    assert "feed_file" not in plan
    below_scan = plan[plan.index("partial_max"):].split("\n")[0]
    assert "listing_id" not in below_scan and "check_in_time" not in below_scan


def test_command_line_report(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "report")
    assert main(["report", "daily_booking_revenue", sf_dir, out]) == 0
    assert spark.read.parquet(out).count() == bookings.daily_booking_revenue(spark, sf_dir).count()


def test_overlaps_sweep_the_stays_three_times(spark):
    stays = spark.createDataFrame([], "listing_id string, booking_id string, check_in_time timestamp, check_out_time timestamp")
    plan = overlapping_stays(stays)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Window [") == 3 * 2  # within blocks, and over the blocks
