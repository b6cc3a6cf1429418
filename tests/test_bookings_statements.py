"""Booking reports against SQL statements of their results."""

import pytest

from staygate.plans import bookings as b
from tests.statements import assert_same, duck

CASES = [
    (b.daily_booking_revenue, b.DAILY_REVENUE_SQL),
    (b.city_revenue_rollup, b.CITY_ROLLUP_SQL),
    (b.top_listings_by_city, b.TOP_LISTINGS_SQL),
    (b.host_portfolio_summary, b.HOST_PORTFOLIO_SQL),
    (b.weekend_vs_weekday_price, b.WEEKEND_PRICE_SQL),
    (b.median_nightly_price_by_type, b.MEDIAN_NIGHTLY_SQL),
    (b.price_outliers_by_city, b.PRICE_OUTLIERS_SQL),
    (b.booking_star_join, b.STAR_JOIN_SQL),
    (b.cross_border_bookings, b.CROSS_BORDER_SQL),
    (b.listing_nights_booked, b.LISTING_NIGHTS_SQL),
    (b.listing_occupancy_monthly, b.OCCUPANCY_SQL),
    (b.monthly_active_listings, b.ACTIVE_LISTINGS_SQL),
    (b.overlapping_bookings, b.OVERLAPS_SQL),
    (b.booking_lead_time_histogram, b.LEAD_TIME_SQL),
    (b.stay_length_by_property_type, b.STAY_LENGTH_SQL),
    (b.rolling_7day_bookings_by_city, b.ROLLING_7DAY_SQL),
    (b.seasonality_matrix, b.SEASONALITY_SQL),
    (b.late_bookings, b.LATE_BOOKINGS_SQL),
    (b.guest_lifetime_value, b.LIFETIME_VALUE_SQL),
    (b.repeat_guest_rate_by_city, b.REPEAT_GUESTS_SQL),
    (b.guest_cohort_retention, b.COHORT_RETENTION_SQL),
    (b.guest_trips, b.GUEST_TRIPS_SQL),
    (b.listing_price_index, b.PRICE_INDEX_SQL),
    (b.guest_country_mix_by_city, b.COUNTRY_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["scale", "odd"])
def test_matches_statement(spark, sf_dir, odd_dir, query, sql, which):
    d = sf_dir if which == "scale" else odd_dir
    assert_same(query(spark, d), duck(d), sql)
