"""Gate reports against SQL statements of their results."""

import pytest

from staygate.plans import gate
from tests.statements import assert_same, duck

CASES = [
    (gate.booking_accepted, gate.ACCEPTED_BOOKINGS_SQL),
    (gate.payment_accepted, gate.ACCEPTED_PAYMENTS_SQL),
    (gate.review_accepted, gate.ACCEPTED_REVIEWS_SQL),
    (gate.booking_rejects, gate.REJECTED_BOOKINGS_SQL),
    (gate.payment_rejects, gate.REJECTED_PAYMENTS_SQL),
    (gate.review_rejects, gate.REJECTED_REVIEWS_SQL),
    (gate.booking_enrichment, gate.ENRICHED_BOOKINGS_SQL),
    (gate.payment_method_normalized, gate.NORMALIZED_PAYMENTS_SQL),
    (gate.review_enrichment, gate.ENRICHED_REVIEWS_SQL),
    (gate.booking_fact_conform, gate.CONFORMED_BOOKINGS_SQL),
    (gate.rule_hit_counts, gate.RULE_HITS_SQL),
    (gate.feed_load_counts, gate.LOAD_COUNTS_SQL),
    (gate.quarantine_reasons_summary, gate.QUARANTINE_REASONS_SQL),
    (gate.feed_quality_trend, gate.QUALITY_TREND_SQL),
    (gate.reject_reason_trend, gate.REASON_TREND_SQL),
    (gate.quarantine_follow_up, gate.FOLLOW_UP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["scale", "odd"])
def test_matches_statement(spark, sf_dir, odd_dir, query, sql, which):
    d = sf_dir if which == "scale" else odd_dir
    assert_same(query(spark, d), duck(d), sql)
