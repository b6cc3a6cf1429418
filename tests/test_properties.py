"""Properties of the quality gate on generated bookings rows (NULLs, NaN, bad orders, repeats)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staygate.feeds import BOOKINGS
from staygate.operators import quality

T0 = dt.datetime(2025, 1, 1)
ts = st.one_of(st.none(), st.integers(0, 400).map(lambda h: T0 + dt.timedelta(hours=h)))
ids = st.one_of(st.none(), st.sampled_from(["a", "b", "c", " a"]))
price = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.01, 99.5, math.nan]))
guests = st.one_of(st.none(), st.integers(-1, 4))
row = st.tuples(ids, ids, ids, ts, ts, ts, guests, price, st.sampled_from(["f1", "f2"]),
                st.just(T0))
SCHEMA = ("booking_id string, listing_id string, guest_id string, booking_date timestamp, "
          "check_in_time timestamp, check_out_time timestamp, no_of_guests int, price double, "
          "feed_file string, landed_at timestamp")


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40).map(lambda rs: rs + rs[:3]))
def test_gate_partitions_the_input(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    acc = quality.accepted(df, BOOKINGS)
    rej = quality.rejected(df, BOOKINGS).drop(quality.REASONS)
    acc_rows = [_key(r) for r in acc.collect()]
    rej_rows = [_key(r) for r in rej.collect()]
    assert len(acc_rows) == len(set(acc_rows))
    assert not set(acc_rows) & set(rej_rows)
    inputs = [_key(r) for r in df.collect()]
    assert set(inputs) == set(acc_rows) | set(rej_rows)
    # accepted + rejected + repeats removed = input, with repeats removed = passing - accepted
    assert quality.passing(df, BOOKINGS).count() + len(rej_rows) == len(inputs)
    assert sorted(acc_rows, key=repr) == sorted((_key(r) for r in df.subtract(rej).collect()), key=repr)
    assert BOOKINGS.enrich(acc).count() == len(acc_rows)
