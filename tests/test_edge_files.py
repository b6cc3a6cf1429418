"""Hand-written landed files through the file-load entry point: the permissive reader, the gate,
quarantine and the fact.  Each file holds odd rows on purpose (bad dates, short and long rows,
NaN, repeats)."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from staygate.feeds import BOOKINGS

BOOKINGS_CSV = """booking_id,listing_id,guest_id,booking_date,check_in_time,check_out_time,no_of_guests,price
b1,l1,g1,2024-01-06 10:00:00,2024-02-01 15:00:00,2024-02-03 11:30:00,2,300.0
b1,l1,g1,2024-01-06 10:00:00,2024-02-01 15:00:00,2024-02-03 11:30:00,2,300.0
b2,l1,g2,2024-12-30 08:00:00,2025-01-05 12:00:00,2025-01-05 12:00:00,0,80.0
b3,l2,g3,2021-01-03,2021-02-01 15:00:00,2021-02-02 15:00:00,,120.0
b4,l2,g4,2024-01-09 09:00:00,2024-02-01 15:00:00,2024-02-02 15:00:00,1,NaN
b5,l3,g5,2024-01-09 09:00:00,2024-02-01 15:00:00,2024-02-02 15:00:00,1,0
b5,l3,g5,2024-01-09 09:00:00,2024-02-01 15:00:00,2024-02-02 15:00:00,1,0
b6,l3,g6,2024-01-09 09:00:00,2024-02-02 15:00:00,2024-02-01 15:00:00,1,50.0
b7,l3,g7,09/01/2024,2024-02-01 15:00:00,2024-02-02 15:00:00,1,50.0
b8,l3,,2024-01-09 09:00:00,2024-02-01 15:00:00,2024-02-02 15:00:00,1,-5
"""

PAYMENTS_CSV = """payment_id,booking_id,amount,payment_method
p1,b1,100.0,Credit Card
p1,b1,100.0,CREDIT CARD
p2,b2,0.01, Cash
p3,b9,20.0,voucher,extra
p4,b3,0,voucher
p5,b3,abc,voucher
p6,b3,10.0
"""

REVIEWS_CSV = """review_id,listing_id,guest_id,review_text,rating
r1,l1,g1,"Great, Quiet Flat",5
r2,l1,,TRÈS BIEN,1
r3,l2,g3,,
r4,l2,g4,Fine,five
r5,l2,g5,Bad,0
r6,l2,g6,Wow,5.01
r7,l2,g7,Odd,NaN
,l3,g8,No id,3
"""


def _landed(text: str, feed: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-landing-")
    path = os.path.join(folder, "src", f"{feed}-2024-02-01.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_enrichment_keeps_a_date_booking_day(spark):
    df = spark.createDataFrame([("b1", dt.date(2024, 1, 6), dt.datetime(2024, 2, 1, 15),
                                 dt.datetime(2024, 2, 2, 15), 2, 100.0)],
                               "booking_id string, booking_date date, check_in_time timestamp, "
                               "check_out_time timestamp, no_of_guests int, price double")
    r = BOOKINGS.enrich(df).first()
    assert (r.booking_date, r.day_of_week, r.is_weekend_booking) == (dt.date(2024, 1, 6), 7, True)
