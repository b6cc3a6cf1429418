"""The three landed feeds, described as data.

A :class:`Feed` carries everything the generic jobs need: the fixed CSV schema (fields bind by
position), the named quality rules in their reporting order, the in-place clean-ups applied to
accepted rows before loading, the enrichment that adds derived columns, and the mapping to the
fact table's camelCase shape with its NOT NULL columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staygate.functions import rules as R
from staygate.functions.times import stay_hours, utc_date


@dataclass(frozen=True)
class Feed:
    name: str                      # 'bookings', 'payments', 'reviews'
    schema: T.StructType           # columns of the landed CSV file, in file order
    id_column: str                 # the record id reported in samples and summaries
    rule_builders: tuple[tuple[str, Callable[[], Column]], ...]
    fact_table: str
    fact_columns: tuple[tuple[str, str, str], ...]   # (feed column, fact column, Spark SQL type)
    fact_not_null: tuple[str, ...]                   # fact columns a row must fill to load
    clean: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)
    enrich: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)
    reads_free_text: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def rules(self) -> list[tuple[str, Column]]:
        return [(name, build()) for name, build in self.rule_builders]

    def rule_names(self) -> list[str]:
        return [name for name, _ in self.rule_builders]

    def fact_ddl(self) -> str:
        return ", ".join(
            f"`{fact}` {typ}{' NOT NULL' if fact in self.fact_not_null else ''}"
            for _, fact, typ in self.fact_columns)

    def fact_names(self) -> list[str]:
        return [fact for _, fact, _ in self.fact_columns]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    # Declared nullability is not enforced on file reads; the rules decide what is rejected.
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOOKING_SCHEMA = _schema(
    ("booking_id", T.StringType()), ("listing_id", T.StringType()), ("guest_id", T.StringType()),
    ("booking_date", T.TimestampType()), ("check_in_time", T.TimestampType()),
    ("check_out_time", T.TimestampType()), ("no_of_guests", T.IntegerType()),
    ("price", T.DoubleType()))

PAYMENT_SCHEMA = _schema(
    ("payment_id", T.StringType()), ("booking_id", T.StringType()), ("amount", T.DoubleType()),
    ("payment_method", T.StringType()))

REVIEW_SCHEMA = _schema(
    ("review_id", T.StringType()), ("listing_id", T.StringType()), ("guest_id", T.StringType()),
    ("review_text", T.StringType()), ("rating", T.DoubleType()))


def enrich_bookings(df: DataFrame) -> DataFrame:
    """Booking day as a date, stay hours, ISO week and weekday of booking, price per guest and
    whether the booking was made on a weekend.  One projection, so it stays in one codegen stage.
    A ``booking_date`` that is already a date is kept as it is."""
    is_ts = isinstance(df.schema["booking_date"].dataType, (T.TimestampType, T.TimestampNTZType))
    day = utc_date("booking_date") if is_ts else F.col("booking_date")
    weekday = F.dayofweek(day)
    return df.withColumns({
        "booking_date": day,
        "booking_duration": stay_hours("check_in_time", "check_out_time"),
        "week_of_year": F.weekofyear(day),
        "day_of_week": weekday,
        # A zero guest count gives NULL rather than an error or infinity.
        "price_per_guest": F.try_divide(F.col("price"), F.col("no_of_guests").cast("double")),
        "is_weekend_booking": weekday.isin(1, 7),
    })


def clean_payments(df: DataFrame) -> DataFrame:
    """Lower-case the payment method in place; spaces are kept and synonyms are not mapped."""
    return df.withColumn("payment_method", F.lower("payment_method"))


def clean_reviews(df: DataFrame) -> DataFrame:
    """A missing rating becomes 0.0 (meaning 'missing', outside 1-5) and missing text ''."""
    return df.withColumns({
        "rating": F.coalesce(F.col("rating"), F.lit(0.0)),
        "review_text": F.coalesce(F.col("review_text"), F.lit("")),
    })


def enrich_reviews(df: DataFrame) -> DataFrame:
    """Filled rows plus a lower-cased copy of the text."""
    filled = clean_reviews(df)
    return filled.withColumn("review_text_lowercase", F.lower("review_text"))


BOOKINGS = Feed(
    name="bookings",
    schema=BOOKING_SCHEMA,
    id_column="booking_id",
    rule_builders=(
        ("required", lambda: R.required("booking_id", "listing_id", "guest_id", "booking_date",
                                        "check_in_time", "check_out_time", "price")),
        ("price", lambda: R.not_positive("price")),
        ("stay_order", lambda: R.after("check_in_time", "check_out_time")),
    ),
    fact_table="booking",
    fact_columns=(
        ("booking_id", "bookingId", "STRING"), ("listing_id", "listingId", "STRING"),
        ("guest_id", "guestId", "STRING"), ("booking_date", "bookingDate", "TIMESTAMP"),
        ("check_in_time", "checkInTime", "TIMESTAMP"), ("check_out_time", "checkOutTime", "TIMESTAMP"),
        ("no_of_guests", "noOfGuests", "BIGINT"), ("price", "price", "DOUBLE"),
    ),
    fact_not_null=("bookingId", "listingId", "guestId", "bookingDate", "checkInTime",
                   "checkOutTime", "noOfGuests", "price"),
    enrich=enrich_bookings,
)

PAYMENTS = Feed(
    name="payments",
    schema=PAYMENT_SCHEMA,
    id_column="payment_id",
    rule_builders=(
        ("required", lambda: R.required("payment_id", "booking_id", "amount", "payment_method")),
        ("amount", lambda: R.not_positive("amount")),
    ),
    fact_table="payments",
    fact_columns=(
        ("payment_id", "paymentId", "STRING"), ("booking_id", "bookingId", "STRING"),
        ("amount", "amount", "DOUBLE"), ("payment_method", "paymentMethod", "STRING"),
    ),
    fact_not_null=("paymentId", "bookingId", "amount", "paymentMethod"),
    clean=clean_payments,
    enrich=clean_payments,
)

REVIEWS = Feed(
    name="reviews",
    schema=REVIEW_SCHEMA,
    id_column="review_id",
    rule_builders=(
        ("required", lambda: R.required("review_id", "listing_id")),
        ("rating", lambda: R.outside("rating", 1.0, 5.0)),
    ),
    fact_table="reviews",
    fact_columns=(
        ("review_id", "reviewId", "STRING"), ("listing_id", "listingId", "STRING"),
        ("guest_id", "guestId", "STRING"), ("review_text", "reviewText", "STRING"),
        ("rating", "rating", "DOUBLE"),
    ),
    fact_not_null=("reviewId", "listingId", "rating"),
    clean=clean_reviews,
    enrich=enrich_reviews,
    reads_free_text=True,
)

FEEDS = {f.name: f for f in (BOOKINGS, PAYMENTS, REVIEWS)}
