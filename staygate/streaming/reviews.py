"""Keyword alerts on reviews as review files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staygate.feeds import REVIEWS
from staygate.functions import rules as R
from staygate.functions.text import tokens
from staygate.streaming.landed import landed_stream, write_batches

# Words that flag a safety or cleanliness problem, matched against whole lower-cased tokens.
ALERT_KEYWORDS = ["dirty", "broken", "rude", "smelly", "unsafe", "noisy", "cold"]


def keyword_alerts(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                   keywords: list[str] = ALERT_KEYWORDS, available_now: bool = True,
                   files_per_batch: int = 1, bytes_per_batch: int | None = None) -> StreamingQuery:
    """Write (review_id, listing_id, keyword, landed_at) for every accepted review row and alert
    keyword among its tokens, however old the file; read them with ``read_batches``."""
    words = F.array_intersect(F.array_distinct(tokens("review_text")),
                              F.array(*[F.lit(k) for k in keywords]))

    def alerts(batch: DataFrame) -> DataFrame:
        return batch.distinct().select("review_id", "listing_id", F.explode(words).alias("keyword"), "landed_at")

    accepted = landed_stream(spark, REVIEWS, landing_dir, files_per_batch, bytes_per_batch).filter(
        ~R.any_fired([r for _, r in REVIEWS.rules()]))
    return write_batches(accepted, alerts, sink_dir, checkpoint_dir, available_now)
