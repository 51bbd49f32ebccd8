"""Queries backed by the streaming jobs: each runs its stream over the whole review
log into a fresh folder under the checkpoint root and returns the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.plans import shared_sql as S
from ratewise.session import scratch_path
from ratewise.streaming import jobs


def _reviews_path(folder: str) -> str:
    """The review table as a stream source.  A file stream source lists a folder or
    a glob; the table may be one Parquet file, so it is named by a glob matching
    exactly that path (a folder of files matches it the same way)."""
    return f"{folder.rstrip('/')}/reviews.parque[t]"


def running_entity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user and per-item running counts, rating sums and log-length sums."""
    target = scratch_path(spark, "running-stats")
    jobs.run_running_entity_stats(spark, _reviews_path(folder), target, f"{target}/_checkpoint")
    return jobs.read_running_entity_stats(spark, target)


def review_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current consolidated row per (user, item), merged batch by batch."""
    target = scratch_path(spark, "review-upsert")
    jobs.run_review_upsert(spark, _reviews_path(folder), target, f"{target}/_checkpoint")
    return jobs.read_review_upsert(spark, target)


RUNNING_ENTITY_STATS_SQL = "WITH" + S.DISTINCT_REVIEWS + """,
sides AS (SELECT 'user' AS side, user_id AS id, rating, review_text FROM distinct_reviews
          UNION ALL SELECT 'item', item_id, rating, review_text FROM distinct_reviews),
agg AS (SELECT side, id, count(rating) AS n, coalesce(sum(rating), 0)::BIGINT AS rating_sum,
               coalesce(sum(CASE WHEN rating IS NOT NULL THEN ln(1 + coalesce(length(review_text), 0)) END), 0)
                 AS log_len_sum
        FROM sides GROUP BY side, id)
SELECT side, id, n, rating_sum, log_len_sum, CASE WHEN n > 0 THEN rating_sum / n END AS mean_rating FROM agg"""

REVIEW_LOG_UPSERT_SQL = "WITH" + S.DISTINCT_REVIEWS + """
SELECT user_id, item_id, max(rating) AS rating,
       max(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS hours,
       arg_min(review_text, (posted_at, review_id)) FILTER (WHERE review_text IS NOT NULL) AS review_text,
       arg_min(date_text, (posted_at, review_id)) FILTER (WHERE date_text IS NOT NULL) AS date_text,
       arg_min(compensation, (posted_at, review_id)) FILTER (WHERE compensation IS NOT NULL) AS compensation,
       sum(n_votes)::BIGINT AS n_votes, sum(found_funny)::BIGINT AS found_funny,
       min(posted_at) AS first_posted, arg_max(review_id, (posted_at, review_id)) AS last_review_id,
       count(*) AS n_reviews
FROM distinct_reviews GROUP BY user_id, item_id"""
