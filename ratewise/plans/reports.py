"""Reports and training sets for people: review activity, insider trades, known pairs, balanced genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.joins import entity_join
from ratewise.operators.ranking import with_global_position, with_group_position
from ratewise.operators.reviews import distinct_reviews
from ratewise.plans.ingest import extract_trade_rows
from ratewise.plans.streams import review_log_upsert
from ratewise.sources.html import TRADE_FIELDS
from ratewise.tables import read_table, written

RANK_BLOCK = 1024


def activity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reviews, active and new members and mean rating by kind of item and country of member.

    ``level`` is 0 for (month, kind, country), 1 for the subtotals of (month, kind) and 2 for those of a month.
    """
    reviews = distinct_reviews(read_table(spark, folder, "reviews").select("review_id", "user_id", "item_id", "rating", "posted_at"))
    first = reviews.groupBy("user_id").agg(F.trunc(F.min("posted_at"), "month").alias("first_month"))
    members = first.join(read_table(spark, folder, "members").select("user_id", "country"), "user_id", "left")
    rows = entity_join(entity_join(reviews, written(members, "members"), "user_id"), read_table(spark, folder, "catalog").select("item_id", "kind"), "item_id")
    rows = rows.withColumn("month", F.trunc("posted_at", "month")).withColumn("new_user", F.when(F.col("first_month") == F.col("month"), F.col("user_id")))
    month, kind, country = map(F.col, ("month", "kind", "country"))
    report = rows.groupingSets([[month, kind, country], [month, kind], [month]], month, kind, country).agg(
        F.grouping_id().alias("summed"), F.count("*").alias("n_reviews"), F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"), F.countDistinct("new_user").alias("n_new"),
        F.avg("rating").alias("mean_rating"))
    return report.select(F.least("summed", F.lit(2)).cast("int").alias("level"), "month", "kind", "country",
                         "n_reviews", "n_users", "n_items", "n_new", "mean_rating")


def typed_trades(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct trades with numeric ``shares`` and ``amount``, and those that can't be read, as text.

    Pages overlap, so rows that are equal in every field are one trade.
    """
    digits = lambda name: F.length(F.regexp_replace(name, "[^0-9]", ""))
    number = lambda name: F.regexp_replace(name, "[$,]", "")
    readable = (F.col("qty").rlike(r"^[+-]?[0-9,]+\z") & digits("qty").between(1, 15)
                & F.col("value").rlike(r"^[+-]?\$[0-9,]+(\.[0-9]{1,2})?\z") & digits("value").between(1, 15)
                & (F.col("ticker") != "") & (F.col("trade_type") != ""))
    trades = written(rows.select(*TRADE_FIELDS).distinct().withColumn("readable", F.coalesce(readable, F.lit(False))), "trades")
    typed = trades.where("readable").drop("readable").withColumns(
        {"shares": number("qty").try_cast("long"), "amount": number("value").try_cast("decimal(17,2)")})
    return typed, trades.where("not readable").drop("readable")


def insider_trade_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Signed shares and value of the trades on scraped screener pages, by ticker and trade type."""
    typed, unreadable = typed_trades(extract_trade_rows(spark, folder))
    written(unreadable, "trades-quarantine")
    return written(typed, "trades-typed").groupBy("ticker", "trade_type").agg(
        F.count("*").alias("n_trades"), F.sum("shares").alias("shares"), F.sum("amount").cast("decimal(38,2)").alias("value"))


def enrich_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every scoring request with what the review log says of the very same member and item.

    The share of requests found there is reported as the observed metric ``matched_share`` of each run.
    """
    known = review_log_upsert(spark, folder).select("user_id", "item_id", "review_text", "found_funny", "compensation", F.lit(True).alias("known"))
    rows = read_table(spark, folder, "requests").select("request_id", "user_id", "item_id").join(known, ["user_id", "item_id"], "left")
    return rows.select(
        "request_id", "user_id", "item_id", F.coalesce("known", F.lit(False)).alias("matched"),
        F.log1p(F.coalesce(F.char_length("review_text"), F.lit(0))).alias("log_len"),
        F.coalesce("found_funny", F.lit(0)).cast("long").alias("funny"),
        F.coalesce(F.col("compensation") != "None", F.lit(False)).cast("int").alias("has_compensation"),
    ).observe("enrich_pairs", F.avg(F.col("matched").cast("int")).alias("matched_share"))


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """A balanced training set per genre: all its items, labelled 1, and the first as many others, labelled 0.

    Of the first 2n items at least n are not among a genre's n, so only those are looked at, in blocks of ranks.
    """
    catalog = read_table(spark, folder, "catalog").select("item_id", "categories")
    genres = read_table(spark, folder, "genre_rules").select("genre").where("genre is not null").distinct()
    held = written(catalog.select("item_id", F.explode(F.array_distinct("categories")).alias("genre")).join(genres, "genre"), "genre-items")
    ranked = with_global_position(catalog.select("item_id"), ["item_id"], "place").withColumn("block", F.floor(F.col("place") / RANK_BLOCK))
    wanted = held.groupBy("genre").agg(F.count("*").alias("n")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((2 * F.col("n") - 1) / RANK_BLOCK))))
    others = (wanted.join(ranked, "block").where("place < 2 * n").select("genre", "item_id", "n")
              .join(held, ["genre", "item_id"], "left_anti"))
    first = with_group_position(others, ["genre"], ["item_id"], "before").where("before < n")
    return held.select("genre", "item_id", F.lit(1).alias("label")).union(first.select("genre", "item_id", F.lit(0).alias("label")))


ACTIVITY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, user_id, item_id, rating, posted_at FROM reviews),
f AS (SELECT user_id, date_trunc('month', min(posted_at))::DATE AS first_month FROM r GROUP BY user_id),
j AS (SELECT r.*, date_trunc('month', posted_at)::DATE AS month, kind, country, first_month
      FROM r JOIN f USING (user_id) LEFT JOIN members USING (user_id) LEFT JOIN catalog USING (item_id))
SELECT CASE grouping(kind, country) WHEN 3 THEN 2 ELSE grouping(kind, country) END::INT AS level, month, kind, country,
       count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT CASE WHEN first_month = month THEN user_id END) AS n_new, avg(rating) AS mean_rating
FROM j GROUP BY GROUPING SETS ((month, kind, country), (month, kind), (month))"""

ENRICH_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
k AS (SELECT user_id, item_id, true AS known, sum(found_funny)::BIGINT AS funny,
             arg_min(review_text, (posted_at, review_id)) FILTER (WHERE review_text IS NOT NULL) AS review_text,
             arg_min(compensation, (posted_at, review_id)) FILTER (WHERE compensation IS NOT NULL) AS compensation
      FROM r GROUP BY user_id, item_id)
SELECT request_id, user_id, item_id, coalesce(known, false) AS matched, ln(1 + coalesce(length(review_text), 0)) AS log_len,
       coalesce(funny, 0) AS funny, coalesce(compensation <> 'None', false)::INT AS has_compensation
FROM requests LEFT JOIN k USING (user_id, item_id)"""

BALANCE_CLASSES_SQL = """
WITH g AS (SELECT DISTINCT genre FROM genre_rules WHERE genre IS NOT NULL),
c AS (SELECT genre, item_id, coalesce(list_contains(categories, genre), false)::INT AS label FROM g CROSS JOIN catalog),
n AS (SELECT *, sum(label) OVER (PARTITION BY genre) AS n, row_number() OVER (PARTITION BY genre, label ORDER BY item_id) AS place FROM c)
SELECT genre, item_id, label FROM n WHERE place <= n"""
