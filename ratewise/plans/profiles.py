"""Per-entity statistics and column profiles of the review log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.text import log_length
from ratewise.operators import reviews as rv
from ratewise.operators.joins import entity_join
from ratewise.operators.ranking import exact_quantiles, scalar, with_group_position
from ratewise.plans import shared_sql as S
from ratewise.plans.ratings import load_rating_log
from ratewise.tables import read_table


def _sides(df: DataFrame, *extra: str) -> DataFrame:
    """Each row once as side 'user' (id = user_id) and once as side 'item'."""
    return df.select(*extra, F.explode(F.array(
        F.struct(F.lit("user").alias("side"), F.col("user_id").alias("id")),
        F.struct(F.lit("item").alias("side"), F.col("item_id").alias("id")))).alias("_s")) \
        .select("_s.side", "_s.id", *extra)


def entity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean rating, deviation from the global mean, positive rate and mean
    log text length per user, per item and over all rows."""
    log = load_rating_log(spark, folder).select(
        "user_id", "item_id", F.col("rating").cast("double").alias("r"),
        log_length("review_text").alias("ll"))
    mu = scalar(log.agg(F.avg("r")))
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("r").alias("mean_rating"),
            F.avg((F.col("r") >= 4).cast("double")).alias("pos_rate"), F.avg("ll").alias("mean_log_len")]
    per = _sides(log, "r", "ll").groupBy("side", "id").agg(*aggs)
    overall = log.agg(*aggs).select(F.lit("all").alias("side"), F.lit(None).cast("string").alias("id"),
                                    "n", "mean_rating", "pos_rate", "mean_log_len")
    both = per.unionByName(overall)
    dev = F.when(F.col("side") == "all", F.lit(0.0)).otherwise(F.col("mean_rating") - F.lit(mu))
    return both.select("side", "id", "n", "mean_rating", dev.alias("dev"), "pos_rate", "mean_log_len")


def entity_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct items of every user and sorted distinct users of every item."""
    pairs = rv.distinct_pairs(read_table(spark, folder, "reviews"))
    user_side = pairs.groupBy(F.col("user_id").alias("id")).agg(
        F.sort_array(F.collect_list("item_id")).alias("members")).withColumn("side", F.lit("user"))
    item_side = pairs.groupBy(F.col("item_id").alias("id")).agg(
        F.sort_array(F.collect_list("user_id")).alias("members")).withColumn("side", F.lit("item"))
    return user_side.unionByName(item_side).select(
        "side", "id", "members", F.size("members").alias("n"))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating histogram and review counts per item and per user."""
    reviews = rv.distinct_reviews(read_table(spark, folder, "reviews"))
    long = reviews.select(F.explode(F.array(
        F.struct(F.lit("rating").alias("dimension"), F.col("rating").cast("string").alias("value")),
        F.struct(F.lit("item").alias("dimension"), F.col("item_id").alias("value")),
        F.struct(F.lit("user").alias("dimension"), F.col("user_id").alias("value")))).alias("d"))
    return long.groupBy("d.dimension", "d.value").agg(F.count(F.lit(1)).alias("n"))


PROFILED = ("rating", "hours", "found_funny", "n_votes")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, nulls, distinct values, mean, sample deviation, min, quartiles and max
    of the numeric review columns, over all stored rows."""
    reviews = read_table(spark, folder, "reviews")
    long = reviews.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), rv.null_nan(F.col(c).cast("double")).alias("v"))
        for c in PROFILED])).alias("c")).select("c.column", "c.v")
    base = long.groupBy("column").agg(
        F.count("v").alias("n"), F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_distinct("v").alias("n_distinct"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("sd"), F.min("v").alias("min"), F.max("v").alias("max"))
    qs = exact_quantiles(long, ["column"], "v", [0.25, 0.5, 0.75])
    wide = qs.groupBy("column").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.toDF("column", "q1", "median", "q3")
    out = base.join(wide, "column", "left")
    return out.select("column", "n", "nulls", "n_distinct", "mean",
                      F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
                      "min", "q1", "median", "q3", "max")


def entity_shape_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected skew, excess kurtosis and counts above, at and below 3 per
    user and per item; undefined values are 0."""
    log = load_rating_log(spark, folder).select("user_id", "item_id", F.col("rating").cast("double").alias("r"))
    g = _sides(log, "r").groupBy("side", "id").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("r").alias("m2"),
        F.skewness("r").alias("g1"), F.kurtosis("r").alias("g2"),
        F.count_if(F.col("r") > 3).alias("n_above"), F.count_if(F.col("r") == 3).alias("n_at"),
        F.count_if(F.col("r") < 3).alias("n_below"))
    n = F.col("n").cast("double")
    ok = F.col("m2") > 0
    skew = F.when((F.col("n") > 2) & ok, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)).otherwise(F.lit(0.0))
    kurt = F.when((F.col("n") >= 2) & ok, F.col("g2")).otherwise(F.lit(0.0))
    return g.select("side", "id", "n", skew.alias("skew"), kurt.alias("kurtosis"),
                    "n_above", "n_at", "n_below")


QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def entity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated play-time quantiles per item and over all rows (item_id null)."""
    reviews = rv.distinct_reviews(read_table(spark, folder, "reviews"))
    hours = reviews.select("item_id", rv.null_nan("hours").alias("hours")).where(F.col("hours").isNotNull())
    per_item = exact_quantiles(hours, ["item_id"], "hours", list(QUANTILE_PROBS))
    overall = exact_quantiles(hours, [], "hours", list(QUANTILE_PROBS)) \
        .withColumn("item_id", F.lit(None).cast("string"))
    return per_item.unionByName(overall).select("item_id", "p", "quantile", "n")


def group_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating's distance from its item mean in population deviations."""
    log = load_rating_log(spark, folder).select("user_id", "item_id", F.col("rating").cast("double").alias("r"))
    stats = log.groupBy("item_id").agg(F.avg("r").alias("m"), F.stddev_pop("r").alias("sd"))
    joined = entity_join(log, stats, "item_id")
    z = F.when(F.col("sd") > 0, (F.col("r") - F.col("m")) / F.col("sd")).otherwise(F.lit(0.0))
    return joined.select("user_id", "item_id", z.alias("z"))


def trimmed_mean(spark: SparkSession, folder: str, cut: float = 0.25) -> DataFrame:
    """Per-item mean after dropping floor(cut * n) ratings from each end.

    Positions inside an item come from a range shuffle on (item, rating, user), so
    the hot item is ranked by many tasks instead of one window partition.
    """
    log = load_rating_log(spark, folder).select("user_id", "item_id", F.col("rating").cast("double").alias("r"))
    pos = with_group_position(log, ["item_id"], ["r", "user_id"], "gpos", "n")
    k = F.floor(F.col("n") * cut)
    kept = pos.where((F.col("gpos") >= k) & (F.col("gpos") < F.col("n") - k))
    return kept.groupBy("item_id").agg(F.first("n").alias("n"), F.avg("r").alias("trimmed_mean"))


ENTITY_STATS_SQL = "WITH" + S.RATING_LOG + """,
l AS (SELECT user_id, item_id, rating::DOUBLE AS r, ln(1 + coalesce(length(review_text), 0)) AS ll FROM rating_log),
mu AS (SELECT avg(r) AS mu FROM l),
s AS (SELECT 'user' AS side, user_id AS id, r, ll FROM l UNION ALL SELECT 'item', item_id, r, ll FROM l)
SELECT side, id, count(*) AS n, avg(r) AS mean_rating, avg(r) - (SELECT mu FROM mu) AS dev,
       avg((r >= 4)::DOUBLE) AS pos_rate, avg(ll) AS mean_log_len FROM s GROUP BY side, id
UNION ALL
SELECT 'all', NULL, count(*), avg(r), 0.0, avg((r >= 4)::DOUBLE), avg(ll) FROM l"""

ENTITY_HISTORIES_SQL = """
WITH p AS (SELECT DISTINCT user_id, item_id FROM reviews)
SELECT 'user' AS side, user_id AS id, list_sort(list(item_id)) AS members, count(*)::INT AS n FROM p GROUP BY user_id
UNION ALL
SELECT 'item', item_id, list_sort(list(user_id)), count(*)::INT FROM p GROUP BY item_id"""

VALUE_COUNTS_SQL = "WITH" + S.DISTINCT_REVIEWS + """
SELECT 'rating' AS dimension, rating::VARCHAR AS value, count(*) AS n FROM distinct_reviews GROUP BY rating
UNION ALL SELECT 'item', item_id, count(*) FROM distinct_reviews GROUP BY item_id
UNION ALL SELECT 'user', user_id, count(*) FROM distinct_reviews GROUP BY user_id"""

PROFILE_COLUMNS_SQL = """
WITH long AS (
  SELECT 'rating' AS "column", rating::DOUBLE AS v FROM reviews
  UNION ALL SELECT 'hours', CASE WHEN isnan(hours) THEN NULL ELSE hours END FROM reviews
  UNION ALL SELECT 'found_funny', found_funny::DOUBLE FROM reviews
  UNION ALL SELECT 'n_votes', n_votes::DOUBLE FROM reviews)
SELECT "column", count(v) AS n, count(*) - count(v) AS nulls, count(DISTINCT v) AS n_distinct,
       avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max
FROM long GROUP BY "column" """

ENTITY_SHAPE_STATS_SQL = "WITH" + S.RATING_LOG + """,
s AS (SELECT 'user' AS side, user_id AS id, rating::DOUBLE AS r FROM rating_log
      UNION ALL SELECT 'item', item_id, rating::DOUBLE FROM rating_log),
m AS (SELECT side, id, avg(r) AS mean FROM s GROUP BY side, id),
c AS (SELECT s.side, s.id, count(*) AS n, avg((r - mean) ^ 2) AS m2, avg((r - mean) ^ 3) AS m3,
             avg((r - mean) ^ 4) AS m4, count(*) FILTER (WHERE r > 3) AS n_above,
             count(*) FILTER (WHERE r = 3) AS n_at, count(*) FILTER (WHERE r < 3) AS n_below
      FROM s JOIN m USING (side, id) GROUP BY s.side, s.id)
SELECT side, id, n,
       CASE WHEN n > 2 AND m2 > 0 THEN m3 / m2 ^ 1.5 * sqrt(n * (n - 1)) / (n - 2) ELSE 0 END AS skew,
       CASE WHEN n >= 2 AND m2 > 0 THEN m4 / m2 ^ 2 - 3 ELSE 0 END AS kurtosis,
       n_above, n_at, n_below
FROM c"""

ENTITY_QUANTILES_SQL = "WITH" + S.DISTINCT_REVIEWS + """,
h AS (SELECT item_id, hours FROM distinct_reviews WHERE hours IS NOT NULL AND NOT isnan(hours)),
g AS (SELECT item_id, quantile_cont(hours, [0.1, 0.25, 0.5, 0.75, 0.9]) AS qs, count(*) AS n
      FROM h GROUP BY item_id
      UNION ALL SELECT NULL, quantile_cont(hours, [0.1, 0.25, 0.5, 0.75, 0.9]), count(*) FROM h)
SELECT item_id, unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS p, unnest(qs) AS quantile, n FROM g"""

GROUP_ZSCORE_SQL = "WITH" + S.RATING_LOG + """,
st AS (SELECT item_id, avg(rating::DOUBLE) AS m, stddev_pop(rating::DOUBLE) AS sd FROM rating_log GROUP BY item_id)
SELECT user_id, item_id, CASE WHEN sd > 0 THEN (rating - m) / sd ELSE 0 END AS z
FROM rating_log JOIN st USING (item_id)"""

TRIMMED_MEAN_SQL = "WITH" + S.RATING_LOG + """,
r AS (SELECT item_id, rating::DOUBLE AS r,
             row_number() OVER (PARTITION BY item_id ORDER BY rating, user_id) - 1 AS pos,
             count(*) OVER (PARTITION BY item_id) AS n FROM rating_log)
SELECT item_id, any_value(n) AS n, avg(r) AS trimmed_mean FROM r
WHERE pos >= floor(n * 0.25) AND pos < n - floor(n * 0.25) GROUP BY item_id"""
