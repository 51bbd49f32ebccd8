"""Preparation of the raw review log: de-duplication, the rating log and the split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.hashing import seeded_hash
from ratewise.operators.ranking import broadcast_if_small

SPLIT_SEED = 42
TRAIN_BUCKETS = 8  # of 10: hash mod 10 below 8 is training


def null_nan(c: Column | str) -> Column:
    """NaN becomes null, so that aggregates and models never see it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Exact repeated rows count once.  Repeats share their review_id.

    Only ids are shuffled to find the repeated ones; the other rows, with their texts, stay where they are.  Ids are dealt
    evenly before they are counted, since one file can hold so many that a task would run out of memory.
    """
    ids = reviews.select("review_id").repartition(int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions")), "review_id")
    repeated = ids.groupBy("review_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("review_id").alias("_repeated"))
    small = broadcast_if_small(repeated)
    if small is repeated:
        return reviews.dropDuplicates(["review_id"])
    same = F.col("review_id").eqNullSafe(F.col("_repeated"))
    return reviews.join(small, same, "left_anti").unionByName(reviews.join(small, same, "left_semi").dropDuplicates(["review_id"]))


def rating_log(reviews: DataFrame) -> DataFrame:
    """One rated interaction per (user_id, item_id): the row last by
    (posted_at, review_id) among rows with a rating.

    ``max_by`` is a partial aggregate, so the map side keeps one candidate per pair
    before the shuffle; exact repeats carry equal sort keys and cannot change it.  Each column
    has its own, so a query that does not use the text never reads it.
    """
    rated = reviews.where(F.col("rating").isNotNull())
    last = F.struct("posted_at", "review_id")
    return rated.groupBy("user_id", "item_id").agg(
        F.max_by("rating", last).alias("rating"), F.max_by(null_nan("hours"), last).alias("hours"),
        F.max_by("review_text", last).alias("review_text"), F.max("posted_at").alias("posted_at"))


def split_label(user: str = "user_id", item: str = "item_id", seed: int = SPLIT_SEED) -> Column:
    """'train' when h(seed:user:item) mod 10 < 8, else 'valid'."""
    return F.when(F.pmod(seeded_hash(user, item, seed=seed), F.lit(10)) < TRAIN_BUCKETS,
                  F.lit("train")).otherwise(F.lit("valid"))


def with_split(log: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Tag every rating-log row with its split; a pure projection, no shuffle."""
    return log.withColumn("split", split_label(seed=seed))


def train_valid(log: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    tagged = with_split(log, seed)
    return (tagged.where(F.col("split") == "train").drop("split"),
            tagged.where(F.col("split") == "valid").drop("split"))


def distinct_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs of any review row."""
    return reviews.select("user_id", "item_id").distinct()


def first_by_posting(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """The whole row first by (posted_at, review_id) for each (user_id, item_id)."""
    keep = [c for c in columns if c not in ("user_id", "item_id")]
    first = F.min_by(F.struct(*keep), F.struct("posted_at", "review_id"))
    return (reviews.groupBy("user_id", "item_id").agg(first.alias("_r"))
                   .select("user_id", "item_id", *[F.col(f"_r.{c}").alias(c) for c in keep]))
