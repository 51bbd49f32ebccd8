"""Rating baselines: global and per-user means, shrunk biases and alternating biases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import entity_join
from ratewise.operators.ranking import scalar


def global_mean(train: DataFrame, value: str = "rating") -> float:
    """Mean training value, collected as one scalar."""
    return float(scalar(train.agg(F.avg(F.col(value).cast("double")))))


def user_means(train: DataFrame, value: str = "rating") -> DataFrame:
    return train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_u"),
                                        F.avg(F.col(value).cast("double")).alias("mean_u"))


def item_means(train: DataFrame, value: str = "rating") -> DataFrame:
    """Per-item count of distinct training users and mean value.  On the rating
    log a pair occurs once, so the row count equals the distinct-user count."""
    return train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_i"),
                                        F.avg(F.col(value).cast("double")).alias("mean_i"))


def mean_baseline(train: DataFrame, pairs: DataFrame, value: str = "rating") -> DataFrame:
    """``global`` = mu; ``by_user`` = the user's training mean, or mu when unseen."""
    mu = global_mean(train, value)
    users = user_means(train, value).select("user_id", "mean_u")
    return (entity_join(pairs, users, "user_id")
            .withColumn("global", F.lit(mu))
            .withColumn("by_user", F.coalesce(F.col("mean_u"), F.lit(mu)))
            .drop("mean_u"))


@dataclass
class ShrunkBiasModel:
    """mu + b_u + b_i, each bias shrunk towards 0 by n / (n + k)."""

    mu: float
    users: DataFrame  # user_id, n_u, b_u
    items: DataFrame  # item_id, n_i, b_i

    def transform(self, pairs: DataFrame, clip: tuple[float, float] | None = None) -> DataFrame:
        scored = entity_join(entity_join(pairs, self.users, "user_id"), self.items, "item_id")
        pred = F.lit(self.mu) + F.coalesce(F.col("b_u"), F.lit(0.0)) + F.coalesce(F.col("b_i"), F.lit(0.0))
        if clip is not None:
            pred = F.least(F.greatest(pred, F.lit(clip[0])), F.lit(clip[1]))
        return (scored.withColumn("mu", F.lit(self.mu))
                      .withColumn("b_u", F.coalesce(F.col("b_u"), F.lit(0.0)))
                      .withColumn("b_i", F.coalesce(F.col("b_i"), F.lit(0.0)))
                      .withColumn("cold", F.col("n_u").isNull() | F.col("n_i").isNull())
                      .withColumn("shrunk", pred)
                      .drop("n_u", "n_i"))


def fit_shrunk_bias(train: DataFrame, k_user: float = 5.0, k_item: float = 5.0,
                    value: str = "rating") -> ShrunkBiasModel:
    mu = global_mean(train, value)
    users = user_means(train, value).select(
        "user_id", "n_u", ((F.col("mean_u") - mu) * F.col("n_u") / (F.col("n_u") + k_user)).alias("b_u"))
    items = item_means(train, value).select(
        "item_id", "n_i", ((F.col("mean_i") - mu) * F.col("n_i") / (F.col("n_i") + k_item)).alias("b_i"))
    return ShrunkBiasModel(mu, users, items)
