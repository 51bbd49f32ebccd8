"""Splits and negative sampling driven by seeded hashes of row keys."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.hashing import seeded_hash
from ratewise.operators.joins import entity_join
from ratewise.operators.ranking import broadcast_if_small, with_global_position, with_group_position
from ratewise.session import checkpoint_root


def kfold_assign(log: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """fold = (0-based position in the order (h(seed:user:item), user, item)) mod k."""
    keyed = log.select("user_id", "item_id", seeded_hash("user_id", "item_id", seed=seed).alias("_h"))
    pos = with_global_position(keyed, ["_h", "user_id", "item_id"], "_p")
    return pos.select("user_id", "item_id", F.pmod(F.col("_p"), F.lit(k)).cast("int").alias("fold"))


def min_support_filter(log: DataFrame, min_user: int = 2, min_item: int = 2) -> DataFrame:
    """Drop users with fewer than ``min_user`` rows, then items with fewer than
    ``min_item`` remaining rows; applied once, not until stable."""
    users = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_user)
    kept = entity_join(log, users.select("user_id"), "user_id", "left_semi")
    items = kept.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_item)
    return entity_join(kept, items.select("item_id"), "item_id", "left_semi")


def warm_split(log: DataFrame, test_size: float = 0.2, min_keep: int = 2, seed: int = 42) -> DataFrame:
    """Hold out the first max(0, min(floor(test_size*n), n - min_keep)) rows of each
    user in (h(seed:user:item), item) order; held-out rows of items that have no
    training row go back to training."""
    keyed = log.withColumn("_h", seeded_hash("user_id", "item_id", seed=seed))
    pos = with_group_position(keyed, ["user_id"], ["_h", "item_id"], "_g", "_n")
    hold = F.greatest(F.lit(0), F.least(F.floor(F.col("_n") * test_size), F.col("_n") - min_keep))
    tagged = pos.withColumn("_held", F.col("_g") < hold).drop("_g", "_n", "_h").persist(StorageLevel.MEMORY_AND_DISK)
    train_items = tagged.where(~F.col("_held")).select("item_id").distinct().withColumn("_seen", F.lit(True))
    out = entity_join(tagged, train_items, "item_id")
    split = F.when(F.col("_held") & F.col("_seen").isNotNull(), F.lit("valid")).otherwise(F.lit("train"))
    return out.withColumn("split", split).drop("_held", "_seen")


def sample_unseen_negatives(positives: DataFrame, rounds: int = 4, attempts: int = 8,
                            seed: int = 42) -> DataFrame:
    """One negative item per positive (user_id, item_id), drawn uniformly from the
    item pool among items the user never touched; drawn pairs are distinct.

    Draws are rejection sampling: each positive tries ``attempts`` hashed pool
    positions per round, losers of a collision and failed positives retry in the
    next round.  Positives still without a negative after ``rounds`` belong to users
    who touched most of the pool; for those users only, the unseen items are listed
    explicitly and dealt out in hash order, so the result is complete without a
    cap.  That listing costs at most (pool size) rows per such user, and a user can
    only be short when their history covers a large share of the pool.
    """
    checkpoint_root(positives.sparkSession)
    history = positives.select("user_id", "item_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    pool = with_global_position(history.select("item_id").distinct(), ["item_id"], "idx")
    pool = pool.persist(StorageLevel.MEMORY_AND_DISK)
    m = pool.count()
    pool_b = broadcast_if_small(pool)
    pending = history.withColumnRenamed("item_id", "pos_item")
    drawn = None
    for rnd in range(rounds):
        tries = pending.select("user_id", "pos_item", F.explode(F.sequence(F.lit(0), F.lit(attempts - 1))).alias("att"))
        tries = tries.withColumn("idx", F.pmod(F.xxhash64(F.lit(seed), F.lit(rnd), "user_id", "pos_item", "att"),
                                               F.lit(m)))
        cand = tries.join(pool_b, "idx").withColumnRenamed("item_id", "neg_item").drop("idx")
        cand = cand.join(history.withColumnRenamed("item_id", "neg_item"), ["user_id", "neg_item"], "left_anti")
        if drawn is not None:
            cand = cand.join(drawn.select("user_id", "neg_item"), ["user_id", "neg_item"], "left_anti")
        # a negative claimed by several positives of one user goes to the first claim
        winners = cand.groupBy("user_id", "neg_item").agg(F.min(F.struct("att", "pos_item")).alias("w")) \
            .select("user_id", "neg_item", "w.att", "w.pos_item")
        got = winners.groupBy("user_id", "pos_item").agg(F.min(F.struct("att", "neg_item")).alias("w")) \
            .select("user_id", "pos_item", F.col("w.neg_item").alias("neg_item"))
        got = got.checkpoint(eager=True)
        drawn = got if drawn is None else drawn.unionByName(got).checkpoint(eager=True)
        pending = pending.join(got.select("user_id", "pos_item"), ["user_id", "pos_item"], "left_anti")
        pending = pending.checkpoint(eager=True)
        if pending.isEmpty():
            break
    if not pending.isEmpty():
        short_users = pending.select("user_id").distinct()
        listed = (short_users.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("idx"))
                  .join(pool_b, "idx").withColumnRenamed("item_id", "neg_item").drop("idx"))
        listed = listed.join(history.withColumnRenamed("item_id", "neg_item"), ["user_id", "neg_item"], "left_anti")
        listed = listed.join(drawn.select("user_id", "neg_item"), ["user_id", "neg_item"], "left_anti")
        listed = with_group_position(listed.withColumn("_h", F.xxhash64(F.lit(seed), "user_id", "neg_item")),
                                     ["user_id"], ["_h", "neg_item"], "slot")
        want = with_group_position(pending.withColumn("_h", F.xxhash64(F.lit(seed + 1), "user_id", "pos_item")),
                                   ["user_id"], ["_h", "pos_item"], "slot")
        extra = want.join(listed, ["user_id", "slot"]).select("user_id", "pos_item", "neg_item")
        drawn = drawn.unionByName(extra)
    labelled = history.select("user_id", "item_id", F.lit(1).alias("label")).unionByName(
        drawn.select("user_id", F.col("neg_item").alias("item_id"), F.lit(0).alias("label")))
    return labelled
