"""The play log: similar items, ranking quality, matching words, and what goes with a rating."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.hashing import seeded_hash
from ratewise.functions.text import tokens
from ratewise.operators import neighbors as nb
from ratewise.operators import reviews as rv
from ratewise.operators import similarity as sim
from ratewise.operators import text as tx
from ratewise.operators.baselines import fit_shrunk_bias
from ratewise.operators.joins import entity_join
from ratewise.operators.logit import fit_logit
from ratewise.operators.ranking import with_global_position, with_group_position
from ratewise.plans import shared_sql as S
from ratewise.plans.neighbors import review_history
from ratewise.plans.ratings import load_split
from ratewise.tables import read_table, written

AFFINITY_TERMS = 500
HABITS = ["user_read_rate", "user_num_books", "book_read_rate", "book_num_users"]


def last_plays(plays: DataFrame, column: str) -> DataFrame:
    """``column`` of the last play of each (user_id, item_id) by (played_at, play_id)."""
    last = F.max_by(F.struct(column), F.struct("played_at", "play_id"))  # a struct keeps a last value that is null
    return plays.groupBy("user_id", "item_id").agg(last[column].alias(column))


def recommend_items_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Up to ten items for every member that they haven't reviewed, by similarity to those they have.

    An item counts for the member's items that have it among their ten most similar ones.
    """
    history = written(review_history(spark, folder), "history")
    near = written(nb.most_similar(history, k=k), "similar-items")
    hinted = entity_hints(history, near).groupBy("user_id", "item_id").agg(F.sum("sim").alias("score"))
    new = hinted.join(history, ["user_id", "item_id"], "left_anti")
    best = nb.top_k(new, "user_id", [F.desc(F.round("score", nb.RANK_DIGITS)), F.desc("item_id")], k)
    return best.select("user_id", "item_id", "score", F.col("rank").cast("int").alias("rank"))


def entity_hints(history: DataFrame, near: DataFrame) -> DataFrame:
    """Every similar item of every history item: few per item, so they travel as one array per item."""
    lists = near.groupBy(F.col("query_item").alias("item_id")).agg(F.collect_list(F.struct("item_id", "sim")).alias("near"))
    return entity_join(history, lists, "item_id", "inner").select("user_id", F.explode("near").alias("near")).select("user_id", "near.item_id", "near.sim")


def pearson_baseline_knn(spark: SparkSession, folder: str, k: int = 40, shrinkage: float = 100.0) -> DataFrame:
    """Ratings of validation pairs: shrunk biases plus what the member's ratings of the nearest items deviate from theirs.

    Nearness is the correlation of two items' deviations over the members who rated both, times (n - 1) / (n - 1 + shrinkage).
    """
    train, valid = load_split(spark, folder)
    model = fit_shrunk_bias(train)
    rows = written(model.transform(train).select("user_id", "item_id", (F.col("rating") - F.col("shrunk")).alias("e")), "deviations")
    asked = valid.select("user_id", "item_id")

    def nearness(pairs: sim.Common) -> np.ndarray:
        size = np.sqrt(pairs.squares_a * pairs.squares_b)
        return np.divide(pairs.dot, size, out=np.zeros(len(size)), where=size > 0) * (pairs.n - 1) / (pairs.n - 1 + shrinkage)

    near = nb.history_scores(asked, nb.item_links(rows, "e"), nearness, k)
    out = model.transform(written(near.select("user_id", "item_id", (F.col("weighted") / F.col("total")).alias("move")), "moves"))
    score = F.col("shrunk") + F.coalesce("move", F.lit(0.0))
    return out.select("user_id", "item_id", F.least(F.greatest(score, F.lit(0.0)), F.lit(5.0)).alias("prediction"))


def residual_knn(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Log play time of validation pairs: plain biases plus the residuals of the history items that share most players."""
    usable = read_table(spark, folder, "play_log").where((F.col("hours") >= 0) & ~F.isnan("hours") & (F.col("hours") < float("inf")))
    plays = last_plays(usable, "hours").select("user_id", "item_id", F.log2(F.col("hours") + 1).alias("y"))
    train, valid = rv.train_valid(written(plays, "plays"))
    model = fit_shrunk_bias(train, 0.0, 0.0, "y")
    rows = written(model.transform(train).select("user_id", "item_id", (F.col("y") - F.col("shrunk")).alias("e")), "residuals")
    asked = valid.select("user_id", "item_id")
    near = nb.history_scores(asked, nb.item_links(rows, "e"), lambda pairs: pairs.n / (pairs.weight_a + pairs.weight_b - pairs.n + 10), k)
    out = model.transform(written(near.select("user_id", "item_id", (F.col("weighted") / F.col("total")).alias("move"), "n"), "moves"))
    return out.select("user_id", "item_id", F.greatest(F.col("shrunk") + F.coalesce("move", F.lit(0.0)), F.lit(0.0)).alias("prediction"),
                      F.coalesce("n", F.lit(0)).cast("int").alias("n_neighbors"))


def sampled_ranking_metrics(spark: SparkSession, folder: str, draws: int = 50, seed: int = 7) -> DataFrame:
    """How well similarity to a member's items ranks their held-out plays above items drawn from those they never played.

    One row per member with AUC and NDCG, and one without member that sums counts and averages both.
    """
    pairs = written(read_table(spark, folder, "play_log").select("user_id", "item_id").distinct(), "play-pairs")
    train, valid = rv.train_valid(pairs)
    items = written(with_global_position(pairs.select("item_id").distinct(), ["item_id"], "at"), "items")
    tries = valid.select("user_id").distinct().select("user_id", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("k"))
    drawn = tries.select("user_id", F.pmod(seeded_hash("user_id", F.col("k").cast("string"), seed=seed), F.lit(items.count())).alias("at")).distinct()
    unplayed = entity_join(drawn, items, "at", "inner").select("user_id", "item_id").join(pairs, ["user_id", "item_id"], "left_anti")
    asked = written(valid.withColumn("played", F.lit(1)).unionByName(unplayed.withColumn("played", F.lit(0))), "candidates")

    scored = nb.history_scores(asked, nb.item_links(train), sim.jaccard).select(*asked.columns, F.round(F.coalesce("total", F.lit(0.0)), nb.RANK_DIGITS).alias("score"))
    ranked = with_group_position(scored, ["user_id"], [F.desc("score"), F.asc("item_id")], "place")

    others = ranked.where("played = 0").groupBy("user_id").agg(F.collect_list("score").alias("others"))  # at most ``draws`` each
    below = F.aggregate("others", F.lit(0.0), lambda n, x: n + F.when(x < F.col("score"), 1.0).when(x == F.col("score"), 0.5).otherwise(0.0))
    gain = lambda place: 1 / F.log2(place + 2)
    users = (entity_join(ranked.where("played = 1"), others, "user_id", "inner")
             .select("user_id", F.size("others").alias("n_neg"), below.alias("below"), gain(F.col("place")).alias("gain"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pos"), F.first("n_neg").cast("long").alias("n_neg"), F.sum("below").alias("below"), F.sum("gain").alias("gain")))
    best = F.aggregate(F.sequence(F.lit(0), (F.col("n_pos") - 1).cast("int")), F.lit(0.0), lambda total, place: total + gain(place))
    users = users.select("user_id", "n_pos", "n_neg", (F.col("below") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"), (F.col("gain") / best).alias("ndcg"))
    users = written(users, "ranking-metrics")
    return users.unionByName(users.agg(F.lit(None).cast("string").alias("user_id"), F.coalesce(F.sum("n_pos"), F.lit(0)).alias("n_pos"), F.coalesce(F.sum("n_neg"), F.lit(0)).alias("n_neg"),
                                       F.avg("auc").alias("auc"), F.avg("ndcg").alias("ndcg")))


def content_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words that players wrote about an item match those the member writes, 0 to 10, for validation pairs.

    Members' and items' texts are never joined to strings: their word counts are sums over the notes' counts.  A pair gets both
    sides' words as numbers and weights of unit length, and these are multiplied many pairs at a time.
    """
    notes = written(last_plays(read_table(spark, folder, "play_log"), "note"), "notes")
    train, valid = rv.train_valid(notes)
    words = train.select("user_id", "item_id", F.explode(tokens("note")).alias("term")).groupBy("user_id", "item_id", "term").agg(F.count(F.lit(1)).alias("n"))
    words = written(words, "note-words")
    by_item = words.groupBy("item_id", "term").agg(F.sum("n").alias("n"))
    vocab = tx.top_vocabulary(by_item.groupBy("term").agg(F.sum("n").alias("n"), F.count("item_id").alias("df")), AFFINITY_TERMS)
    n_items = train.select("item_id").distinct().count()
    idf = vocab.select("term", "term_id", (F.log((1.0 + n_items) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    weighted = written(words.join(F.broadcast(idf), "term").select("user_id", "item_id", "term_id", (F.col("n") * F.col("idf")).alias("w")), "note-weights")  # idf has no more rows than the vocabulary's bound

    def profile(side: str, name: str) -> DataFrame:
        terms = weighted.groupBy(side, "term_id").agg(F.sum("w").alias("w")).groupBy(side)
        lists = terms.agg(F.collect_list(F.struct("term_id", "w")).alias("t"), F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))  # at most the vocabulary
        return written(lists.select(side, F.col("t.term_id").alias(f"{name}_ids"), F.transform("t.w", lambda w: w / F.col("norm")).alias(f"{name}_weights")), f"{name}-words")

    both = entity_join(entity_join(valid.select("user_id", "item_id"), profile("user_id", "own"), "user_id"), profile("item_id", "about"), "item_id")
    return both.mapInArrow(_affinity, "user_id string, item_id string, affinity double")


def _affinity(batches):
    """Cosine times 10 of both sides' words."""
    for batch in batches:
        sides = (batch.select(["user_id", "item_id", f"{name}_ids", f"{name}_weights"]).rename_columns(["user_id", "item_id", "term_ids", "w"]) for name in ("own", "about"))
        for (at, own), (_, about) in zip(*(tx.dense_rows(side, "w", AFFINITY_TERMS) for side in sides)):
            pairs = batch.slice(at, len(own))
            yield pa.RecordBatch.from_arrays([pairs["user_id"], pairs["item_id"], pa.array(np.minimum(10 * (own * about).sum(axis=1), 10.0))], ["user_id", "item_id", "affinity"])


def logit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Which habits of members and items go with a rating above zero: coefficients, standard errors and p-values.

    All values are null where the likelihood has no single finite maximum.
    """
    rated = last_plays(read_table(spark, folder, "play_log").where(F.col("rating").isNotNull()), "rating")
    train = written(rv.train_valid(rated)[0].withColumn("label", (F.col("rating") > 0).cast("double")), "rated")
    for side, rate, number in (("user_id", *HABITS[:2]), ("item_id", *HABITS[2:])):
        own = train.groupBy(side).agg(F.avg("label").alias(rate), F.count(F.lit(1)).cast("double").alias(number))
        train = entity_join(train, own, side)
    return spark.createDataFrame(fit_logit(train, HABITS, "label"), "feature string, coefficient double, std_error double, z double, p_value double")


_PLAY_SPLIT = f"CASE WHEN {S.PAIR_HASH} % 10 < 8 THEN 'train' ELSE 'valid' END AS split"

RECOMMEND_ITEMS_SQL = """WITH h AS (SELECT DISTINCT user_id, item_id FROM reviews), d AS (SELECT item_id, count(*) AS d FROM h GROUP BY 1),
c AS (SELECT x.item_id AS a, y.item_id AS b, count(*) AS n FROM h x JOIN h y USING (user_id) WHERE x.item_id <> y.item_id GROUP BY 1, 2),
j AS (SELECT a, b, n / (da.d + db.d - n) AS sim FROM c JOIN d da ON da.item_id = a JOIN d db ON db.item_id = b),
near AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY a ORDER BY round(sim, 9) DESC, b DESC) <= 10),
s AS (SELECT h.user_id, b AS item_id, sum(sim) AS score FROM h JOIN near ON near.a = h.item_id
      WHERE (h.user_id, b) NOT IN (SELECT (user_id, item_id) FROM h) GROUP BY 1, 2)
SELECT user_id, item_id, score, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id DESC))::INT AS rank
FROM s QUALIFY rank <= 10"""

RESIDUAL_KNN_SQL = f"""WITH p AS (SELECT user_id, item_id, log2(arg_max(hours, (played_at, play_id)) + 1) AS y FROM play_log
  WHERE hours >= 0 AND isfinite(hours) GROUP BY 1, 2), s AS (SELECT *, {_PLAY_SPLIT} FROM p), t AS (SELECT * FROM s WHERE split = 'train'),
m AS (SELECT avg(y) AS mu FROM t), bu AS (SELECT user_id, avg(y) - any_value(mu) AS b FROM t, m GROUP BY 1), bi AS (SELECT item_id, avg(y) - any_value(mu) AS b FROM t, m GROUP BY 1),
e AS (SELECT t.*, y - mu - bu.b - bi.b AS e FROM t CROSS JOIN m JOIN bu ON bu.user_id = t.user_id JOIN bi ON bi.item_id = t.item_id),
d AS (SELECT item_id, count(*) AS d FROM t GROUP BY 1),
c AS (SELECT x.item_id AS a, y.item_id AS b, count(*) AS n FROM t x JOIN t y USING (user_id) WHERE x.item_id <> y.item_id GROUP BY 1, 2),
j AS (SELECT a, b, n / (da.d + db.d - n + 10) AS sim FROM c JOIN d da ON da.item_id = a JOIN d db ON db.item_id = b),
v AS (SELECT user_id, item_id FROM s WHERE split = 'valid'),
k AS (SELECT v.user_id, v.item_id, sim, e FROM v JOIN e ON e.user_id = v.user_id JOIN j ON j.a = v.item_id AND j.b = e.item_id
      QUALIFY row_number() OVER (PARTITION BY v.user_id, v.item_id ORDER BY round(sim, 9) DESC, e.item_id) <= 20),
g AS (SELECT user_id, item_id, sum(sim * e) / sum(sim) AS move, count(*) AS n FROM k GROUP BY 1, 2)
SELECT v.user_id, v.item_id, greatest(mu + coalesce(bu.b, 0) + coalesce(bi.b, 0) + coalesce(move, 0), 0) AS prediction, coalesce(n, 0)::INT AS n_neighbors
FROM v CROSS JOIN m LEFT JOIN bu ON bu.user_id = v.user_id LEFT JOIN bi ON bi.item_id = v.item_id LEFT JOIN g ON g.user_id = v.user_id AND g.item_id = v.item_id"""

SAMPLED_RANKING_METRICS_SQL = f"""WITH p AS (SELECT DISTINCT user_id, item_id FROM play_log), s AS (SELECT *, {_PLAY_SPLIT} FROM p),
t AS (SELECT * FROM s WHERE split = 'train'), i AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS spot FROM (SELECT DISTINCT item_id FROM p)),
u AS (SELECT DISTINCT user_id FROM s WHERE split = 'valid'),
w AS (SELECT DISTINCT user_id, ('0x' || substr(md5('7:' || user_id || ':' || k), 1, 15))::BIGINT % (SELECT count(*) FROM i) AS spot FROM u, range(1, 51) r(k)),
a AS (SELECT user_id, item_id, 1 AS played FROM s WHERE split = 'valid' UNION ALL
      SELECT user_id, item_id, 0 FROM w JOIN i USING (spot) WHERE (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM p)),
d AS (SELECT item_id, count(*) AS d FROM t GROUP BY 1),
c AS (SELECT x.item_id AS a, y.item_id AS b, count(*) AS n FROM t x JOIN t y USING (user_id) WHERE x.item_id <> y.item_id GROUP BY 1, 2),
j AS (SELECT a, b, n / (da.d + db.d - n) AS sim FROM c JOIN d da ON da.item_id = a JOIN d db ON db.item_id = b),
q AS (SELECT a.user_id, a.item_id, any_value(played) AS played, round(coalesce(sum(sim), 0), 9) AS score
      FROM a LEFT JOIN t ON t.user_id = a.user_id AND t.item_id <> a.item_id LEFT JOIN j ON j.a = a.item_id AND j.b = t.item_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place FROM q),
auc AS (SELECT x.user_id, avg(CASE WHEN x.score > y.score THEN 1 WHEN x.score = y.score THEN 0.5 ELSE 0 END) AS auc
        FROM q x JOIN q y ON x.user_id = y.user_id AND x.played = 1 AND y.played = 0 GROUP BY 1),
n AS (SELECT user_id, sum(played)::BIGINT AS n_pos, count(*) - n_pos AS n_neg, sum(CASE WHEN played = 1 THEN 1 / log2(place + 1) END) AS gain FROM r GROUP BY 1),
m AS (SELECT n.user_id, n_pos, n_neg, auc, gain / list_sum(list_transform(range(1, n_pos + 1), lambda x: 1 / log2(x + 1))) AS ndcg FROM n JOIN auc USING (user_id))
SELECT * FROM m UNION ALL SELECT NULL, coalesce(sum(n_pos), 0)::BIGINT, coalesce(sum(n_neg), 0)::BIGINT, avg(auc), avg(ndcg) FROM m"""
