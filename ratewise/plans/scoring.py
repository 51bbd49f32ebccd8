"""Interaction rules and features, evaluation reports and blends of rating predictors."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.text import text_length
from ratewise.operators import evaluation as ev
from ratewise.operators import neighbors as nb
from ratewise.operators import reviews as rv
from ratewise.operators.baselines import fit_shrunk_bias, global_mean, mean_baseline
from ratewise.operators.joins import entity_join
from ratewise.operators.metrics import roc_auc as auc_of
from ratewise.operators.ranking import exact_quantiles, scalar
from ratewise.plans import shared_sql as S
from ratewise.plans.ratings import load_rating_log, load_split, rating_requests
from ratewise.plans.splits import popular_items, sample_unseen_negatives
from ratewise.streaming.jobs import consolidate_pairs
from ratewise.tables import read_table

RATING_RANGE = (0.0, 5.0)


# ---------------------------------------------------------------- interaction rules and features

def popularity_predict(spark: SparkSession, folder: str, share: float = 0.5) -> DataFrame:
    """1 when the requested item is in the most-reviewed head covering half of all pairs."""
    pairs = rv.distinct_pairs(read_table(spark, folder, "reviews"))
    popular = popular_items(pairs, [share]).select("item_id", F.lit(1).alias("_pop"))
    req = rating_requests(spark, folder, "play")
    out = entity_join(req, popular, "item_id")
    return out.select("request_id", F.coalesce("_pop", F.lit(0)).alias("prediction"))


def engagement_rule_predict(spark: SparkSession, folder: str, min_score: float = 10000,
                            min_rating: int = 4) -> DataFrame:
    """1 when some rating-log row of the item has user_count * item_count * rating >= 10000
    and rating >= 4."""
    log = load_rating_log(spark, folder).select("user_id", "item_id", "rating")
    uc = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("_uc"))
    ic = log.groupBy("item_id").agg(F.count(F.lit(1)).alias("_ic"))
    rows = entity_join(entity_join(log, uc, "user_id"), ic, "item_id")
    engaging = rows.where((F.col("_uc") * F.col("_ic") * F.col("rating") >= min_score)
                          & (F.col("rating") >= min_rating)).select("item_id").distinct() \
        .withColumn("_e", F.lit(1))
    out = entity_join(rating_requests(spark, folder, "play"), engaging, "item_id")
    return out.select("request_id", F.coalesce("_e", F.lit(0)).alias("prediction"))


def activity_counts(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_count")),
            pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_count")))


def popularity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Item and user pair counts, their logs and the product of the logs, per play request."""
    items, users = activity_counts(rv.distinct_pairs(read_table(spark, folder, "reviews")))
    req = rating_requests(spark, folder, "play")
    out = entity_join(entity_join(req, items, "item_id"), users, "user_id")
    ic, uc = F.coalesce("item_count", F.lit(0)), F.coalesce("user_count", F.lit(0))
    return out.select("request_id", ic.alias("item_count"), uc.alias("user_count"),
                      F.log1p(ic.cast("double")).alias("log_item"), F.log1p(uc.cast("double")).alias("log_user"),
                      (F.log1p(ic.cast("double")) * F.log1p(uc.cast("double"))).alias("gravity"))


def chain_labels(pairs: DataFrame) -> DataFrame:
    """Monotone engagement stages of consolidated pairs: interacted; hours above the
    median; hours above the 75th percentile; text longer than the mean."""
    hours = pairs.select("hours").where(F.col("hours").isNotNull())
    qs = {r["p"]: r["quantile"] for r in exact_quantiles(hours, [], "hours", [0.5, 0.75]).collect()}
    mean_len = scalar(pairs.agg(F.avg(text_length("review_text")))) or 0.0
    med, p75 = qs.get(0.5), qs.get(0.75)
    s2 = F.col("hours") > F.lit(med) if med is not None else F.lit(False)
    s3 = F.col("hours") > F.lit(p75) if p75 is not None else F.lit(False)
    s4 = text_length("review_text") > F.lit(float(mean_len))
    edge = F.greatest(F.lit(1), F.when(F.coalesce(s2, F.lit(False)), 2), F.when(F.coalesce(s3, F.lit(False)), 3),
                      F.when(s4, 4))
    out = pairs.withColumn("edge", edge.cast("int"))
    return out.select("user_id", "item_id",
                      F.array(*[F.when(F.lit(l) <= F.col("edge"), 1).otherwise(0) for l in range(1, 5)])
                      .alias("stages"), "edge")


def behavior_chain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement stages and the deepest stage of every consolidated (user, item) pair."""
    pairs = consolidate_pairs(rv.distinct_reviews(read_table(spark, folder, "reviews")))
    return chain_labels(pairs.persist(StorageLevel.MEMORY_AND_DISK))


# ---------------------------------------------------------------- evaluation of the shrunk model

def shrunk_valid(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, valid, scored valid) with truth, mu, b_u, b_i, cold and the unclipped ``shrunk``."""
    train, valid = load_split(spark, folder)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_shrunk_bias(train)
    scored = model.transform(valid.select("user_id", "item_id", F.col("rating").alias("truth")))
    return train, valid, scored


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, RMSE and MAE of the shrunk predictions, unclipped and clipped to [0, 5]."""
    _, _, scored = shrunk_valid(spark, folder)
    return ev.regression_report(scored, "shrunk", "truth", RATING_RANGE)


def error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunk-model error by true rating, by user and item validation activity and by cold start."""
    _, valid, scored = shrunk_valid(spark, folder)
    uv = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("_uv"))
    iv = valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("_iv"))
    rows = entity_join(entity_join(scored, uv, "user_id"), iv, "item_id")

    def activity(c):
        return F.when(F.col(c) < 3, "low").when(F.col(c) < 10, "mid").otherwise("high")

    return ev.error_by_segment(rows, "shrunk", "truth", {
        "truth": F.col("truth"), "user_activity": activity("_uv"), "item_activity": activity("_iv"),
        "cold": F.when(F.col("cold"), "true").otherwise("false")})


def residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Residual summaries on train and valid rows with overfitting and bias flags."""
    train, valid = load_split(spark, folder)
    model = fit_shrunk_bias(train)
    both = (train.withColumn("split", F.lit("train")).unionByName(valid.withColumn("split", F.lit("valid")))
            .select("user_id", "item_id", "split", F.col("rating").alias("truth")))
    scored = model.transform(both).withColumn("resid", F.col("truth") - F.col("shrunk")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    summary = ev.residual_summary(scored, "resid", "split")
    flags = summary.agg(
        F.max(F.when(F.col("split") == "train", F.col("rmse"))).alias("_tr"),
        F.max(F.when(F.col("split") == "valid", F.col("rmse"))).alias("_vr"),
        F.max(F.when(F.col("split") == "valid", F.col("mean"))).alias("_vm"))
    top = scored.where((F.col("split") == "valid") & (F.col("truth") == 5)).agg(F.avg("resid").alias("_top"))
    f = flags.crossJoin(top).select(
        (F.col("_tr") < 0.85 * F.col("_vr")).alias("overfit"), (F.col("_tr") > F.col("_vr")).alias("odd"),
        (F.abs(F.col("_vm")) > 0.5).alias("biased"), F.coalesce(F.col("_top") > 1, F.lit(False)).alias("top_bias"))
    return summary.crossJoin(f).select("split", "mean", "sd", "p05", "p25", "p50", "p75", "p95", "rmse",
                                       "overfit", "odd", "biased", "top_bias")


def worst_predictions(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The n validation pairs with the largest absolute error of the shrunk model, with its parts."""
    _, _, scored = shrunk_valid(spark, folder)
    err = F.abs(F.col("shrunk") - F.col("truth"))
    top = scored.withColumn("abs_error", err).orderBy(F.desc(F.round("abs_error", 9)), "user_id", "item_id").limit(n)
    return top.select("user_id", "item_id", "truth", F.col("shrunk").alias("score"), "mu", "b_u", "b_i", "cold",
                      "abs_error")


def _valid_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """Valid pairs with truth and the five rating predictors as columns."""
    train, valid, scored = shrunk_valid(spark, folder)
    mu = global_mean(train)
    pairs = valid.select("user_id", "item_id")
    base = mean_baseline(train, pairs).select("user_id", "item_id", "global", "by_user")
    jac = nb.item_jaccard_cf(train, pairs, mu).withColumnRenamed("prediction", "item_jaccard_cf")
    cos = nb.item_cosine_cf(train, pairs, mu).withColumnRenamed("prediction", "item_cosine_cf")
    keys = ["user_id", "item_id"]
    return (scored.select(*keys, "truth", "shrunk").join(base, keys).join(jac, keys).join(cos, keys)
            .persist(StorageLevel.MEMORY_AND_DISK))


def blend_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """MSE of max(0, w * shrunk + (1 - w) * item_jaccard_cf) for 21 weights, best flagged."""
    train, valid, scored = shrunk_valid(spark, folder)
    mu = global_mean(train)
    jac = nb.item_jaccard_cf(train, valid.select("user_id", "item_id"), mu)
    both = scored.join(jac, ["user_id", "item_id"])
    return ev.weight_sweep(both, "shrunk", "prediction", "truth")


BLEND_MODELS = ["global", "by_user", "shrunk", "item_jaccard_cf", "item_cosine_cf"]


def best_model_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Validation MSE of the equal-weight mean of every subset of five predictors, ranked."""
    return ev.subset_blends(_valid_predictors(spark, folder), BLEND_MODELS, "truth")


def segment_bias_correction(spark: SparkSession, folder: str, floor: float = 0.25) -> DataFrame:
    """Subtract the low-rating segment's mean over-prediction from its shrunk predictions."""
    train, _, scored = shrunk_valid(spark, folder)
    r = train.select("user_id", "item_id", F.col("rating").cast("double").alias("r"))
    q1_g = exact_quantiles(r, [], "r", [0.25]).first()["quantile"]
    q1_u = exact_quantiles(r, ["user_id"], "r", [0.25]).select("user_id", F.col("quantile").alias("_qu"))
    q1_i = exact_quantiles(r, ["item_id"], "r", [0.25]).select("item_id", F.col("quantile").alias("_qi"))
    rows = entity_join(entity_join(scored, q1_u, "user_id"), q1_i, "item_id")
    seg = F.coalesce((F.col("_qu") < q1_g) & (F.col("_qi") < q1_g), F.lit(False))
    rows = rows.withColumn("in_segment", seg).persist(StorageLevel.MEMORY_AND_DISK)
    delta = scalar(rows.where("in_segment").agg(F.avg(F.col("shrunk") - F.col("truth")))) or 0.0
    corrected = F.when(F.col("in_segment"), F.greatest(F.lit(floor), F.col("shrunk") - F.lit(delta))) \
        .otherwise(F.col("shrunk"))
    return rows.select("user_id", "item_id", "in_segment", corrected.alias("corrected"))


# ---------------------------------------------------------------- popularity score on sampled labels

def popularity_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled positives and negatives with truth = label and score = ln(1 + item reviewers)."""
    labelled = sample_unseen_negatives(spark, folder)
    items, _ = activity_counts(rv.distinct_pairs(read_table(spark, folder, "reviews")))
    out = entity_join(labelled, items, "item_id")
    return out.select("user_id", "item_id", F.col("label").alias("truth"),
                      F.log1p(F.coalesce("item_count", F.lit(0)).cast("double")).alias("score")) \
        .persist(StorageLevel.MEMORY_AND_DISK)


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, accuracy and balanced error rate of score > median score."""
    scored = popularity_scored(spark, folder)
    cut = ev.median_cut(scored, "score")
    pred = (F.col("score") > F.lit(cut)).cast("int") if cut is not None else F.lit(0)
    return ev.confusion_at(scored, "truth", pred)


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Share of positives among the top 1, 100, 1000 and 10000 pairs by popularity score."""
    return ev.precision_at_k(popularity_scored(spark, folder), "score", "truth", ["user_id", "item_id"])


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the popularity score, ties counting one half."""
    return auc_of(popularity_scored(spark, folder), "truth", "score")


# ---------------------------------------------------------------- reference SQL

POPULARITY_PREDICT_SQL = """
WITH p AS (SELECT DISTINCT user_id, item_id FROM reviews),
c AS (SELECT item_id, count(*) AS n FROM p GROUP BY item_id),
o AS (SELECT item_id, n, sum(n) OVER (ORDER BY n DESC, item_id DESC ROWS UNBOUNDED PRECEDING) - n AS before,
             (SELECT sum(n) FROM c) AS total FROM c),
pop AS (SELECT item_id FROM o WHERE before <= 0.5 * total)
SELECT request_id, CASE WHEN item_id IN (SELECT item_id FROM pop) THEN 1 ELSE 0 END AS prediction
FROM requests WHERE task = 'play'"""

ENGAGEMENT_RULE_PREDICT_SQL = "WITH" + S.RATING_LOG + """,
uc AS (SELECT user_id, count(*) AS n FROM rating_log GROUP BY 1),
ic AS (SELECT item_id, count(*) AS n FROM rating_log GROUP BY 1),
e AS (SELECT DISTINCT l.item_id FROM rating_log l JOIN uc USING (user_id) JOIN ic USING (item_id)
      WHERE uc.n * ic.n * l.rating >= 10000 AND l.rating >= 4)
SELECT request_id, CASE WHEN item_id IN (SELECT item_id FROM e) THEN 1 ELSE 0 END AS prediction
FROM requests WHERE task = 'play'"""

POPULARITY_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT user_id, item_id FROM reviews),
ic AS (SELECT item_id, count(*) AS n FROM p GROUP BY 1),
uc AS (SELECT user_id, count(*) AS n FROM p GROUP BY 1),
r AS (SELECT q.request_id, coalesce(ic.n, 0) AS item_count, coalesce(uc.n, 0) AS user_count
      FROM requests q LEFT JOIN ic USING (item_id) LEFT JOIN uc USING (user_id) WHERE q.task = 'play')
SELECT request_id, item_count, user_count, ln(1 + item_count) AS log_item, ln(1 + user_count) AS log_user,
       ln(1 + item_count) * ln(1 + user_count) AS gravity FROM r"""

BEHAVIOR_CHAIN_LABELS_SQL = "WITH" + S.DISTINCT_REVIEWS + """,
p AS (SELECT user_id, item_id, max(CASE WHEN isnan(hours) THEN NULL ELSE hours END) AS hours,
             arg_min(review_text, (posted_at, review_id)) FILTER (WHERE review_text IS NOT NULL) AS review_text
      FROM distinct_reviews GROUP BY 1, 2),
t AS (SELECT quantile_cont(hours, 0.5) AS med, quantile_cont(hours, 0.75) AS p75,
             avg(coalesce(length(review_text), 0)) AS ml FROM p),
e AS (SELECT user_id, item_id, greatest(1,
        CASE WHEN hours > med THEN 2 ELSE 1 END, CASE WHEN hours > p75 THEN 3 ELSE 1 END,
        CASE WHEN coalesce(length(review_text), 0) > ml THEN 4 ELSE 1 END) AS edge FROM p CROSS JOIN t)
SELECT user_id, item_id, [CASE WHEN 1 <= edge THEN 1 ELSE 0 END, CASE WHEN 2 <= edge THEN 1 ELSE 0 END,
        CASE WHEN 3 <= edge THEN 1 ELSE 0 END, CASE WHEN 4 <= edge THEN 1 ELSE 0 END] AS stages, edge::INT AS edge
FROM e"""

REGRESSION_METRICS_SQL = "WITH" + S.SHRUNK + """,
l AS (SELECT 'none' AS clip, score AS s, truth FROM shrunk
      UNION ALL SELECT 'clip', least(greatest(score, 0), 5), truth FROM shrunk)
SELECT clip, count(*) AS n, avg((s - truth) ^ 2) AS mse, sqrt(avg((s - truth) ^ 2)) AS rmse,
       avg(abs(s - truth)) AS mae FROM l GROUP BY clip"""

ERROR_BY_SEGMENT_SQL = "WITH" + S.SHRUNK + """,
uv AS (SELECT user_id, count(*) AS n FROM valid GROUP BY 1),
iv AS (SELECT item_id, count(*) AS n FROM valid GROUP BY 1),
r AS (SELECT s.*, uv.n AS un, iv.n AS inn FROM shrunk s JOIN uv USING (user_id) JOIN iv USING (item_id)),
l AS (SELECT 'truth' AS dimension, truth::VARCHAR AS value, score, truth FROM r
      UNION ALL SELECT 'user_activity', CASE WHEN un < 3 THEN 'low' WHEN un < 10 THEN 'mid' ELSE 'high' END, score, truth FROM r
      UNION ALL SELECT 'item_activity', CASE WHEN inn < 3 THEN 'low' WHEN inn < 10 THEN 'mid' ELSE 'high' END, score, truth FROM r
      UNION ALL SELECT 'cold', CASE WHEN cold THEN 'true' ELSE 'false' END, score, truth FROM r)
SELECT dimension, value, count(*) AS n, avg((score - truth) ^ 2) AS mse, avg(abs(score - truth)) AS mae
FROM l GROUP BY 1, 2"""

RESIDUAL_DIAGNOSTICS_SQL = "WITH" + S.SHRUNK + """,
ts AS (SELECT t.rating - (mu.mu + coalesce((u.mean_u - mu.mu) * u.n_u / (u.n_u + 5), 0)
                          + coalesce((i.mean_i - mu.mu) * i.n_i / (i.n_i + 5), 0)) AS resid, t.rating AS truth
       FROM train t CROSS JOIN mu LEFT JOIN ustat u USING (user_id) LEFT JOIN istat i USING (item_id)),
r AS (SELECT 'train' AS split, resid, truth FROM ts UNION ALL SELECT 'valid', truth - score, truth FROM shrunk),
s AS (SELECT split, avg(resid) AS mean, stddev_pop(resid) AS sd, quantile_cont(resid, 0.05) AS p05,
             quantile_cont(resid, 0.25) AS p25, quantile_cont(resid, 0.5) AS p50, quantile_cont(resid, 0.75) AS p75,
             quantile_cont(resid, 0.95) AS p95, sqrt(avg(resid * resid)) AS rmse FROM r GROUP BY split),
f AS (SELECT (SELECT rmse FROM s WHERE split = 'train') AS tr, (SELECT rmse FROM s WHERE split = 'valid') AS vr,
             (SELECT mean FROM s WHERE split = 'valid') AS vm,
             (SELECT avg(resid) FROM r WHERE split = 'valid' AND truth = 5) AS top)
SELECT s.*, tr < 0.85 * vr AS overfit, tr > vr AS odd, abs(vm) > 0.5 AS biased, coalesce(top > 1, false) AS top_bias
FROM s CROSS JOIN f"""

WORST_PREDICTIONS_SQL = "WITH" + S.SHRUNK + """
SELECT user_id, item_id, truth, score, mu, b_u, b_i, cold, abs(score - truth) AS abs_error
FROM shrunk ORDER BY round(abs(score - truth), 9) DESC, user_id, item_id LIMIT 50"""

_JACCARD_CF = """,
th AS (SELECT user_id, item_id, rating::DOUBLE AS r FROM train),
tdeg AS (SELECT item_id, count(*) AS d FROM th GROUP BY item_id),
tjac AS (SELECT x.item_id AS a, y.item_id AS b, count(*) AS n_common FROM th x JOIN th y USING (user_id)
         WHERE x.item_id <> y.item_id GROUP BY 1, 2),
tj AS (SELECT a, b, n_common / (da.d + db.d - n_common) AS sim FROM tjac
       JOIN tdeg da ON da.item_id = a JOIN tdeg db ON db.item_id = b),
im AS (SELECT item_id, avg(r) AS m FROM th GROUP BY item_id),
je AS (SELECT v.user_id, v.item_id, tj.sim * (th.r - mj.m) AS num, tj.sim AS den FROM valid v
       JOIN th ON th.user_id = v.user_id AND th.item_id <> v.item_id
       JOIN tj ON tj.a = v.item_id AND tj.b = th.item_id JOIN im mj ON mj.item_id = th.item_id),
jg AS (SELECT user_id, item_id, sum(num) AS num, sum(den) AS den FROM je GROUP BY 1, 2),
jcf AS (SELECT v.user_id, v.item_id,
        CASE WHEN im.m IS NULL THEN (SELECT mu FROM mu) WHEN jg.den > 0 THEN im.m + jg.num / jg.den ELSE im.m END AS p
        FROM valid v LEFT JOIN jg USING (user_id, item_id) LEFT JOIN im ON im.item_id = v.item_id)"""

BLEND_PREDICTIONS_SQL = "WITH" + S.SHRUNK + _JACCARD_CF + """,
w AS (SELECT (i / 20.0)::DOUBLE AS w FROM range(21) t(i)),
m AS (SELECT w.w, avg((greatest(0, w.w * s.score + (1 - w.w) * j.p) - s.truth) ^ 2) AS mse
      FROM shrunk s JOIN jcf j USING (user_id, item_id) CROSS JOIN w GROUP BY w.w)
SELECT w, mse, w = (SELECT w FROM m ORDER BY mse, w LIMIT 1) AS best FROM m"""

BEST_MODEL_SUBSET_SQL = "WITH" + S.SHRUNK + _JACCARD_CF + """,
th2 AS (SELECT user_id, item_id, rating::DOUBLE AS r FROM train),
nrm AS (SELECT item_id, sqrt(sum(r * r)) AS n FROM th2 GROUP BY item_id),
dot AS (SELECT x.item_id AS a, y.item_id AS b, sum(x.r * y.r) AS d FROM th2 x JOIN th2 y USING (user_id)
        WHERE x.item_id <> y.item_id GROUP BY 1, 2),
cs AS (SELECT a, b, CASE WHEN na.n * nb.n > 0 THEN d / (na.n * nb.n) ELSE 0 END AS c FROM dot
       JOIN nrm na ON na.item_id = a JOIN nrm nb ON nb.item_id = b),
ce AS (SELECT v.user_id, v.item_id, cs.c * th2.r AS num, cs.c AS den FROM valid v
       JOIN th2 ON th2.user_id = v.user_id JOIN cs ON cs.a = v.item_id AND cs.b = th2.item_id),
cg AS (SELECT user_id, item_id, sum(num) AS num, sum(den) AS den FROM ce GROUP BY 1, 2),
ccf AS (SELECT v.user_id, v.item_id, CASE WHEN cg.den > 0 THEN cg.num / cg.den ELSE (SELECT mu FROM mu) END AS p
        FROM valid v LEFT JOIN cg USING (user_id, item_id)),
um AS (SELECT user_id, avg(rating::DOUBLE) AS m FROM train GROUP BY user_id),
sc AS (SELECT s.truth, s.mu AS "global", coalesce(um.m, s.mu) AS by_user, s.score AS shrunk,
              j.p AS item_jaccard_cf, c.p AS item_cosine_cf
       FROM shrunk s JOIN jcf j USING (user_id, item_id) JOIN ccf c USING (user_id, item_id)
       LEFT JOIN um USING (user_id)),
masks AS (SELECT i AS m FROM range(1, 32) t(i)),
res AS (SELECT m, avg(((CASE WHEN m & 1 > 0 THEN "global" ELSE 0 END + CASE WHEN m & 2 > 0 THEN by_user ELSE 0 END
                        + CASE WHEN m & 4 > 0 THEN shrunk ELSE 0 END + CASE WHEN m & 8 > 0 THEN item_jaccard_cf ELSE 0 END
                        + CASE WHEN m & 16 > 0 THEN item_cosine_cf ELSE 0 END) / bit_count(m::INT) - truth) ^ 2) AS mse
        FROM sc CROSS JOIN masks GROUP BY m),
named AS (SELECT list_sort(list_filter(['global', 'by_user', 'shrunk', 'item_jaccard_cf', 'item_cosine_cf'],
                                       lambda x, i: (m >> (i - 1)) & 1 = 1)) AS models,
                 bit_count(m::INT)::INT AS size, mse FROM res)
SELECT models, size, mse, row_number() OVER (ORDER BY mse, size, models)::INT AS rank FROM named"""

SEGMENT_BIAS_CORRECTION_SQL = "WITH" + S.SHRUNK + """,
g AS (SELECT quantile_cont(rating::DOUBLE, 0.25) AS q FROM train),
uq AS (SELECT user_id, quantile_cont(rating::DOUBLE, 0.25) AS q FROM train GROUP BY 1),
iq AS (SELECT item_id, quantile_cont(rating::DOUBLE, 0.25) AS q FROM train GROUP BY 1),
r AS (SELECT s.user_id, s.item_id, s.score, s.truth,
             coalesce(uq.q < g.q AND iq.q < g.q, false) AS in_segment
      FROM shrunk s CROSS JOIN g LEFT JOIN uq USING (user_id) LEFT JOIN iq USING (item_id)),
d AS (SELECT coalesce(avg(score - truth), 0) AS delta FROM r WHERE in_segment)
SELECT user_id, item_id, in_segment,
       CASE WHEN in_segment THEN greatest(0.25, score - d.delta) ELSE score END AS corrected
FROM r CROSS JOIN d"""
