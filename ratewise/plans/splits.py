"""Row selection, de-duplication, splits, audits and negative sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.dates import parse_review_date
from ratewise.functions.text import WHITESPACE_CLASS, text_length
from ratewise.operators import reviews as rv
from ratewise.operators import sampling as sp
from ratewise.operators.joins import entity_join
from ratewise.operators.ranking import running_sum, scalar, with_global_position
from ratewise.plans import shared_sql as S
from ratewise.plans.ratings import load_rating_log, load_split
from ratewise.tables import read_table


def _strip(c):
    """Trim every Unicode white-space character from both ends."""
    return F.regexp_replace(c, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first review row of each (user, item) in (posted_at, review_id) order."""
    cols = ["review_id", "user_id", "item_id", "rating", "hours", "review_text", "posted_at"]
    reviews = read_table(spark, folder, "reviews").select(*cols)
    return rv.first_by_posting(reviews, cols).select(*cols)


def user_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's reviewed items in (posted_at, review_id) order, repeats kept."""
    reviews = rv.distinct_reviews(read_table(spark, folder, "reviews"))
    seq = reviews.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("posted_at", "review_id", "item_id"))).alias("_s"))
    return seq.select("user_id", F.col("_s.item_id").alias("items"), F.size("_s").alias("n"))


def popular_items(pairs: DataFrame, shares: list[float]) -> DataFrame:
    """Items in (count desc, item_id desc) order while the running count before
    them is at most share * total: the smallest head whose mass exceeds the share."""
    counts = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    total = scalar(counts.agg(F.sum("n"))) or 0
    ordered = with_global_position(counts, [F.desc("n"), F.desc("item_id")], "_pos")
    cum = running_sum(ordered, "_pos", "n", "_cum")
    out = cum.select("item_id", "n", (F.col("_pos") + 1).alias("rank"), (F.col("_cum") - F.col("n")).alias("_before"),
                     F.explode(F.array(*[F.lit(float(s)) for s in shares])).alias("share"))
    return out.where(F.col("_before") <= F.col("share") * F.lit(total)).select("share", "item_id", "n", "rank")


def popular_by_mass(spark: SparkSession, folder: str) -> DataFrame:
    """The most-reviewed items covering half and 70% of all (user, item) pairs."""
    pairs = rv.distinct_pairs(read_table(spark, folder, "reviews"))
    return popular_items(pairs, [0.5, 0.7])


def top_entities(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n most active users and the n most reviewed items (ties by id)."""
    reviews = rv.distinct_reviews(read_table(spark, folder, "reviews"))
    parts = []
    for side, key in (("user", "user_id"), ("item", "item_id")):
        counts = reviews.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        top = counts.orderBy(F.desc("n"), F.asc("id")).limit(n)  # per-partition top-n, then merge
        parts.append(top.withColumn("side", F.lit(side)))
    both = parts[0].unionByName(parts[1])
    from pyspark.sql import Window
    w = Window.partitionBy("side").orderBy(F.desc("n"), F.asc("id"))  # at most 2n rows
    return both.select("side", "id", "n", F.row_number().over(w).alias("rank"))


def audit_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the split, pairs on both sides, and ids seen only in validation."""
    train, valid = load_split(spark, folder)
    tp, vp = train.select("user_id", "item_id"), valid.select("user_id", "item_id")
    tu, ti = train.select("user_id").distinct(), train.select("item_id").distinct()
    row = {
        "n_train": train.count(), "n_valid": valid.count(),
        "n_both": tp.intersect(vp).count(),
        "users_valid_only": valid.select("user_id").distinct().join(tu, "user_id", "left_anti").count(),
        "items_valid_only": valid.select("item_id").distinct().join(ti, "item_id", "left_anti").count(),
        "users_train": tu.count(), "items_train": ti.count(),
    }
    return spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} bigint" for k in row))


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Five folds of near-equal size by position in a seeded hash order."""
    return sp.kfold_assign(load_rating_log(spark, folder))


def min_support_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-log rows after dropping light users, then light items, once."""
    return sp.min_support_filter(load_rating_log(spark, folder)).select("user_id", "item_id", "rating")


def warm_split(spark: SparkSession, folder: str) -> DataFrame:
    """A per-user hold-out of about a fifth that keeps two training rows per user
    and never leaves an item only in validation."""
    base = sp.min_support_filter(load_rating_log(spark, folder)).select("user_id", "item_id", "rating")
    return sp.warm_split(base).select("user_id", "item_id", "rating", "split")


def sample_unseen_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Every reviewed pair (label 1) and one never-reviewed item per pair (label 0)."""
    positives = rv.distinct_pairs(read_table(spark, folder, "reviews"))
    return sp.sample_unseen_negatives(positives)


def link_records(spark: SparkSession, folder: str) -> DataFrame:
    """Web and app reviews with the same date text and the same trimmed text."""
    reviews = rv.distinct_reviews(read_table(spark, folder, "reviews")) \
        .select("review_id", "source", "date_text", _strip(F.col("review_text")).alias("t"))
    keyed = reviews.where(F.col("t").isNotNull() & (F.length("t") > 1))
    web = keyed.where(F.col("source") == "web").select(F.col("review_id").alias("web_review_id"), "date_text", "t")
    app = keyed.where(F.col("source") == "app").select(F.col("review_id").alias("app_review_id"), "date_text", "t")
    return web.join(app, ["date_text", "t"]).select("web_review_id", "app_review_id", "date_text")


def cold_start_flags(spark: SparkSession, folder: str) -> DataFrame:
    """For every request: is its user known, is its item known, is either unknown."""
    reviews = read_table(spark, folder, "reviews")
    users = reviews.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = reviews.select("item_id").distinct().withColumn("_i", F.lit(True))
    req = read_table(spark, folder, "requests").select("request_id", "user_id", "item_id")
    out = entity_join(entity_join(req, users, "user_id"), items, "item_id")
    uk, ik = F.col("_u").isNotNull(), F.col("_i").isNotNull()
    return out.select("request_id", uk.alias("user_known"), ik.alias("item_known"), (~uk | ~ik).alias("cold"))


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review rows: parsed date, NaN-free hours, targets and presence flags."""
    reviews = rv.distinct_reviews(read_table(spark, folder, "reviews"))
    hours = rv.null_nan("hours")
    return reviews.select(
        "review_id", "user_id", "item_id",
        parse_review_date(F.col("date_text")).alias("review_date"),
        hours.alias("hours"),
        F.log2(hours + 1).alias("play_target"),
        (F.col("rating") / 5.0).alias("rating_target"),
        (F.col("rating") >= 4).alias("is_liked"),
        text_length("review_text").alias("text_len"),
        (F.col("review_text").isNotNull() & (F.length(_strip(F.col("review_text"))) > 0)).alias("has_text"),
        F.col("compensation").isNotNull().alias("has_compensation"),
        F.lower(_strip(F.col("genre"))).alias("genre_clean"),
        "genre_id")


def write_clean_reviews(spark: SparkSession, folder: str, out_path: str) -> int:
    """Write the cleaned table as Parquet and return the number of rows whose
    date_text did not parse."""
    cleaned = clean_reviews(spark, folder)
    cleaned.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    return written.where(F.col("review_date").isNull()).count()


def target_encode(spark: SparkSession, folder: str, m: float = 10.0) -> DataFrame:
    """Smoothed mean training rating of the user and of the item of every valid pair."""
    train, valid = load_split(spark, folder)
    mu = scalar(train.agg(F.avg(F.col("rating").cast("double"))))
    def enc(key):
        g = train.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
        return g.select(key, ((F.col("s") + m * mu) / (F.col("n") + m)).alias(f"{key[:4]}_enc"))
    out = entity_join(entity_join(valid.select("user_id", "item_id"), enc("user_id"), "user_id"),
                      enc("item_id"), "item_id")
    return out.select("user_id", "item_id", F.coalesce("user_enc", F.lit(mu)).alias("user_enc"),
                      F.coalesce("item_enc", F.lit(mu)).alias("item_enc"))


def segment_grid(spark: SparkSession, folder: str) -> DataFrame:
    """3 x 3 cell of each valid pair by its user's and item's mean training rating
    against the quartiles of such means."""
    from ratewise.operators.ranking import exact_quantiles
    train, valid = load_split(spark, folder)
    pairs = valid.select("user_id", "item_id")
    classes = {}
    for key, name in (("user_id", "user_class"), ("item_id", "item_class")):
        means = train.groupBy(key).agg(F.avg(F.col("rating").cast("double")).alias("m"))
        q = {r["p"]: r["quantile"] for r in exact_quantiles(means, [], "m", [0.25, 0.75]).collect()}
        cls = (F.when(F.col("m") < q[0.25], 0).when(F.col("m") > q[0.75], 2).otherwise(1))
        classes[key] = means.select(key, cls.alias(name))
        pairs = entity_join(pairs, classes[key], key)
    uc, ic = F.coalesce("user_class", F.lit(1)), F.coalesce("item_class", F.lit(1))
    return pairs.select("user_id", "item_id", uc.cast("int").alias("user_class"),
                        ic.cast("int").alias("item_class"), (3 * uc + ic).cast("int").alias("cell"))


def helpfulness_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful votes predicted as out_of times the user's helpful-vote ratio."""
    reviews = rv.distinct_reviews(read_table(spark, folder, "reviews"))
    rows = reviews.select("review_id", "user_id", F.col("helpful.n_helpful").alias("h"),
                          F.col("helpful.out_of").alias("out_of")) \
        .where(F.col("h").isNotNull() & F.col("out_of").isNotNull())
    tot = rows.agg(F.sum("h").alias("h"), F.sum("out_of").alias("o")).first()
    global_ratio = (tot["h"] / tot["o"]) if tot["o"] else 0.0
    per_user = rows.groupBy("user_id").agg(F.sum("h").alias("sh"), F.sum("out_of").alias("so"))
    per_user = per_user.select("user_id", F.when(F.col("so") > 0, F.col("sh") / F.col("so")).alias("_ratio"))
    out = entity_join(rows, per_user, "user_id")
    ratio = F.coalesce(F.col("_ratio"), F.lit(global_ratio))
    return out.select("review_id", "out_of", ratio.alias("ratio"), (F.col("out_of") * ratio).alias("prediction"))


DEDUPE_FIRST_SQL = """
SELECT review_id, user_id, item_id, rating, hours, review_text, posted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY posted_at, review_id) AS rn
  FROM reviews) t WHERE rn = 1"""

USER_SEQUENCES_SQL = "WITH" + S.DISTINCT_REVIEWS + """
SELECT user_id, list(item_id ORDER BY posted_at, review_id) AS items, count(*)::INT AS n
FROM distinct_reviews GROUP BY user_id"""

POPULAR_BY_MASS_SQL = """
WITH p AS (SELECT DISTINCT user_id, item_id FROM reviews),
c AS (SELECT item_id, count(*) AS n FROM p GROUP BY item_id),
o AS (SELECT item_id, n, row_number() OVER (ORDER BY n DESC, item_id DESC) AS rank,
             sum(n) OVER (ORDER BY n DESC, item_id DESC ROWS UNBOUNDED PRECEDING) - n AS before,
             sum(n) OVER () AS total FROM c),
s AS (SELECT unnest([0.5, 0.7]) AS share)
SELECT share, item_id, n, rank FROM o, s WHERE before <= share * total"""

TOP_ENTITIES_SQL = "WITH" + S.DISTINCT_REVIEWS + """,
c AS (SELECT 'user' AS side, user_id AS id, count(*) AS n FROM distinct_reviews GROUP BY user_id
      UNION ALL SELECT 'item', item_id, count(*) FROM distinct_reviews GROUP BY item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY n DESC, id) AS rank FROM c)
SELECT side, id, n, rank::INT AS rank FROM r WHERE rank <= 100"""

AUDIT_SPLIT_SQL = "WITH" + S.SPLIT + """
SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM valid) AS n_valid,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM train INTERSECT SELECT user_id, item_id FROM valid)) AS n_both,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM valid EXCEPT SELECT user_id FROM train)) AS users_valid_only,
       (SELECT count(*) FROM (SELECT DISTINCT item_id FROM valid EXCEPT SELECT item_id FROM train)) AS items_valid_only,
       (SELECT count(DISTINCT user_id) FROM train) AS users_train,
       (SELECT count(DISTINCT item_id) FROM train) AS items_train"""

KFOLD_ASSIGN_SQL = "WITH" + S.RATING_LOG + f"""
SELECT user_id, item_id, ((row_number() OVER (ORDER BY {S.PAIR_HASH}, user_id, item_id) - 1) % 5)::INT AS fold
FROM rating_log"""

_MIN_SUPPORT = S.RATING_LOG + """,
u AS (SELECT user_id FROM rating_log GROUP BY user_id HAVING count(*) >= 2),
k AS (SELECT * FROM rating_log WHERE user_id IN (SELECT user_id FROM u)),
i AS (SELECT item_id FROM k GROUP BY item_id HAVING count(*) >= 2),
base AS (SELECT user_id, item_id, rating FROM k WHERE item_id IN (SELECT item_id FROM i))"""

MIN_SUPPORT_FILTER_SQL = "WITH" + _MIN_SUPPORT + """
SELECT user_id, item_id, rating FROM base"""

WARM_SPLIT_SQL = "WITH" + _MIN_SUPPORT + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {S.PAIR_HASH}, item_id) - 1 AS g,
             count(*) OVER (PARTITION BY user_id) AS n FROM base),
t AS (SELECT *, g < greatest(0, least(floor(0.2 * n), n - 2)) AS held FROM r),
ti AS (SELECT DISTINCT item_id FROM t WHERE NOT held)
SELECT user_id, item_id, rating,
       CASE WHEN held AND item_id IN (SELECT item_id FROM ti) THEN 'valid' ELSE 'train' END AS split
FROM t"""

_STRIP_SQL = f"'^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$'"

LINK_RECORDS_SQL = "WITH" + S.DISTINCT_REVIEWS + f""",
k AS (SELECT review_id, source, date_text, regexp_replace(review_text, {_STRIP_SQL}, '', 'g') AS t
      FROM distinct_reviews),
k2 AS (SELECT * FROM k WHERE t IS NOT NULL AND length(t) > 1)
SELECT w.review_id AS web_review_id, a.review_id AS app_review_id, w.date_text
FROM k2 w JOIN k2 a ON w.date_text = a.date_text AND w.t = a.t
WHERE w.source = 'web' AND a.source = 'app'"""

COLD_START_FLAGS_SQL = """
SELECT request_id, user_id IN (SELECT user_id FROM reviews) AS user_known,
       item_id IN (SELECT item_id FROM reviews) AS item_known,
       NOT (user_id IN (SELECT user_id FROM reviews) AND item_id IN (SELECT item_id FROM reviews)) AS cold
FROM requests"""

_LONG = r"'^[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{2}:\d{2}:\d{2}) [+-]\d{4} (\d{4})$'"

CLEAN_REVIEWS_SQL = "WITH" + S.DISTINCT_REVIEWS + f""",
d AS (SELECT *, CASE WHEN isnan(hours) THEN NULL ELSE hours END AS h, trim(date_text) AS dt FROM distinct_reviews)
SELECT review_id, user_id, item_id,
  coalesce(
    CASE WHEN regexp_matches(date_text, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime(date_text, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_matches(date_text, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN try_strptime(date_text, '%m/%d/%Y')::DATE END,
    CASE WHEN regexp_matches(dt, {_LONG}) THEN try_strptime(
        regexp_extract(dt, {_LONG}, 4) || ' ' || regexp_extract(dt, {_LONG}, 1) || ' ' ||
        lpad(regexp_extract(dt, {_LONG}, 2), 2, '0') || ' ' || regexp_extract(dt, {_LONG}, 3),
        '%Y %b %d %H:%M:%S')::DATE END) AS review_date,
  h AS hours, log2(h + 1) AS play_target, rating / 5 AS rating_target, rating >= 4 AS is_liked,
  coalesce(length(review_text), 0)::INT AS text_len,
  (review_text IS NOT NULL AND length(regexp_replace(review_text, {_STRIP_SQL}, '', 'g')) > 0) AS has_text,
  compensation IS NOT NULL AS has_compensation,
  lower(regexp_replace(genre, {_STRIP_SQL}, '', 'g')) AS genre_clean, genre_id
FROM d"""

TARGET_ENCODE_SQL = "WITH" + S.SPLIT + """,
mu AS (SELECT avg(rating::DOUBLE) AS mu FROM train),
ue AS (SELECT user_id, (sum(rating) + 10 * (SELECT mu FROM mu)) / (count(*) + 10) AS e FROM train GROUP BY user_id),
ie AS (SELECT item_id, (sum(rating) + 10 * (SELECT mu FROM mu)) / (count(*) + 10) AS e FROM train GROUP BY item_id)
SELECT v.user_id, v.item_id, coalesce(ue.e, (SELECT mu FROM mu)) AS user_enc,
       coalesce(ie.e, (SELECT mu FROM mu)) AS item_enc
FROM valid v LEFT JOIN ue USING (user_id) LEFT JOIN ie USING (item_id)"""

SEGMENT_GRID_SQL = "WITH" + S.SPLIT + """,
um AS (SELECT user_id, avg(rating::DOUBLE) AS m FROM train GROUP BY user_id),
im AS (SELECT item_id, avg(rating::DOUBLE) AS m FROM train GROUP BY item_id),
uq AS (SELECT quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.75) AS q3 FROM um),
iq AS (SELECT quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.75) AS q3 FROM im),
c AS (SELECT v.user_id, v.item_id,
        CASE WHEN um.m < uq.q1 THEN 0 WHEN um.m > uq.q3 THEN 2 ELSE 1 END AS uc,
        CASE WHEN im.m < iq.q1 THEN 0 WHEN im.m > iq.q3 THEN 2 ELSE 1 END AS ic
      FROM valid v CROSS JOIN uq CROSS JOIN iq LEFT JOIN um USING (user_id) LEFT JOIN im USING (item_id))
SELECT user_id, item_id, uc::INT AS user_class, ic::INT AS item_class, (3 * uc + ic)::INT AS cell FROM c"""

HELPFULNESS_BASELINE_SQL = "WITH" + S.DISTINCT_REVIEWS + """,
r AS (SELECT review_id, user_id, helpful.n_helpful AS h, helpful.out_of AS out_of FROM distinct_reviews
      WHERE helpful.n_helpful IS NOT NULL AND helpful.out_of IS NOT NULL),
g AS (SELECT coalesce(sum(h) / nullif(sum(out_of), 0), 0) AS ratio FROM r),
u AS (SELECT user_id, CASE WHEN sum(out_of) > 0 THEN sum(h) / sum(out_of) END AS ratio FROM r GROUP BY user_id)
SELECT review_id, out_of, coalesce(u.ratio, g.ratio) AS ratio, out_of * coalesce(u.ratio, g.ratio) AS prediction
FROM r LEFT JOIN u USING (user_id) CROSS JOIN g"""
