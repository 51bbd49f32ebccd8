"""The rating log, its split, and the bias baselines scored on validation pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import reviews as rv
from ratewise.operators.alternating import fit_alternating_biases
from ratewise.operators.baselines import fit_shrunk_bias, mean_baseline
from ratewise.operators.metrics import error_columns
from ratewise.plans import shared_sql as S
from ratewise.sources.writers import write_predictions
from ratewise.tables import read_table


def load_rating_log(spark: SparkSession, folder: str) -> DataFrame:
    return rv.rating_log(read_table(spark, folder, "reviews"))


def load_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows of the rating log (user_id, item_id, rating, ...)."""
    return rv.train_valid(load_rating_log(spark, folder))


def rating_log(spark: SparkSession, folder: str) -> DataFrame:
    """One rated interaction per (user, item): the latest rated review of the pair."""
    return load_rating_log(spark, folder)


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating-log row tagged train or valid by a seeded hash of the pair."""
    return rv.with_split(load_rating_log(spark, folder)).select("user_id", "item_id", "rating", "split")


def shrunk_scores(spark: SparkSession, folder: str, train: DataFrame | None = None,
                  valid: DataFrame | None = None) -> DataFrame:
    """Validation pairs with truth, mu, b_u, b_i, cold and the unclipped shrunk score."""
    if train is None or valid is None:
        train, valid = load_split(spark, folder)
    model = fit_shrunk_bias(train, 5.0, 5.0)
    return model.transform(valid.select("user_id", "item_id", F.col("rating").alias("truth")))


def rating_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Squared and absolute error of the global mean and of shrunk biases, per true
    rating and over all validation rows (true_rating null)."""
    scored = shrunk_scores(spark, folder)
    long = scored.select("truth", F.explode(F.array(
        F.struct(F.lit("mean").alias("model"), F.col("mu").alias("score")),
        F.struct(F.lit("shrunk").alias("model"), F.col("shrunk").alias("score")))).alias("m"))
    long = long.select("truth", "m.model", "m.score")
    per_rating = long.groupBy("model", F.col("truth").alias("true_rating")).agg(*error_columns("score", "truth"))
    overall = long.groupBy("model").agg(*error_columns("score", "truth")) \
        .withColumn("true_rating", F.lit(None).cast("int"))
    return per_rating.unionByName(overall).select("model", "true_rating", "n", "mse", "mae")


def mean_baseline_query(spark: SparkSession, folder: str) -> DataFrame:
    """Global mean and per-user training mean for every validation pair."""
    train, valid = load_split(spark, folder)
    return mean_baseline(train, valid.select("user_id", "item_id")) \
        .select("user_id", "item_id", "global", "by_user")


def iterative_bias(spark: SparkSession, folder: str, lam: float = 1.0, rounds: int = 10) -> DataFrame:
    """Per round of alternating bias updates on train: alpha, training mse, the
    regularised objective and the validation mse."""
    train, valid = load_split(spark, folder)
    model = fit_alternating_biases(train, lam=lam, rounds=rounds, valid=valid)
    rows = [(h["round"], h["alpha"], h["mse"], h["objective"], h["valid_mse"]) for h in model.history]
    return spark.createDataFrame(rows, "round int, alpha double, mse double, objective double, valid_mse double")


def rating_requests(spark: SparkSession, folder: str, task: str) -> DataFrame:
    return (read_table(spark, folder, "requests").where(F.col("task") == task)
            .select("request_id", "user_id", "item_id"))


def fit_book_biases(spark: SparkSession, folder: str, lam: float = 1.0, rounds: int = 10):
    return fit_alternating_biases(load_rating_log(spark, folder), lam=lam, rounds=rounds)


def book_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    """alpha + beta_u + beta_i, fitted on the whole rating log, clipped to [0, 5], for
    every rating request."""
    model = fit_book_biases(spark, folder)
    scored = model.transform(rating_requests(spark, folder, "rating"), clip=(0.0, 5.0))
    return scored.select("request_id", "user_id", "item_id", "prediction")


def run_book_rating_job(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Fit, persist alpha and the bias tables, and write the predictions CSV in request order."""
    model = fit_book_biases(spark, folder)
    spark.createDataFrame([(model.alpha,)], "alpha double").write.mode("overwrite").parquet(f"{out_dir}/alpha")
    model.users.write.mode("overwrite").parquet(f"{out_dir}/user_bias")
    model.items.write.mode("overwrite").parquet(f"{out_dir}/item_bias")
    scored = model.transform(rating_requests(spark, folder, "rating"), clip=(0.0, 5.0))
    write_predictions(scored, f"{out_dir}/predictions", ["user_id", "item_id", "prediction"])


RATING_LOG_SQL = "WITH" + S.RATING_LOG + """
SELECT user_id, item_id, rating, hours, review_text, posted_at FROM rating_log"""

TRAIN_VALID_SPLIT_SQL = "WITH" + S.SPLIT + """
SELECT user_id, item_id, rating, split FROM split_log"""

RATING_ERROR_REPORT_SQL = "WITH" + S.SHRUNK + """,
long AS (SELECT truth, 'mean' AS model, mu AS score FROM shrunk
         UNION ALL SELECT truth, 'shrunk', score FROM shrunk)
SELECT model, truth AS true_rating, count(*) AS n, avg((score - truth) ^ 2) AS mse,
       avg(abs(score - truth)) AS mae
FROM long GROUP BY GROUPING SETS ((model, truth), (model))"""

MEAN_BASELINE_SQL = "WITH" + S.SPLIT + """,
mu AS (SELECT avg(rating::DOUBLE) AS mu FROM train),
um AS (SELECT user_id, avg(rating::DOUBLE) AS m FROM train GROUP BY user_id)
SELECT v.user_id, v.item_id, mu.mu AS "global", coalesce(um.m, mu.mu) AS by_user
FROM valid v CROSS JOIN mu LEFT JOIN um USING (user_id)"""


def _alternating_sql(train: str, rounds: int, lam: float) -> str:
    """Unrolled rounds of the alternating bias updates as CTEs a{r}, u{r}, i{r}."""
    parts = [f"""
u0 AS (SELECT DISTINCT user_id, 0.0 AS b FROM {train}),
i0 AS (SELECT DISTINCT item_id, 0.0 AS b FROM {train})"""]
    for r in range(1, rounds + 1):
        p = r - 1
        parts.append(f"""
a{r} AS (SELECT avg(t.rating - u.b - i.b) AS a FROM {train} t JOIN u{p} u USING (user_id) JOIN i{p} i USING (item_id)),
u{r} AS (SELECT t.user_id, sum(t.rating - a.a - i.b) / (count(*) + {lam}) AS b
         FROM {train} t CROSS JOIN a{r} a JOIN i{p} i USING (item_id) GROUP BY t.user_id),
i{r} AS (SELECT t.item_id, sum(t.rating - a.a - u.b) / (count(*) + {lam}) AS b
         FROM {train} t CROSS JOIN a{r} a JOIN u{r} u USING (user_id) GROUP BY t.item_id)""")
    return ",".join(parts)


ITERATIVE_BIAS_SQL = "WITH" + S.SPLIT + "," + _alternating_sql("train", 10, 1.0) + ",\n" + ",\n".join(
    f"""s{r} AS (SELECT {r} AS round, (SELECT a FROM a{r}) AS alpha,
  (SELECT avg((t.rating - a.a - u.b - i.b) ^ 2) FROM train t CROSS JOIN a{r} a
     JOIN u{r} u USING (user_id) JOIN i{r} i USING (item_id)) AS mse,
  (SELECT sum(b * b) FROM u{r}) + (SELECT sum(b * b) FROM i{r}) AS pen,
  (SELECT avg((v.rating - a.a - coalesce(u.b, 0) - coalesce(i.b, 0)) ^ 2) FROM valid v CROSS JOIN a{r} a
     LEFT JOIN u{r} u USING (user_id) LEFT JOIN i{r} i USING (item_id)) AS valid_mse)"""
    for r in range(1, 11)) + "\n" + " UNION ALL ".join(
    f"SELECT round::INT AS round, alpha, mse, mse + pen AS objective, valid_mse FROM s{r}" for r in range(1, 11))

BOOK_RATING_JOB_SQL = "WITH" + S.RATING_LOG + "," + _alternating_sql("rating_log", 10, 1.0) + """
SELECT q.request_id, q.user_id, q.item_id,
       least(greatest(a.a + coalesce(u.b, 0) + coalesce(i.b, 0), 0), 5) AS prediction
FROM requests q CROSS JOIN a10 a LEFT JOIN u10 u USING (user_id) LEFT JOIN i10 i USING (item_id)
WHERE q.task = 'rating'"""
