"""DuckDB fragments shared by the reference SQL of several queries.

The tables are registered as views under their own names.  The fragments state
the same definitions the Spark code implements: the rating log, the seeded split
and the shrunk-bias scores.
"""

# h(s): integer value of the first 15 hex digits of md5(s).
PAIR_HASH = "(('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 15))::BIGINT)"

DISTINCT_REVIEWS = """
distinct_reviews AS (SELECT DISTINCT * FROM reviews)"""

RATING_LOG = """
rating_log AS (
  SELECT user_id, item_id, rating,
         CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours, review_text, posted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                     ORDER BY posted_at DESC, review_id DESC) AS rn
        FROM reviews WHERE rating IS NOT NULL) t
  WHERE rn = 1)"""

SPLIT = RATING_LOG + f""",
split_log AS (
  SELECT *, CASE WHEN {PAIR_HASH} % 10 < 8 THEN 'train' ELSE 'valid' END AS split FROM rating_log),
train AS (SELECT * FROM split_log WHERE split = 'train'),
valid AS (SELECT * FROM split_log WHERE split = 'valid')"""

SHRUNK = SPLIT + """,
mu AS (SELECT avg(rating::DOUBLE) AS mu FROM train),
ustat AS (SELECT user_id, count(*) AS n_u, avg(rating::DOUBLE) AS mean_u FROM train GROUP BY user_id),
istat AS (SELECT item_id, count(DISTINCT user_id) AS n_i, avg(rating::DOUBLE) AS mean_i FROM train GROUP BY item_id),
scored AS (
  SELECT v.user_id, v.item_id, v.rating AS truth, mu.mu,
         coalesce((u.mean_u - mu.mu) * u.n_u / (u.n_u + 5), 0) AS b_u,
         coalesce((i.mean_i - mu.mu) * i.n_i / (i.n_i + 5), 0) AS b_i,
         (u.n_u IS NULL OR i.n_i IS NULL) AS cold
  FROM valid v CROSS JOIN mu
  LEFT JOIN ustat u ON u.user_id = v.user_id
  LEFT JOIN istat i ON i.item_id = v.item_id),
shrunk AS (SELECT *, mu + b_u + b_i AS score FROM scored)"""
