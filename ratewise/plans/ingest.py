"""Ingestion queries: raw review files stored as lines, scraped pages, and the
moving average over the key-value log.

Each ``ingest_*`` query returns the parsed rows; ``write_ingested`` runs any of
the readers as a job that writes the rows and the rejected lines as two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.ranking import running_sum, with_global_position
from ratewise.sources import html, lines
from ratewise.tables import read_table

MOVING_WINDOW = 10_000


def _lines(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return lines.lines_of_kind(read_table(spark, folder, "record_lines"), prefix)


def literal_reviews(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return lines.read_literal_records(_lines(spark, folder, "literal"))


def json_reviews(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return lines.read_json_records(_lines(spark, folder, "json"))


def delimited_reviews(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return lines.read_delimited(_lines(spark, folder, "tsv"))


def pair_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return lines.read_pair_lists(_lines(spark, folder, "pairs"), _lines(spark, folder, "hyphen"))


def ingest_literal_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed game-review rows from the Python-literal files."""
    return literal_reviews(spark, folder)[0]


def ingest_json_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed book-review rows from the JSON Lines files, with the parsed time added."""
    return json_reviews(spark, folder)[0]


def ingest_delimited_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product-review rows from the tab-separated files."""
    return delimited_reviews(spark, folder)[0]


def ingest_pair_files(spark: SparkSession, folder: str) -> DataFrame:
    """Requested (user, item, out_of) pairs from comma and hyphen pair files."""
    return pair_files(spark, folder)[0]


def ingest_keyvalue_log(spark: SparkSession, folder: str) -> DataFrame:
    """One (overall, time) record per review/time line of the key-value files."""
    return lines.read_keyvalue_records(_lines(spark, folder, "kv"))


def extract_trade_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Insider-trade rows of the scraped screener pages."""
    return html.extract_html_rows(read_table(spark, folder, "trade_pages"))


def write_ingested(parsed: tuple[DataFrame, DataFrame], out_dir: str) -> dict[str, int]:
    """Write the parsed rows to ``out_dir/rows`` and the rejects to ``out_dir/rejects``."""
    rows, rejects = parsed
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    spark = rows.sparkSession
    return {"rows": spark.read.parquet(f"{out_dir}/rows").count(),
            "rejects": spark.read.parquet(f"{out_dir}/rejects").count()}


def moving_average_of(records: DataFrame, order: list[str], cols: dict[str, str],
                      w: int = MOVING_WINDOW) -> DataFrame:
    """Means of ``cols`` over every window of ``w`` consecutive rows in ``order``.

    Window sums come from prefix sums: sum(end) - sum(end - w).  Prefix sums are
    built by a range shuffle and per-partition offsets, and the lagged prefix is an
    equi-join on position, so neither a single-task window nor a w-row frame is
    ever materialised.  With fewer than ``w`` rows the window is all rows.
    """
    n = records.count()
    if n == 0:
        return records.sparkSession.createDataFrame(
            [], "end_pos bigint, " + ", ".join(f"{k} double" for k in cols))
    width = min(w, n)
    pos = with_global_position(records.select(*order, *{v for v in cols.values()}), order, "_p")
    summed = pos
    for name, src in cols.items():
        summed = running_sum(summed, "_p", src, f"_s_{name}")
    summed = summed.select("_p", *[f"_s_{name}" for name in cols]).persist()
    ends = summed.where(F.col("_p") >= width - 1)
    lagged = summed.select((F.col("_p") + width).alias("_p"),
                           *[F.col(f"_s_{name}").alias(f"_l_{name}") for name in cols])
    joined = ends.join(lagged, "_p", "left")
    return joined.select(
        (F.col("_p") + 1).alias("end_pos"),
        *[((F.col(f"_s_{name}") - F.coalesce(F.col(f"_l_{name}"), F.lit(0))) / F.lit(float(width))).alias(name)
          for name in cols])


def moving_average(spark: SparkSession, folder: str, w: int = MOVING_WINDOW) -> DataFrame:
    """Mean time and mean overall score over each window of ``w`` key-value records
    in (time, overall) order."""
    recs = ingest_keyvalue_log(spark, folder).where(F.col("overall").isNotNull())
    return moving_average_of(recs, ["time_unix", "overall", "file_name", "line_no"],
                             {"mean_time": "time_unix", "mean_overall": "overall"}, w)


_STEM = "regexp_extract(file_name, '([^/]*)$', 1)"
_WS = "'^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}]+$'"

INGEST_DELIMITED_REVIEWS_SQL = f"""
WITH l AS (SELECT line_id, string_split(line, chr(9)) AS p FROM record_lines
           WHERE starts_with({_STEM}, 'tsv') AND line_no <> 1),
ok AS (SELECT * FROM l WHERE len(p) = 6
       AND regexp_matches(p[4], '^[+-]?[0-9]+$') AND try_cast(p[4] AS INTEGER) IS NOT NULL
       AND regexp_matches(p[5], '^[+-]?[0-9]+$') AND try_cast(p[5] AS INTEGER) IS NOT NULL
       AND regexp_matches(p[6], '^[+-]?[0-9]+$') AND try_cast(p[6] AS INTEGER) IS NOT NULL)
SELECT line_id, p[1] AS customer_id, p[2] AS product_id, p[3] AS product_title,
       p[4]::INTEGER AS star_rating, p[5]::INTEGER AS helpful_votes, p[6]::INTEGER AS total_votes
FROM ok"""

_LONG = r"'^[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{2}:\d{2}:\d{2}) [+-]\d{4} (\d{4})$'"

INGEST_JSON_REVIEWS_SQL = f"""
WITH l AS (SELECT line_id, line FROM record_lines WHERE starts_with({_STEM}, 'json')),
ok AS (SELECT * FROM l WHERE json_valid(line) AND trim(line) <> '' AND json_type(line) = 'OBJECT'
       AND coalesce(json_type(line, '$.rating') IN ('NULL', 'BIGINT', 'UBIGINT')
                    AND coalesce(try_cast(json_extract(line, '$.rating') AS INTEGER) IS NOT NULL
                                 OR json_type(line, '$.rating') = 'NULL', false), true)),
f AS (SELECT line_id, json_extract_string(line, '$.user_id') AS user_id,
             json_extract_string(line, '$.book_id') AS item_id,
             try_cast(json_extract(line, '$.rating') AS INTEGER) AS rating,
             json_extract_string(line, '$.review_text') AS review_text,
             json_extract_string(line, '$.date_added') AS date_added FROM ok)
SELECT line_id, user_id, item_id, rating, review_text, date_added,
       CASE WHEN regexp_matches(trim(date_added), {_LONG}) THEN try_strptime(
         regexp_extract(trim(date_added), {_LONG}, 4) || ' ' || regexp_extract(trim(date_added), {_LONG}, 1) || ' ' ||
         lpad(regexp_extract(trim(date_added), {_LONG}, 2), 2, '0') || ' ' || regexp_extract(trim(date_added), {_LONG}, 3),
         '%Y %b %d %H:%M:%S') END AS added_at
FROM f"""

INGEST_KEYVALUE_LOG_SQL = f"""
WITH l AS (SELECT file_name, line_no, line FROM record_lines WHERE starts_with({_STEM}, 'kv')),
t AS (SELECT *, starts_with(line, 'review/time:') AS is_rec, starts_with(line, 'review/overall:') AS is_val,
             CASE WHEN starts_with(line, 'review/time:') THEN regexp_replace(substr(line, 13), {_WS}, '', 'g')
                  WHEN starts_with(line, 'review/overall:') THEN regexp_replace(substr(line, 16), {_WS}, '', 'g')
             END AS v FROM l),
c AS (SELECT *, sum(is_rec::INT) OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS seg
      FROM t WHERE is_rec OR is_val),
r AS (SELECT file_name, line_no, v::BIGINT AS time_unix, seg - 1 AS seg FROM c
      WHERE is_rec AND regexp_matches(v, '^[+-]?[0-9]+$')),
o AS (SELECT file_name, seg, arg_max(v, line_no) AS v FROM c WHERE is_val GROUP BY file_name, seg)
SELECT r.file_name, r.line_no, r.time_unix,
       CASE WHEN regexp_matches(o.v, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN o.v::DOUBLE END
         AS overall
FROM r LEFT JOIN o USING (file_name, seg)"""

INGEST_PAIR_FILES_SQL = f"""
WITH p AS (SELECT file_name, line_no, line FROM record_lines WHERE starts_with({_STEM}, 'pairs') AND line_no <> 1),
h AS (SELECT file_name, line_no, string_split(line, '-') AS parts FROM record_lines
      WHERE starts_with({_STEM}, 'hyphen')),
pp AS (SELECT file_name, line_no,
              CASE WHEN position(',' IN line) > 0 THEN regexp_replace(split_part(line, ',', 1), {_WS}, '', 'g') END AS user_id,
              CASE WHEN position(',' IN line) > 0 THEN regexp_replace(substr(line, position(',' IN line) + 1), {_WS}, '', 'g') END AS item_id,
              NULL::VARCHAR AS o, 2 AS nf FROM p),
hh AS (SELECT file_name, line_no, regexp_replace(parts[1], {_WS}, '', 'g') AS user_id,
              regexp_replace(parts[2], {_WS}, '', 'g') AS item_id,
              regexp_replace(parts[3], {_WS}, '', 'g') AS o, len(parts) AS nf FROM h),
b AS (SELECT * FROM pp UNION ALL SELECT * FROM hh)
SELECT file_name, line_no, user_id, item_id, o::INTEGER AS out_of FROM b
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND user_id <> '' AND item_id <> '' AND nf <= 3
  AND (o IS NULL OR (regexp_matches(o, '^[+-]?[0-9]+$') AND try_cast(o AS INTEGER) IS NOT NULL))"""


MOVING_AVERAGE_SQL = "WITH kvrows AS (" + INGEST_KEYVALUE_LOG_SQL + """),
s AS (SELECT * FROM kvrows WHERE overall IS NOT NULL),
n AS (SELECT least(10000, count(*)) AS w FROM s),
r AS (SELECT row_number() OVER (ORDER BY time_unix, overall, file_name, line_no) AS pos,
             time_unix, overall FROM s),
c AS (SELECT pos, sum(time_unix) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS st,
             sum(overall) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS so FROM r)
SELECT c.pos AS end_pos, (c.st - coalesce(l.st, 0)) / n.w AS mean_time, (c.so - coalesce(l.so, 0)) / n.w AS mean_overall
FROM c CROSS JOIN n LEFT JOIN c l ON l.pos = c.pos - n.w
WHERE c.pos >= n.w"""
