"""Loading the review-site tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.session import scratch_path

TABLES = (
    "reviews", "tastings", "catalog", "members", "requests", "record_lines",
    "trade_pages", "friend_edges", "play_log", "lexicon", "genre_rules",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table below the checkpoint folder and read it back.

    It is computed once, its lineage ends there, and the re-read plan carries no size estimates of the plan that
    produced it, so these can't compound over many rounds.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
