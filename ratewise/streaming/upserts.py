"""Keyed upsert sinks for streaming aggregates and their compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"


def keyed_batch_writer(target: str):
    """A ``foreachBatch`` function writing a batch's changed keys to ``target/updates/batch=<id>``.

    The folder of a batch is overwritten when the batch is replayed after a
    failure, so the write is idempotent per batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/updates/{BATCH_COLUMN}={batch_id}")
    return write


def latest_by_key(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The merged table: for every key, its row from the latest batch that changed it."""
    updates = spark.read.parquet(f"{target}/updates")
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, target: str, keys: list[str]) -> str:
    """Write the merged table as one snapshot folder under ``target`` and return its path.

    The snapshot is named after the newest batch it covers, so compacting twice
    over the same batches writes the same folder.
    """
    updates = spark.read.parquet(f"{target}/updates")
    last = updates.agg(F.max(BATCH_COLUMN)).first()[0]
    path = f"{target}/snapshot_{last}"
    latest_by_key(spark, target, keys).write.mode("overwrite").parquet(path)
    return path


def run_available(stream: DataFrame, target: str, checkpoint: str,
                  query_name: str | None = None) -> None:
    """Process everything available now in update mode and wait for the end.

    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    writer = (stream.writeStream.outputMode("update")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(keyed_batch_writer(target))
                    .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
