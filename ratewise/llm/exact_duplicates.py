"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so each arriving batch meets it in a
sort-merge join that does not shuffle the index.  Digests it lacks are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import join_keys, materialize
from ratewise.session import scratch_path
from ratewise.tables import read_table

BUCKETS = 32


def text_digest(text: str) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """The digests seen so far and the id that stays for each, in a folder that outlives sessions."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = BUCKETS):
        self.spark, self.buckets, self.name = spark, buckets, f"digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.name} (digest STRING, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows of digest and id, one file for each bucket."""
        (rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)

    def add_batch(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Decide which rows of a batch stay, and remember their digests.

        A text in the index drops all its rows here.  Otherwise the row with the least id stays: one row even
        if id and text are repeated, and a null id only if there is no other.  Returns one row per input row: the id,
        ``digest``, ``keep_id`` (id of the row that stays, from this batch or an earlier one),
        ``group_size`` (equal texts in the batch) and ``kept``.  Other columns are ignored.
        """
        rows = materialize(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
                           .withColumn("row", F.monotonically_increasing_id()), "digests")
        first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
        groups = materialize(rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")), "groups")
        fresh = materialize(groups.hint("merge").join(self.table(), "digest", "left_anti")
                            .select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("row")), "fresh")
        self.append(fresh)
        stays = (groups.select("digest", "group_size").hint("merge").join(self.table(), "digest")
                 .join(fresh.select("digest", F.col("row").alias("kept_row")), "digest", "left"))
        stays = materialize(stays, "stays")
        return rows.join(stays, "digest").select(
            F.col("id").alias(id_col), "digest", "keep_id", "group_size",
            F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a batch that stay, with all their columns.

    Only the narrow decisions are joined back.  Rows that repeat both id and text are reduced to one.
    """
    decided = (index.add_batch(docs, id_col, text_col).groupBy(F.col(id_col).alias("judged_id"), F.col("digest").alias("judged_digest"))
               .agg(F.max("kept").alias("kept"), F.count("*").alias("judged_rows")))
    gone = materialize(decided.where("not kept or judged_rows > 1"), "dropped")
    same = docs[id_col].eqNullSafe(gone["judged_id"]) & (text_digest(text_col) == gone["judged_digest"])
    stay = join_keys(docs, gone, same, "left_anti")
    repeated = gone.where("kept")
    if repeated.isEmpty():
        return stay
    again = join_keys(docs, repeated, same, "left_semi").withColumn("judged_digest", text_digest(text_col))
    return stay.union(again.dropDuplicates([id_col, "judged_digest"]).drop("judged_digest"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of equal text, white space aside, and mark the one of least id in each group."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    found = index.add_batch(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
