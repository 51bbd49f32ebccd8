"""Shards that each hold the same mixture of sources, of equal row counts.

Rows of a source are ranked in a seeded random order.  Sorting all rows by their fractional
rank interleaves the sources in proportion everywhere, so equal cuts of that order match the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import materialize
from ratewise.tables import read_table

ROWS_PER_RANGE = 20_000


def _rank(rows: DataFrame, group: list[str], place: Column, ranges: int, order: list) -> DataFrame:
    """Number rows from 0 within each group, in ``order``; ``place`` (0 to 1) must rise with that order.

    A group is numbered in ranges of bounded size, each after the counted rows of those before.
    """
    rows = rows.withColumn("range", F.least(F.floor(place * ranges), F.lit(ranges - 1)))
    counts = rows.groupBy(*group, "range").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy(*group).orderBy("range")) - F.col("n")).drop("n")
    within = F.row_number().over(Window.partitionBy(*group, "range").orderBy(*order))
    a, b, same = rows.withColumn("rank", within).alias("a"), before.alias("b"), F.lit(True)
    for name in (*group, "range"):
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    return a.join(b, same).select(*(f"a.{c}" for c in rows.columns if c != "range"), (F.col("rank") + F.col("before") - 1).alias("rank"))


def stratified_shards(rows: DataFrame, shards: int, key: list[str], source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0, gapless) to narrow rows; shard sizes differ by at most one.

    Every shard holds each source in proportion, within a row or two.  ``key`` names the columns that the seeded order depends on; rows equal
    in them are interchangeable.  A null source is a source of its own.  An empty table gives an empty result.
    """
    names = rows.columns
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), *key))
    total = rows.count()
    ranges = max(1, -(-total // ROWS_PER_RANGE))
    unit = lambda x: F.shiftrightunsigned(x, 11) / F.lit(float(1 << 53))
    order = [F.shiftrightunsigned("draw", 11), "draw", *key]
    ranked = _rank(rows, [source], unit(F.col("draw")), ranges, order)
    sizes = rows.groupBy(F.col(source).alias("of")).agg(F.count("*").alias("source_rows"))
    # The start differs by source, so that many small sources do not all fall in one place.
    ranked = (ranked.join(sizes, ranked[source].eqNullSafe(sizes["of"])).drop("of")
              .withColumn("fraction", (F.col("rank") + unit(F.xxhash64(F.lit(seed), source))) / F.col("source_rows")).drop("rank"))
    placed = _rank(ranked, [], F.col("fraction"), ranges, ["fraction", F.xxhash64(source), "draw", *key])
    shard = F.expr(f"cast(rank * {shards} div {max(total, 1)} as int)")
    return placed.withColumn("shard", shard).withColumn(
        "slot", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}")).select(*names, "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of the same source mixture, row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    placed = stratified_shards(rows, 40, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
