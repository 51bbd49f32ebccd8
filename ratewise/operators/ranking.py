"""Global positions, exact quantiles and checked broadcasts without single-task windows.

A window with no partition key moves a whole table into one task.  These helpers
range-partition on the full sort key instead, number rows inside each range
partition, and add per-partition offsets computed from a table with one row per
partition.  A hot group therefore spreads over as many partitions as its size
needs, and every step stays in the JVM.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
POSITION_BLOCK = 1 << 20


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "pos",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (append key columns to break ties) so that the
    positions are the same on every run, including after a lost executor recomputes
    a partition.
    """
    n = partitions or _default_partitions(df)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_rw_mid", F.monotonically_increasing_id())
                .withColumn("_rw_part", F.shiftright("_rw_mid", _LOCAL_BITS))
                .withColumn("_rw_local", F.col("_rw_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
                .persist(StorageLevel.MEMORY_AND_DISK))
    # Persisted so that the per-partition counts and the row numbers are read from
    # the same blocks; a lost block is rebuilt from the same range shuffle, hence
    # the same rows in the same (total) order.
    counts = ranged.groupBy("_rw_part").agg(F.count(F.lit(1)).alias("_rw_cnt"))
    # One row per partition: a tiny table, so the unpartitioned window is harmless.
    offsets = counts.select(
        "_rw_part",
        F.coalesce(F.sum("_rw_cnt").over(
            Window.orderBy("_rw_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_rw_offset"))
    return (ranged.join(F.broadcast(offsets), "_rw_part")
                  .withColumn(name, F.col("_rw_offset") + F.col("_rw_local"))
                  .drop("_rw_mid", "_rw_part", "_rw_local", "_rw_offset"))


def with_group_position(df: DataFrame, groups: list[str], order: list[Column | str],
                        name: str = "gpos", size_name: str | None = None) -> DataFrame:
    """0-based position of each row inside its group, ordered by ``order``.

    Unlike ``row_number`` over ``Window.partitionBy(groups)``, a group holding a
    third of all rows is split across many tasks.
    """
    if not groups:
        out = with_global_position(df, order, name)
        if size_name:
            out = out.withColumn(size_name, F.lit(df.count()))
        return out
    # Rows meet the start of their group by (block of positions, group), so that no task gets a whole hot group.
    # The group is compared as a struct, in which nulls are equal.
    positioned = (with_global_position(df, [*groups, *order], "_rw_gp")
                  .withColumn("_rw_at", F.struct(F.floor(F.col("_rw_gp") / POSITION_BLOCK).alias("block"), F.struct(*groups).alias("group"))))
    blocks = positioned.groupBy("_rw_at").agg(F.min("_rw_gp").alias("_rw_first"), F.count(F.lit(1)).alias("_rw_rows"))
    whole = blocks.groupBy(F.col("_rw_at.group").alias("_rw_group")).agg(F.min("_rw_first").alias("_rw_start"), F.sum("_rw_rows").alias("_rw_n"))
    starts = blocks.join(whole, F.col("_rw_at.group") == F.col("_rw_group")).select("_rw_at", "_rw_start", "_rw_n")
    out = positioned.join(starts, "_rw_at").withColumn(name, F.col("_rw_gp") - F.col("_rw_start"))
    if size_name:
        out = out.withColumnRenamed("_rw_n", size_name)
    return out.drop("_rw_at", "_rw_gp", "_rw_start", "_rw_n")


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                    prob_name: str = "p", out_name: str = "quantile") -> DataFrame:
    """Linearly interpolated quantiles (position p*(n-1) of the sorted values) per group.

    Rows with a null value are ignored.  Returns ``groups + [p, quantile, n]``.
    Exact: equal values are counted first, so that a value which most rows hold is one row of
    the sort, and running sums of the counts tell which values stand at the wanted positions.
    """
    counts = (df.select(*groups, F.col(value).alias("_rw_v")).where(F.col("_rw_v").isNotNull())
                .groupBy(*groups, "_rw_v").agg(F.count(F.lit(1)).alias("_rw_c")))
    summed = (running_sum(counts, [*groups, "_rw_v"], "_rw_c", "_rw_end")
              .withColumn("_rw_group", F.struct(F.lit(0).alias("all"), *groups)))
    whole = summed.groupBy("_rw_group").agg(F.min(F.col("_rw_end") - F.col("_rw_c")).alias("_rw_start"), F.sum("_rw_c").alias("n"))
    end = F.col("_rw_end") - F.col("_rw_start")
    wanted = F.filter(F.array(*[F.lit(float(p)) for p in probs]), lambda p: (F.floor(p * (F.col("n") - 1)) < end)
                      & (F.ceil(p * (F.col("n") - 1)) >= end - F.col("_rw_c")))
    around = (summed.join(whole, "_rw_group").select(*groups, "_rw_v", "n", F.explode(wanted).alias(prob_name))
              .groupBy(*groups, prob_name, "n").agg(F.min("_rw_v").alias("_rw_lo"), F.max("_rw_v").alias("_rw_hi")))
    h = F.col(prob_name) * (F.col("n") - 1)
    q = F.col("_rw_lo") + (F.col("_rw_hi") - F.col("_rw_lo")) * (h - F.floor(h))
    return around.select(*groups, prob_name, q.alias(out_name), "n")


BROADCAST_BYTES = 64 << 20


def _value_bytes(field: T.StructField) -> Column:
    """Size of a column's value: measured for text and arrays, assumed for the rest."""
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, T.ArrayType):
        return 8 * F.greatest(F.size(field.name), F.lit(0)) + 16
    fixed = isinstance(field.dataType, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType))
    return F.lit(8 if fixed else 1024)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its values are measured to fit in ``max_bytes``.

    The size is one partial sum per task, whatever the number of rows.  Larger tables stay as they are
    and join by shuffle, where adaptive skew handling splits hot keys.
    """
    width = sum((_value_bytes(f) for f in df.schema.fields), F.lit(16))
    size = df.select(width.cast("long").alias("_rw_bytes")).agg(F.sum("_rw_bytes")).first()[0] or 0
    return F.broadcast(df) if size <= (BROADCAST_BYTES if max_bytes is None else max_bytes) else df


def scalar(df: DataFrame, column: str | None = None):
    """Collect the single value of a one-row aggregate (a bounded driver-side result)."""
    row = df.first()
    if row is None:
        return None
    return row[column] if column else row[0]


def running_sum(df: DataFrame, order: str | list[str], value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` in the total order of the columns ``order``.

    Rows are range-partitioned on them; each partition sums locally and adds the
    total of all earlier partitions from a one-row-per-partition table.
    """
    n = partitions or _default_partitions(df)
    order = [order] if isinstance(order, str) else order
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_rs_part", F.spark_partition_id())
                .persist(StorageLevel.MEMORY_AND_DISK))
    local = Window.partitionBy("_rs_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn("_rs_local", F.sum(value).over(local))
    totals = ranged.groupBy("_rs_part").agg(F.sum(value).alias("_rs_tot"))
    offsets = totals.select(
        "_rs_part",
        F.coalesce(F.sum("_rs_tot").over(
            Window.orderBy("_rs_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_rs_off"))
    return (with_local.join(F.broadcast(offsets), "_rs_part")
                      .withColumn(name, F.col("_rs_off") + F.col("_rs_local"))
                      .drop("_rs_part", "_rs_local", "_rs_off"))
