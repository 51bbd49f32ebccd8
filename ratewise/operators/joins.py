"""Joins of a large interaction table to per-entity tables, safe under key skew.

One item can hold a tenth of the review log, so a plain shuffle join sends all its
rows to one task.  ``entity_join`` broadcasts the entity table when its size is
proven small; otherwise it salts the hot keys: rows of a hot key are spread over
``salts`` buckets by a row hash, and the matching entity row is copied into every
bucket.  The hot-key list holds at most ``rows / hot_threshold`` keys, so its
broadcast is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ranking import broadcast_if_small

DEFAULT_HOT_THRESHOLD = 1_000_000
DEFAULT_SALTS = 64


def hot_keys(df: DataFrame, keys: list[str], threshold: int = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Keys holding more than ``threshold`` rows (a partial aggregate, then a filter)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ej_n"))
              .where(F.col("_ej_n") > threshold).select(*keys))


def entity_join(big: DataFrame, entity: DataFrame, keys: str | list[str], how: str = "left",
                max_broadcast_bytes: int | None = None,
                hot_threshold: int = DEFAULT_HOT_THRESHOLD,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``big`` to ``entity`` (unique on ``keys``) without a single hot task."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    small = broadcast_if_small(entity, max_broadcast_bytes)
    if small is not entity:
        return big.join(small, keys, how)
    hot = F.broadcast(hot_keys(big, keys, hot_threshold).withColumn("_ej_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(f.name) for f in big.schema.fields if "map<" not in f.dataType.simpleString()])  # maps have no hash
    salted_big = (big.join(hot, keys, "left")
                     .withColumn("_ej_salt", F.when(F.col("_ej_hot"), F.pmod(row_hash, F.lit(salts)))
                                 .otherwise(F.lit(0)))
                     .drop("_ej_hot"))
    copies = F.when(F.col("_ej_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_entity = (entity.join(hot, keys, "left")
                           .withColumn("_ej_salt", F.explode(copies))
                           .drop("_ej_hot"))
    return salted_big.join(salted_entity, [*keys, "_ej_salt"], how).drop("_ej_salt")
