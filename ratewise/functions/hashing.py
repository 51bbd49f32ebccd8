"""Seeded, partition-independent hashing of row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(*keys: Column | str, seed: int | str = 42) -> Column:
    """Integer value of the first 15 hex digits of md5(seed ':' key1 ':' key2 ...).

    The value depends only on the key, never on row order or partitioning, so a
    split or a shuffle decided by it is identical on every run and every cluster.
    15 hex digits are 60 bits and always fit a signed bigint.
    """
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
