"""Mix sources to target weights by balanced sampling with the cube method.

A source whose target is r times its size takes every document floor(r) times, and once more
with the remaining probability.  The draws are balanced: in each block of documents the vector
of probabilities moves within the null space of two constraints, total words and number of documents,
until at most two documents are undecided.  These meet those of other blocks, and so on, until two
remain for the source; only they are rounded freely.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import materialize
from ratewise.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_ROWS = 5_000
EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Share the total size among sources by weight, at most ``most`` times a source's own.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Weights repeat over the sources in order of name,
    null last.  What a full source leaves is shared again, which ends at one common level
    of target per weight for all that are not full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*map(F.lit, map(float, weights)))
    rows = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    full = F.sum("limit").over(by_level) - F.col("limit")
    left = F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - full) / left)
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return rows.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, draws: Iterator[float]) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and their size-weighted sum stay as they are.

    Three undecided rows have one direction that keeps both sums; a step along it decides at least one.
    At most two rows stay undecided.
    """
    p, s = chance.tolist(), size.tolist()
    held: list[int] = []
    for new in range(len(p)):
        if p[new] <= EDGE or p[new] >= 1 - EDGE:
            continue
        held.append(new)
        if len(held) < 3:
            continue
        i, j, k = held
        move = (float(s[k] - s[j]), float(s[i] - s[k]), float(s[j] - s[i]))
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - p[x]) / m if m > 0 else -p[x] / m for x, m in zip(held, move) if m)
        down = min(p[x] / m if m > 0 else (p[x] - 1) / m for x, m in zip(held, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        for x, m in zip(held, move):
            p[x] += step * m
        held = [x for x in held if EDGE < p[x] < 1 - EDGE]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last undecided rows so that the words taken come nearest their expectation."""
    open_rows = np.flatnonzero((chance > EDGE) & (chance < 1 - EDGE))
    want = float(chance[open_rows] @ size[open_rows])
    best = min(itertools.product((0.0, 1.0), repeat=len(open_rows)), key=lambda x: abs(float(np.dot(x, size[open_rows])) - want))
    chance = chance.copy()
    chance[open_rows] = best
    return chance


def _decide(seed: int, turn: int):
    def decide(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["draw", "size", "row"], ignore_index=True)
        random = np.random.Generator(np.random.Philox(key=[seed * 1000 + turn, int(block["draw"].iloc[0]) & (1 << 63) - 1])).random(len(block))
        chance = fly(block["chance"].to_numpy(), block["size"].to_numpy(), iter(random))
        if block["blocks"].iloc[0] == 1:
            chance = land(chance, block["size"].to_numpy())
        return block.assign(chance=chance)[["row", "source", "size", "draw", "chance"]]
    return decide


def balanced_copies(rows: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``id``, ``source`` and ``size``.

    Copies times size sums to nearly the target of each source.  The draw depends only on the seed and the
    rows.  A null source is a source of its own; rows of size 0 are drawn like others and add nothing.  Repeated
    rows are drawn separately.  An empty table gives an empty result.
    """
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("draw", F.xxhash64(F.lit(seed), "id", "size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, most).withColumnRenamed("source", "of"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = rows.join(targets, rows["source"].eqNullSafe(targets["of"])).drop("of").withColumn("rate", rate)
    waiting = rated.select("row", "source", "size", "draw", (F.col("rate") - F.floor("rate")).alias("chance")).where(f"chance > {EDGE} and chance < {1 - EDGE}")
    drawn, turn = None, 0
    while True:
        blocks = waiting.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        dealt = waiting.join(blocks, waiting["source"].eqNullSafe(blocks["of"])).drop("of")
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(turn)), "blocks"))
        moved = materialize(dealt.groupBy("source", "block").applyInPandas(
            _decide(seed, turn), "row long, source string, size long, draw long, chance double"), "moved")
        once = moved.where(f"chance >= {1 - EDGE}").select("row")
        drawn = once if drawn is None else drawn.union(once)
        waiting, turn = moved.where(f"chance > {EDGE} and chance < {1 - EDGE}"), turn + 1
        if waiting.isEmpty():
            break
    copies = (F.floor(F.col("rate") + EDGE) + F.coalesce("once", F.lit(0))).cast("int")
    return (rated.join(drawn.withColumn("once", F.lit(1)), "row", "left")
            .select("id", "source", "size", "source_size", "target", copies.alias("copies")))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The id, source and number of words of every document; null text has none."""
    count = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), count.cast("long").alias("size"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources at weights 5, 2, 1 takes from every document."""
    mixed = balanced_copies(document_sizes(read_table(spark, folder, "documents")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
