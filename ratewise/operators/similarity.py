"""Similarity of entities through the keys they share, without a table of all pairs.

Two items are alike when the same members have both, two members when they rated the same items.  A key with d entities
makes d^2 pairs of them, so a join on the key writes far more rows than it reads.  Here entities are numbered and dealt into
blocks.  Each block gets, for every key of its entities, the key's whole list of numbers.  A key's list travels once to a block,
however many of the block's entities it holds, so there are only a few blocks for each core, and their number doesn't grow with the
rows.  Lists hold only what differs from key to key; what is known of an entity travels once to each block.  The pairs are then
counted inside the block, a bounded number at a time.  An entity with many pairs adds them up in an array with a place for every entity;
those of the others are sorted.  Only what is made of them leaves it: the nearest entities, or a score of an asked pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import entity_join
from ratewise.operators.ranking import broadcast_if_small, with_global_position
from ratewise.tables import written

RANK_DIGITS = 9
PART_LINKS = 500_000
BLOCKS_PER_CORE = 4
ROWS_AT_ONCE = 50_000
PAIRS_AT_ONCE = 2_000_000
PLACES_PER_PAIR = 50  # adding up in an array pays for entities with at least one pair for so many places


@dataclass
class Common:
    """Pairs of entities (a, b) in that order: number of shared keys, sums over these of both values' product and of their
    squares, and the weight of either entity."""

    a: np.ndarray
    b: np.ndarray
    n: np.ndarray
    dot: np.ndarray
    squares_a: np.ndarray
    squares_b: np.ndarray
    weight_a: np.ndarray
    weight_b: np.ndarray

    def take(self, chosen) -> Common:
        return Common(*(getattr(self, f.name)[chosen] for f in fields(self)))


def jaccard(pairs: Common) -> np.ndarray:
    """Shared keys by all keys of both; weights are numbers of keys."""
    return pairs.n / (pairs.weight_a + pairs.weight_b - pairs.n)


def cosine(pairs: Common) -> np.ndarray:
    """Cosine of the entities' values; weights are their norms, and a norm of 0 gives 0."""
    size = pairs.weight_a * pairs.weight_b
    return np.divide(pairs.dot, size, out=np.zeros(len(size)), where=size > 0)


SUMS = {jaccard: 0, cosine: 1}  # how many of the three sums over values a similarity needs, by default all


def degrees(rows: DataFrame, member: str) -> DataFrame:
    return rows.groupBy(member).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def norms(rows: DataFrame, member: str, value: str) -> DataFrame:
    return rows.groupBy(member).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("weight"))


@dataclass
class Links:
    """Entities of keys, with numbers for the entities in the order of their names."""

    rows: DataFrame   # key, code, value
    codes: DataFrame  # name, code, weight
    size: int
    blocks: int
    parts: int        # in which keys are dealt
    valued: bool      # false if every value is 1

    def named(self, df: DataFrame, code: str, name: str) -> DataFrame:
        """Replace the number ``code`` by the entity's name."""
        names = broadcast_if_small(self.codes.select(F.col("code").alias(code), F.col("name").alias(name)))
        return df.join(names, code).drop(code)


def number_links(rows: DataFrame, key: str, member: str, value: str | None = None, weights: DataFrame | None = None) -> Links:
    """Number the entities ``member`` of ``rows``, which are unique on (key, member).

    ``weights`` (member, weight) holds what a similarity needs to know of each entity, by default its number of keys.
    """
    spark = rows.sparkSession
    links = written(rows.select(F.col(key).alias("key"), F.col(member).alias("name"), (F.col(value).cast("double") if value else F.lit(1.0)).alias("value")), "links")
    weights = degrees(links, "name") if weights is None else weights.select(F.col(member).alias("name"), "weight")
    codes = written(with_global_position(weights.where("name is not null"), ["name"], "code"), "codes")
    coded = entity_join(links.where("key is not null"), codes.select("name", "code"), "name", "inner").select("key", "code", "value")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = min(partitions, BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return Links(coded, codes.select("name", "code", "weight"), codes.count(), blocks, max(partitions, -(-links.count() // PART_LINKS)), value is not None)


_LISTS = {"own": ["code", "value", "asked"], "all": ["code", "value"]}
_TYPES = {"code": pa.int32(), "value": pa.float64(), "asked": pa.bool_(), "length": pa.int32()}
_PACKED = pa.schema([("block", pa.int32()), ("key", pa.list_(pa.string())),
                     *((f"{side}_{c}", pa.list_(_TYPES[c])) for side, columns in _LISTS.items() for c in ("length", *columns))])
_PACKED_SQL = ("block int, key array<string>, own_length array<int>, own_code array<int>, own_value array<double>, own_asked array<boolean>, "
               "all_length array<int>, all_code array<int>, all_value array<double>")


def _dealt(links: Links, wanted: DataFrame | None, asked: DataFrame | None) -> DataFrame:
    """A row per block and part of the keys: for each key of the block's own entities, these and all of the key's entities.

    The lists of several keys lie one after the other, with their lengths.  Only keys with asked entities are named.
    """
    blocks, valued = links.blocks, links.valued
    rows = links.rows.withColumn("own", F.lit(True))
    if wanted is not None:
        rows = entity_join(links.rows, wanted.select("code").distinct().withColumn("own", F.lit(True)), "code").select(*links.rows.columns, F.coalesce("own", F.lit(False)).alias("own"))
    rows = rows.withColumn("asked", F.lit(False))
    if asked is not None:
        rows = rows.unionByName(asked.where("key is not null").select("key", "code", F.lit(0.0).alias("value"), F.lit(True).alias("own"), F.lit(True).alias("asked")))

    def pack(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        names = table["key"].chunk(0).dictionary_encode()
        key, code, value, own, asks = (x.to_numpy(zero_copy_only=False) for x in (names.indices, *(table[c].chunk(0) for c in ("code", "value", "own", "asked"))))
        order = np.lexsort((code, key))
        key, code, value, own, asks = (x[order] for x in (key, code.astype(np.int32), value, own, asks))
        own_at, all_at = np.flatnonzero(own), np.flatnonzero(~asks)
        length = np.bincount(key[all_at], minlength=len(names.dictionary))
        start = np.cumsum(length) - length
        block = code[own_at] % blocks
        by_block = own_at[np.argsort(block, kind="stable")]
        for number, mine in enumerate(np.split(by_block, np.cumsum(np.bincount(block, minlength=blocks))[:-1])):
            if not len(mine):
                continue
            keys, own_length = np.unique(key[mine], return_counts=True)
            every = all_at[_spread(start[keys], length[keys])]
            named = pc.if_else(pa.array(np.isin(keys, key[mine[asks[mine]]])), names.dictionary.take(pa.array(keys)), pa.scalar(None, pa.string()))
            lists = [named, own_length, code[mine], value[mine] if valued else [], asks[mine], length[keys], code[every], value[every] if valued else []]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, f.type.value_type))
                                                                                for x, f in zip(lists, list(_PACKED)[1:]))], schema=_PACKED)

    return rows.repartition(links.parts, "key").mapInArrow(pack, _PACKED_SQL)


def _unpacked(packed: pa.Table) -> pa.Table:
    """A row per key with its lists."""
    flat = {name: pc.list_flatten(packed[name]).combine_chunks() for name in _PACKED.names[1:]}
    columns = {"key": flat["key"]}
    for side, names in _LISTS.items():
        ends = pa.array(np.r_[0, np.cumsum(flat[f"{side}_length"].to_numpy(), dtype=np.int64)])
        columns |= {f"{side}_{c}": pa.LargeListArray.from_arrays(ends, flat[f"{side}_{c}"]) for c in names if c != "value" or len(flat[f"{side}_{c}"])}
    return pa.table(columns)


def _in_blocks(links: Links, wanted: DataFrame | None, asked: DataFrame | None, run: Callable[[_Block], Iterator[dict]], schema: pa.Schema, sql: str) -> DataFrame:
    """The rows that ``run`` makes of each block."""
    blocks, size = links.blocks, links.size

    def copies(batches):
        for batch in batches:
            lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch[c]) for c in ("code", "weight")]
            for block in range(blocks if batch.num_rows else 0):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *lists], ["block", "entity", "weight"])

    def work(batches):
        weights, packed = np.zeros(size), []
        for batch in batches:
            weights[pc.list_flatten(batch["entity"]).to_numpy()] = pc.list_flatten(batch["weight"]).to_numpy()
            packed.append(batch.select(_PACKED.names).filter(pc.is_valid(batch["all_length"])))
        if not sum(batch.num_rows for batch in packed):
            return
        table, packed = _unpacked(pa.Table.from_batches(packed)), None
        held, rows = [], 0
        for columns in run(_Block(table, weights)):
            held.append(columns)
            rows += len(columns[schema.names[0]])
            if rows >= ROWS_AT_ONCE:
                yield from _table(held, schema).to_batches()
                held, rows = [], 0
        yield from _table(held, schema).to_batches()

    known = links.codes.select("code", "weight").mapInArrow(copies, "block int, entity array<long>, weight array<double>")
    return _dealt(links, wanted, asked).unionByName(known, allowMissingColumns=True).repartitionById(blocks, "block").mapInArrow(work, sql)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _pieces(lengths: np.ndarray) -> Iterator[slice]:
    """Neighbouring entries with about ``PAIRS_AT_ONCE`` pairs in all."""
    piece = np.cumsum(lengths) // PAIRS_AT_ONCE
    edges = np.r_[0, np.flatnonzero(np.diff(piece)) + 1, len(piece)]
    yield from (slice(a, b) for a, b in zip(edges[:-1], edges[1:]) if a < b)


class _Block:
    """The lists of a block as flat arrays."""

    def __init__(self, table: pa.Table, weights: np.ndarray | None = None):
        self.keys = table["key"]
        flat = lambda name: pc.list_flatten(table[name]).to_numpy()
        lengths = lambda name: pc.list_value_length(table[name]).to_numpy().astype(np.int64)
        values = lambda side, n: flat(f"{side}_value") if f"{side}_value" in table.column_names else np.broadcast_to(np.ones(1), n)
        self.code = flat("all_code")
        self.value = values("all", len(self.code))
        self.length = lengths("all_code")
        self.start = np.cumsum(self.length) - self.length
        own, row = flat("own_code"), np.repeat(np.arange(table.num_rows), lengths("own_code"))
        order, asked = np.argsort(own, kind="stable"), flat("own_asked").astype(bool)
        has, asks = order[~asked[order]], order[asked[order]]
        self.a, self.a_value, self.row = own[has].astype(np.int64), values("own", len(own))[has], row[has]
        self.asked, self.asked_row = own[asks].astype(np.int64), row[asks]
        if weights is None:
            weights = np.zeros(self.code.max(initial=-1) + 1)
            weights[self.code] = flat("all_weight")
        self.weight = weights

    def common(self, size: int, later: bool = False, sums: int = 3) -> Iterator[Common]:
        """All pairs of the block's entities, complete and sorted by b for each a; with ``later`` only those with b after a.

        Of the sums over values only the first ``sums`` are made; the others hold the number of keys.
        """
        heads = np.flatnonzero(np.r_[True, self.a[1:] != self.a[:-1]]) if len(self.a) else np.zeros(0, int)
        counts = np.diff(np.r_[heads, len(self.a)])
        many = (np.add.reduceat(self.length[self.row], heads) if len(heads) else heads) * PLACES_PER_PAIR > size
        sums = sums if (self.value != 1).any() else 0
        for head, count in zip(heads[many], counts[many]):
            yield self._added(slice(head, head + count), size, later, sums)
        yield from self._sorted(np.flatnonzero(np.repeat(~many, counts)), size, later)

    def _lists(self, column: np.ndarray, row: np.ndarray, total: int) -> np.ndarray:
        """Lists of several keys, one after the other."""
        if total < 16 * len(row):
            return column[_spread(self.start[row], self.length[row])]
        return np.concatenate([column[start:end] for start, end in zip(self.start[row], self.start[row] + self.length[row])])

    def _added(self, own: slice, size: int, later: bool, sums: int) -> Common:
        """Pairs of one entity, whose keys are at ``own``."""
        total = None
        for part in _pieces(self.length[self.row[own]]):
            row = self.row[own][part]
            n = self.length[row]
            b = self._lists(self.code, row, n.sum())
            new = [np.bincount(b, minlength=size)]
            if sums:
                x, y = np.repeat(self.a_value[own][part], n), self._lists(self.value, row, n.sum())
                new += [np.bincount(b, one * other, size) for one, other in ((x, y), (x, x), (y, y))[:sums]]
            total = new if total is None else [old + more for old, more in zip(total, new)]
        a = self.a[own.start]
        b = np.flatnonzero(total[0] != 0)
        b = b[b > a] if later else b
        n, *rest = (x[b].astype(float) for x in total)
        return Common(np.broadcast_to(a, len(b)), b, n, *rest, *[n] * (3 - len(rest)), np.broadcast_to(self.weight[a], len(b)), self.weight[b])

    def _sorted(self, own: np.ndarray, size: int, later: bool) -> Iterator[Common]:
        """Pairs of the entities at ``own``, several at a time."""
        held, own_a, own_row = None, self.a[own], self.row[own]
        for part in _pieces(self.length[own_row]):
            row = own_row[part]
            n, at = self.length[row], _spread(self.start[row], self.length[row])
            a, b, x, y = np.repeat(own_a[part], n), self.code[at].astype(np.int64), np.repeat(self.a_value[own[part]], n), self.value[at]
            new = Common(a, b, np.ones(len(at)), x * y, x * x, y * y, self.weight[a], self.weight[b])
            new = new.take(new.b > new.a) if later else new
            if held is not None:
                new = Common(*(np.r_[getattr(held, f.name), getattr(new, f.name)] for f in fields(new)))
            new = new.take(np.argsort(new.a * size + new.b, kind="stable"))
            heads = np.flatnonzero(np.r_[True, (new.a[1:] != new.a[:-1]) | (new.b[1:] != new.b[:-1])]) if len(new.a) else np.zeros(0, int)
            sums = [np.add.reduceat(x, heads) if len(heads) else x for x in (new.n, new.dot, new.squares_a, new.squares_b)]
            new = Common(new.a[heads], new.b[heads], *sums, new.weight_a[heads], new.weight_b[heads])
            last = new.a == own_a[part][-1]  # its other keys may follow
            held = new.take(last)
            yield new.take(~last)
        if held is not None:
            yield held


def _leaders(score: np.ndarray, k: int, last_first: bool) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal ones the first count, with ``last_first`` the last."""
    if len(score) <= k:
        return np.arange(len(score))
    if len(score) > 64 * k:  # k parts have a score of at least ``bound``, so lower ones are out before any is rounded
        highest = np.maximum.reduceat(score, np.arange(0, len(score), len(score) // (8 * k)))
        bound = np.partition(highest, len(highest) - k)[len(highest) - k] - 2 * 10.0 ** -RANK_DIGITS
        near = np.flatnonzero(score >= bound)
        if len(near) < len(score) // 2:
            return near[_leaders(score[near], k, last_first)]
    score = np.round(score, RANK_DIGITS)
    least = np.partition(score, len(score) - k)[len(score) - k]
    above, equal = np.flatnonzero(score > least), np.flatnonzero(score == least)
    free = k - len(above)
    return np.r_[above, equal[len(equal) - free:] if last_first else equal[:free]]


def _first_of(group: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and ranks of each group's ``k`` highest scores, equal ones by ``tie`` ascending."""
    order = np.lexsort((tie, -np.round(score, RANK_DIGITS), group))
    heads = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(heads, np.diff(np.r_[heads, len(order)])) + 1
    return order[rank <= k], rank[rank <= k]


def _table(columns: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.table({f.name: pa.concat_arrays([pa.array(c[f.name], f.type) for c in columns] or [pa.array([], f.type)]) for f in schema}, schema)


def nearest(links: Links, similarity: Callable[[Common], np.ndarray], k: int, wanted: DataFrame | None = None,
            itself: bool = False, last_first: bool = False, above: float | None = 0.0) -> DataFrame:
    """(a, b, sim, rank): the ``k`` entities most similar to each entity, or to each ``name`` of ``wanted``.

    Only similarities greater than ``above`` count, all if it is null.  Of equal ones the first name wins, with ``last_first`` the last.
    """
    size = links.size
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("sim", pa.float64()), ("rank", pa.int32())])

    def run(block: _Block) -> Iterator[dict]:
        for pairs in block.common(size, sums=SUMS.get(similarity, 3)):
            sim = similarity(pairs)
            kept = np.flatnonzero((True if itself else pairs.a != pairs.b) & (sim == sim if above is None else sim > above))
            if len(kept) and pairs.a[0] == pairs.a[-1]:
                kept = kept[_leaders(sim[kept], k, last_first)]
            at, rank = _first_of(pairs.a[kept], sim[kept], -pairs.b[kept] if last_first else pairs.b[kept], k)
            yield {"a": pairs.a[kept[at]], "b": pairs.b[kept[at]], "sim": sim[kept[at]], "rank": rank}

    if wanted is not None:
        wanted = links.codes.join(wanted.select("name").distinct(), "name")
    found = _in_blocks(links, wanted, None, run, schema, "a long, b long, sim double, rank int")
    return links.named(links.named(found.withColumnsRenamed({"a": "_a", "b": "_b"}), "_a", "a"), "_b", "b").select("a", "b", "sim", "rank")


def all_pairs(links: Links, similarity: Callable[[Common], np.ndarray]) -> DataFrame:
    """(a, b, n_common, sim) for all entities a < b that share a key."""
    size = links.size
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n_common", pa.int64()), ("sim", pa.float64())])

    def run(block: _Block) -> Iterator[dict]:
        for pairs in block.common(size, True, SUMS.get(similarity, 3)):
            yield {"a": pairs.a, "b": pairs.b, "n_common": pairs.n.astype(np.int64), "sim": similarity(pairs)}

    found = _in_blocks(links, None, None, run, schema, "a long, b long, n_common long, sim double")
    return links.named(links.named(found.withColumnsRenamed({"a": "_a", "b": "_b"}), "_a", "a"), "_b", "b").select("a", "b", "n_common", "sim")


def score_by_history(links: Links, asked: DataFrame, similarity: Callable[[Common], np.ndarray], k: int | None = None) -> DataFrame:
    """(key, name, top, total, weighted, n): how similar each asked entity is to the other entities of its key.

    ``top`` is the greatest similarity, ``total`` their sum, ``weighted`` the sum of similarity times value, ``n`` their number.
    With ``k`` only the ``k`` greatest ones above 0 count.  Asked pairs without any similar entity may be missing.
    """
    size = links.size
    schema = pa.schema([("key", pa.string()), ("code", pa.int64()), ("top", pa.float64()), ("total", pa.float64()), ("weighted", pa.float64()), ("n", pa.int64())])

    def run(block: _Block) -> Iterator[dict]:
        places = np.full(size, -1)  # of the pairs of a single entity
        for pairs in block.common(size, sums=SUMS.get(similarity, 3)):
            if not len(pairs.a):
                continue
            single = pairs.a[0] == pairs.a[-1]
            span = slice(*np.searchsorted(block.asked, [pairs.a[0], pairs.a[-1] + 1]))
            here = slice(None) if single else np.isin(block.asked[span], pairs.a)
            codes, rows = block.asked[span][here], block.asked_row[span][here]
            if not len(codes):
                continue
            sim = similarity(pairs)
            if single:
                places[pairs.b] = np.arange(len(pairs.b))
            else:
                known = pairs.a * size + pairs.b
            for part in _pieces(block.length[rows]):
                code, row = codes[part], rows[part]
                n, at = block.length[row], _spread(block.start[row], block.length[row])
                pair, a, b = np.repeat(np.arange(len(row)), n), np.repeat(code, n), block.code[at]
                if single:
                    place = places[b]
                    hit = (place >= 0) & (a != b)
                else:
                    place = np.minimum(np.searchsorted(known, a * size + b), len(known) - 1)
                    hit = (known[place] == a * size + b) & (a != b)
                pair, s, value, b = pair[hit], sim[place[hit]], block.value[at[hit]], b[hit]
                if k is not None:
                    kept = np.flatnonzero(s > 0)
                    kept = kept[_first_of(pair[kept], s[kept], b[kept], k)[0]]
                    pair, s, value = pair[kept], s[kept], value[kept]
                top = np.full(len(row), -np.inf)
                np.maximum.at(top, pair, s)
                count = np.bincount(pair, minlength=len(row))
                some = np.flatnonzero(count)
                yield {"key": block.keys.take(pa.array(row[some])).combine_chunks(), "code": code[some], "top": top[some], "n": count[some],
                       "total": np.bincount(pair, s, len(row))[some], "weighted": np.bincount(pair, s * value, len(row))[some]}
            if single:
                places[pairs.b] = -1

    asked = asked.distinct().join(broadcast_if_small(links.codes.select("name", "code")), "name").select("key", "code")
    found = _in_blocks(links, asked, asked, run, schema, "key string, code long, top double, total double, weighted double, n long")
    return links.named(found, "code", "name")
