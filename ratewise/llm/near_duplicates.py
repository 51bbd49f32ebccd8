"""Near-duplicate documents: an exact Jaccard join on word shingles, as components.

Two texts whose shingle sets x and y overlap in at least ``t`` of their union share at
least ``t|x|`` shingles, so under any common order the first ``|x| - ceil(t|x|) + k``
shingles of x and as many of y (with its own size) share at least ``k``.  Each text chooses
its own ``k``: a longer prefix costs more postings but asks for more matches, which pays
where the prefix holds shingles that many documents share.

Groups of copies never expand into pairs.  Equal sets count as one node; nodes
that agree in a band of minimum hashes are first tested against one pivot of the band; the
prefix join then only looks for links between the components found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.tables import join_keys, materialize
from ratewise.llm.words import mix, shingle_sets
from ratewise.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 8, 4
SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)

# The order of shingles puts the most shared ones last.  Only so many are told apart from
# the rest; this bounds what tasks receive, and any order gives the same links.
COMMON_SHINGLES = 1 << 17
MOST_MATCHES = 8
POSTING_COST, CANDIDATE_COST = 1.0, 20.0
PAIRS_PER_CELL = 1000


def _node(own: np.ndarray) -> int:
    """64-bit name of a shingle set, as a signed long."""
    return int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))])).view(np.int64)[0])


def _count_repeated(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles that differing texts of one batch share, with the number of those texts.

    A shingle in many documents meets itself in some batch, however many batches there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {_node(own): own for own in shingle_sets(batch.column(0), size) if len(own)}
            if seen:
                tokens = np.sort(np.concatenate(list(seen.values())))
                starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
                n = np.diff(np.append(starts, len(tokens)))
                yield pa.record_batch([pa.array(tokens[starts[n > 1]].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])
    return count


def common_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most shared shingles in ascending order and their estimated document counts."""
    rows = (texts.mapInArrow(_count_repeated(size), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
            .where("n > 4").orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).toPandas())
    tokens, counts = rows["token"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.float64)
    order = np.argsort(tokens)
    return tokens[order], counts[order]


def text_counts(own: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimated number of texts that hold each shingle, 0 for those that few share."""
    if not len(common):
        return np.zeros(len(own))
    place = np.minimum(np.searchsorted(common, own), len(common) - 1)
    return np.where(common[place] == own, counts[place], 0.0)


def choose_prefix(own: np.ndarray, often: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A set's prefix in the common order, and the matches it asks for.

    With ``k`` matches asked for, postings of total frequency f give at most f / k candidates.  The
    cost is that of partners of the same size, which meet in a shorter part of the prefix.
    """
    shared = -(-percent * len(own) // 100)
    shortest = len(own) - shared + 1
    if often.any():
        order = np.argsort(often, kind="stable")
        own, often = own[order], often[order]
        k = np.arange(1, min(MOST_MATCHES, shared) + 1)
        core = len(own) + 1 + -2 * percent * len(own) // (100 + percent)
        load = np.cumsum(often)[core - 2 + k]
        need = int(np.argmin(POSTING_COST * (load + k) + CANDIDATE_COST * load / k)) + 1
        return own[:shortest - 1 + need], need
    return own[:shortest], 1


def _sketch(size: int, percent: int, common: np.ndarray, counts: np.ndarray):
    """Size and node of every text; bands and prefix only once for equal sets of a task."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            nodes, sizes, bands, prefixes, rare, needs, typical = [], [], [], [], [], [], []
            for own in shingle_sets(batch.column(1), size):
                sizes.append(len(own))
                node = _node(own) if len(own) else None
                if node is None or node in seen:
                    nodes.append(node), bands.append(None), prefixes.append(None), rare.append(None), needs.append(None), typical.append(None)
                    continue
                seen.add(node)
                least = np.array([(own * seed).min() for seed in SEEDS]).reshape(BANDS, BAND_ROWS)
                keys = mix((mix(least) * SEEDS[:BAND_ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                often = text_counts(own, common, counts)
                prefix, need = choose_prefix(own, often, percent)
                nodes.append(node), bands.append(keys.view(np.int64))
                prefixes.append(prefix.view(np.int64)), needs.append(need), typical.append(often.mean())
                rare.append(min(len(prefix), int((often == 0).sum())))
            longs = pa.list_(pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, longs),
                                   pa.array(prefixes, longs), pa.array(rare, pa.int32()), pa.array(needs, pa.int32()), pa.array(typical, pa.float64())],
                                  ["id", "row", "n_shingles", "node", "bands", "prefix", "rare", "need", "typical"])
    return sketch


def _near_first(size: int, percent: int):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = other = None
        for batch in batches:
            links = []
            for leads, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size)):
                if leads:
                    first, other = own, _node(own)
                    continue
                shared = len(np.intersect1d(own, first, assume_unique=True))
                if 100 * shared >= percent * (len(own) + len(first) - shared):
                    links.append((_node(own), other))
            yield pa.record_batch([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["node", "other"])
    return near


def _true_links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs of nodes whose whole shingle sets overlap enough.

    All texts to be compared with one ``other`` travel to its cell, where its own text comes first; many are dealt into
    several cells.  So a text is shuffled once for each of its pairs, and never along with a second one.  Texts are
    shuffled, not their sets, which take more than twice the room.
    """
    pairs = materialize(pairs, "candidates")
    cells = pairs.groupBy("other").agg(F.ceil(F.count("*") / PAIRS_PER_CELL).alias("parts"))
    dealt = pairs.join(cells, "other").select("node", "other", F.xxhash64("other", F.pmod(F.xxhash64("node"), "parts")).alias("cell"))
    ends = dealt.select("node", "cell", F.lit(False).alias("leads")).union(dealt.select("other", "cell", F.lit(True)).distinct())
    holders = (sketches.select("row", "node").join(ends.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("row").alias("holder")))
    wanted = materialize(ends.join(holders, "node").select("holder", "cell", "leads"), "wanted")
    texts = join_keys(docs.select("row", "text"), wanted, F.col("row") == F.col("holder"), "inner").select("cell", "leads", "text")
    compared = texts.repartition("cell").sortWithinPartitions("cell", F.desc("leads")).select("leads", "text")
    return materialize(compared.mapInArrow(_near_first(size, percent), "node long, other long").distinct(), "links")


# Postings are the largest rows that are shuffled, so they hold little: 48 bits of a shingle's hash, a component only where
# it isn't the node, and in one long the place (30 bits), the set's size (30 bits; a text has less than 2**31 bytes) and its need.
TOKEN_BITS, PLACE_BITS, NEED_BITS = 48, 30, 4


def _stand(n_shingles: Column, place: Column, need: Column) -> Column:
    n_shingles, place = n_shingles.cast("long"), place.cast("long")
    return F.shiftleft(n_shingles, PLACE_BITS + NEED_BITS).bitwiseOR(F.shiftleft(place, NEED_BITS)).bitwiseOR(need.cast("long"))


def _size_place_need(stand: Column) -> tuple[Column, Column, Column]:
    return (F.shiftrightunsigned(stand, PLACE_BITS + NEED_BITS), F.shiftright(stand, NEED_BITS).bitwiseAND(F.lit((1 << PLACE_BITS) - 1)),
            stand.bitwiseAND(F.lit((1 << NEED_BITS) - 1)))


def _open_postings(known: DataFrame) -> DataFrame:
    """Postings of the shingles that nodes of different components hold in their prefixes.

    Rare shingles have short groups, so that one shuffle gathers, tests and tells apart their postings.  Groups of
    common ones may be long: they are reduced before the shuffle, and there are at most ``COMMON_SHINGLES`` of them.
    """
    own, component = Window.partitionBy("token"), F.coalesce("component", "node")
    rare = (known.where("is_rare").drop("is_rare").withColumns({"least": F.min(component).over(own), "greatest": F.max(component).over(own)})
            .where("least < greatest").drop("least", "greatest").dropDuplicates(["token", "node"]))
    common = known.where("not is_rare")
    shared = common.groupBy("token").agg(F.min(component).alias("least"), F.max(component).alias("greatest")).where("least < greatest").select("token")
    common = common.join(F.broadcast(shared), "token").select(rare.columns).dropDuplicates(["token", "node"])
    return materialize(rare.union(common), "postings")


def _open_pairs(sketches: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from different components that their prefixes do not rule out.

    A pair of m and n shingles must share ``percent * (m + n) / (100 + percent)``.  Where the k-th shared
    shingle stands therefore leaves that many less k - 1 from there to the end of either set.  Edits of
    one text that are not near enough fail this: the shingles they share follow too many of their own.
    """
    known = (join_keys(sketches.where("prefix is not null"), found.where("node <> component"), "node", "left")
             .select("node", "component", "n_shingles", "need", "rare", F.posexplode("prefix").alias("place", "token"))
             .select("node", "component", F.shiftrightunsigned("token", 64 - TOKEN_BITS).alias("token"),
                     _stand(F.col("n_shingles"), F.col("place"), F.col("need")).alias("stand"), (F.col("place") < F.col("rare")).alias("is_rare")))
    postings = _open_postings(known)
    (size_a, place_a, need_a), (size_b, place_b, need_b) = (_size_place_need(F.col(f"{side}.stand")) for side in "ab")
    core = size_a - F.ceil(2 * percent * size_a / (100 + percent)) + need_a
    a, b = postings.alias("a").where(place_a < core), postings.alias("b")
    apart = F.coalesce("a.component", "a.node") != F.coalesce("b.component", "b.node")
    smaller = (size_a < size_b) | ((size_a == size_b) & (F.col("a.node") < F.col("b.node")))
    need = F.least(need_a, need_b)
    left = F.least(size_a - place_a, size_b - place_b)
    enough = (100 + percent) * (left + need - 1) >= percent * (size_a + size_b)
    return (a.join(b, (F.col("a.token") == F.col("b.token")) & apart & smaller & enough)
            .groupBy(F.col("a.node").alias("node"), F.col("b.node").alias("other"))
            .agg(F.count("*").alias("matches"), F.first(need).alias("need"))
            .where("matches >= need").select("node", "other"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  Two
    documents link when ``100 * intersection >= percent * union`` of their sets of distinct shingles;
    a text of fewer words than a shingle has one, the whole sequence.  Returns one row
    per input row: the id, ``n_shingles`` and ``component_id``, the least id reachable.

    Null, empty and blank texts have no shingles and stay alone.  Rows that repeat an id are judged
    by their own texts.  A null id is never a component's id unless no member has another.
    Other columns are ignored, whatever their names.  Sets are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    common, counts = common_shingles(docs.select("text"), shingle_words)
    sketches = materialize(docs.mapInArrow(
        _sketch(shingle_words, percent, common, counts),
        f"id {docs.schema['id'].dataType.simpleString()}, row long, n_shingles long, node long, bands array<long>, prefix array<long>, rare int, need int, typical double"), "sketches")

    banded = sketches.where("node is not null").select("node", "typical", F.explode("bands").alias("band"))
    # The pivot is the text whose shingles most others hold: edits are nearer to what they were made from than to each other.
    pivots = (banded.groupBy("band").agg(F.max(F.struct("typical", "node"))["node"].alias("other"), F.min("node").alias("a"), F.max("node").alias("b"))
              .where("a < b").select("band", "other"))
    near = _true_links(banded.join(pivots, "band").where("node <> other").select("node", "other").distinct(),
                       sketches, docs, shingle_words, percent)
    found = materialize(connected_components(near), "components")

    pairs = _open_pairs(sketches, found, percent)
    far = _true_links(pairs, sketches, docs, shingle_words, percent)
    if not far.isEmpty():
        found = materialize(connected_components(near.union(far)), "components")

    members = sketches.select("id", "n_shingles", "node").join(found, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("component"))
    first = members.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return members.join(first, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
