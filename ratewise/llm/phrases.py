"""Phrases whose words belong together, counted in compressed word indexes of the corpus.

The texts of each task are cut into shards.  A shard is indexed as an FM-index over word numbers, forwards and
backwards: all places of a phrase are one interval in either index, and the words next to these places, read from
one transform, give every longer phrase with its count and both its intervals.  Phrases grow by turns to the
right and to the left.  Counts of all shards are then summed.

Most phrases are rare, so a first pass only sums pairs of words by hash and marks the frequent ones in a bitmap.  The
second pass grows phrases from marked pairs alone.  A phrase can't be more frequent than its pairs, so none is missed;
unmarked phrases that the bitmap lets through are dropped by their true counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ratewise.llm.tables import materialize
from ratewise.operators.joins import entity_join
from ratewise.tables import read_table

LONGEST = 4
LEAST = 30
BEST = 2000
COVERED_PERCENT = 80
SHARD_BYTES = 4 << 20
ROWS_AT_ONCE = 100_000

# The bitmap has 16 bits for each frequent pair, within these bounds (2 ** 28 bits are 32 MB).  Above them it marks
# more pairs wrongly, which costs time and changes no result.
LEAST_BITS, MOST_BITS = 20, 28
BLOCK_BITS = 1 << 15  # bits of one binary value of Spark's bitmap functions

BREAK = b"\xff"  # never part of UTF-8
PLAIN = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Phrases of equal length: word numbers, count, and where their intervals begin forwards and backwards.

    The longest phrases have no intervals, as they don't grow.
    """

    words: list[np.ndarray]
    counts: np.ndarray
    forward: np.ndarray | None
    backward: np.ndarray | None


def transform(codes: np.ndarray, depth: int) -> np.ndarray:
    """Burrows-Wheeler transform: the word before each suffix, with suffixes sorted by their first ``depth`` words."""
    n, bits = len(codes), int(codes.max()).bit_length()
    keys, held = codes, bits
    for k in range(1, depth):
        if held + bits > 62:
            keys = np.unique(keys, return_inverse=True)[1]
            held = int(keys.max()).bit_length()
        keys, held = (keys << bits) | np.append(codes[k:], np.zeros(min(k, n), np.int64)), held + bits
    return codes[np.argsort(keys) - 1]


def neighbours(before: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each phrase with each word that a transform has before it: phrase, word, count, and its places beside smaller words.

    Word 0 is a break and is left out.
    """
    n, starts = len(before), np.cumsum(counts) - counts
    phrase = np.repeat(np.arange(len(begin)), counts)
    found = np.sort(phrase * (n + 1) + before[np.arange(len(phrase)) + (begin - starts)[phrase]])
    heads = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    phrase, word = np.divmod(found[heads], n + 1)
    kept = word > 0
    return phrase[kept], word[kept], np.diff(np.append(heads, len(found)))[kept], (heads - starts[phrase])[kept]


def enumerate_phrases(codes: np.ndarray, longest: int, alive: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[Phrases]:
    """All phrases of 1 to ``longest`` words whose neighbouring words are pairs for which ``alive`` holds.

    ``codes`` begins and ends with a break, 0.
    """
    n, sizes = len(codes), np.bincount(codes)
    begin = np.cumsum(sizes) - sizes
    # To the left, phrases grow by the words before them; to the right, by those before them in the reversed text.
    texts = {"forward": codes, "backward": codes[::-1]}
    before = {name: transform(x, longest - 1) for name, x in texts.items() if longest > 2 or name == "backward"}
    places = {name: np.sort(x * n + np.arange(n)) for name, x in before.items() if longest > 2}
    found = Phrases([np.arange(1, len(sizes))], sizes[1:], begin[1:], begin[1:])
    yield found
    for length in range(2, longest + 1):
        rightwards = length % 2 == 0
        side, other = ("backward", "forward") if rightwards else ("forward", "backward")
        own, across = getattr(found, side), getattr(found, other)
        phrase, word, counts, smaller = neighbours(before[side], own, found.counts)
        kept = alive(found.words[-1][phrase], word) if rightwards else alive(word, found.words[0][phrase])
        phrase, word, counts, smaller = phrase[kept], word[kept], counts[kept], smaller[kept]
        columns = [x[phrase] for x in found.words]
        found = Phrases([*columns, word] if rightwards else [word, *columns], counts, None, None)
        if length < longest:
            found = found._replace(**{side: np.searchsorted(places[side], word * n + own[phrase]), other: across[phrase] + smaller})
        yield found


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Language, word numbers and words of about ``limit`` bytes of text at a time; number 0 is a break."""
    texts, held = {}, 0

    def numbered():
        for lang, own in sorted(texts.items()):
            data = BREAK.join([b"", *own, b""]).translate(PLAIN).replace(BREAK, b" \xff ")
            words = pa.array(data.split(), pa.binary()).dictionary_encode()
            yield lang, words.indices.to_numpy().astype(np.int64), words.dictionary

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
            held += len(text)
            if held >= limit:
                yield from numbered()
                texts, held = {}, 0
    yield from numbered()


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    """Hash of each word of a language."""
    seed = xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxh3_64_intdigest(word, seed) for word in words.to_numpy(zero_copy_only=False)), np.uint64, len(words))


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(29))) * MULTIPLIER + second
    return (mixed ^ (mixed >> np.uint64(32))) * MULTIPLIER


def _hashed_counts(shard_bytes: int):
    """Hash and count of every word and pair of neighbouring words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words in _shards(batches, shard_bytes):
            hashes = _hashes(lang, words)
            for found in enumerate_phrases(codes, 2, lambda a, b: np.ones(len(a), bool)):
                own = hashes[found.words[0]] if len(found.words) == 1 else _pair_hash(*(hashes[x] for x in found.words))
                for at in range(0, len(own), ROWS_AT_ONCE):
                    some = slice(at, at + ROWS_AT_ONCE)
                    yield pa.record_batch([pa.array(own[some].view(np.int64)), pa.array(found.counts[some], pa.int64())], ["hash", "count"])
    return count


def _phrase_counts(shard_bytes: int, longest: int, marked):
    """Count of every word and phrase that the bitmap lets through, and of all words as the phrase of length 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = marked.value
        mask = np.uint64(8 * len(bits) - 1)

        def is_marked(hashes):
            at = (hashes & mask).astype(np.int64)
            return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

        for lang, codes, words in _shards(batches, shard_bytes):
            hashes = _hashes(lang, words)
            for found in enumerate_phrases(codes, longest, lambda a, b: is_marked(_pair_hash(hashes[a], hashes[b]))):
                length, counts, columns = len(found.words), found.counts, found.words
                if length == 1:
                    yield _batch(lang, 0, pa.array([""]), np.array([counts.sum()]))
                    kept = is_marked(hashes[columns[0]])
                    counts, columns = counts[kept], [columns[0][kept]]
                for at in range(0, len(counts), ROWS_AT_ONCE):
                    some = slice(at, at + ROWS_AT_ONCE)
                    text = pc.binary_join_element_wise(*(words.take(pa.array(x[some])) for x in columns), b" ")
                    yield _batch(lang, length, text.cast(pa.string()), counts[some])
    return count


def _batch(lang: str, length: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    n = len(counts)
    return pa.record_batch([pa.repeat(lang, n), pa.array(np.full(n, length), pa.int32()), phrases, pa.array(counts, pa.int64())],
                           ["lang", "length", "phrase", "count"])


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """Bitmap with the low bits of every hash set; its size is bounded, whatever the number of hashes."""
    bits = min(MOST_BITS, max(LEAST_BITS, (16 * frequent.count()).bit_length()))
    at = F.col("hash").bitwiseAND((1 << bits) - 1) + 1
    blocks = (frequent.groupBy(F.bitmap_bucket_number(at).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
    out = np.zeros((1 << bits) // 8, np.uint8)
    for block, data in blocks:
        out[(block - 1) * BLOCK_BITS // 8:][:len(data)] = np.frombuffer(data, np.uint8)
    return out


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST,
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Counts of all phrases of up to ``longest`` words that occur ``least`` times in their language.

    Texts are lower-cased in ASCII and broken at ``.,;:!?`` and line breaks; phrases don't cross a break.  Returns ``lang``, ``length``,
    ``phrase`` (words joined by spaces) and ``count``; the empty phrase of length 0 counts all words of the language.
    Null languages count as ``und``, null texts as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    hashed = rows.mapInArrow(_hashed_counts(shard_bytes), "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))
    marked = spark.sparkContext.broadcast(_bitmap(materialize(hashed.where(F.col("count") >= least).select("hash"), "frequent-pairs")))
    counted = rows.mapInArrow(_phrase_counts(shard_bytes, longest, marked), "lang string, length int, phrase string, count long")
    return (counted.groupBy("lang", "length", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | ((F.col("length") == 0) & (F.col("count") > 0))))


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST,
                      best: int = BEST, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The phrases of each language whose words occur together most often for how often they occur at all.

    A phrase of 2 or more words with count ``a`` is cut in two in every way; ``l`` and ``r`` are the counts of the parts.
    Its score is the least of 2,000,000 a / (l + r) over the cuts, rounded down (1,000,000: neither part occurs
    elsewhere); of equal cuts the first counts.  Phrases that occur mostly inside one longer phrase, in
    ``covered_percent`` of their places or more, are left out.

    Returns the ``best`` phrases of each language by score, count and phrase: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.  Null languages count as ``und``; null and blank texts hold
    no phrase; repeated rows count again.  An empty table gives an empty result.  Other columns are ignored.
    """
    counts = materialize(count_phrases(docs, text_col, lang_col, longest, least), "phrases")
    part = lambda name: counts.where(F.col("length") > 0).select("lang", F.col("phrase").alias(f"{name}_part"), F.col("count").alias(name))
    wide = lambda x: x.cast("decimal(20,0)")
    found = counts.where(F.col("length") > 1).select("lang", "phrase", "length", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    inside = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = found.select("lang", "phrase", "length", "a", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "length", "a", "cut", inside(F.lit(1), F.col("cut")).alias("l_part"),
                       inside(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("r_part"))
    cuts = entity_join(entity_join(cuts, part("l"), ["lang", "l_part"]), part("r"), ["lang", "r_part"])
    cuts = cuts.withColumns({"wide_a": wide(F.col("a")) * 2_000_000, "parts": wide(F.col("l")) + wide(F.col("r"))})
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("wide_a div parts").alias("score"), "cut", "l", "r")).alias("worst"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: inside(start, size))))
    holders = (found.where("length > 2").select("lang", "a", F.explode(spans).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    kept = scored.join(holders, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (wide(F.col("inside")) * 100 < wide(F.col("a")) * covered_percent))
    kept = kept.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for groups in (["lang", "part"], ["lang"]):  # a language's phrases are first narrowed down in parts
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= best)
    sizes = counts.where("length = 0").select("lang", F.col("count").alias("n"))
    return kept.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language of the documents."""
    return mine_collocations(read_table(spark, folder, "documents"))
