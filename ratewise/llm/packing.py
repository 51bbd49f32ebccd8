"""Pack tokenised documents into sequences of fixed length by certified best-fit decreasing.

Documents are dealt into partitions of bounded size.  Each is packed by best fit, longest
piece first, and compared with a lower bound on its number of sequences from
dual-feasible functions.  A partition that meets its bound is proven optimal and stays; the
others exchange documents and are packed again.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import materialize
from ratewise.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2
PIECES_PER_PARTITION = 30_000
ROUNDS = 4
CACHED_WORDS = 500_000

# Byte-level pre-tokenisers always cut before a lone space between two other characters.
LONE_SPACE = re.compile(r" (?<=\S )(?=\S)")
DOUBLE_SPACE = re.compile(r"\s\s")
TEXTS_AT_ONCE = 256


@lru_cache(maxsize=1)
def token_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids as little-endian 32-bit numbers.

    Words between lone spaces encode independently of each other, so each distinct one
    is encoded once and remembered; the memory is emptied when it holds ``CACHED_WORDS``.
    New words are encoded as one text.  A byte-level token has a character for each byte it
    stands for, which tells where the tokens of each word end.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    n_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        n_bytes[number] = len(token)
    known: dict[str, bytes] = {}

    def ids(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(words: set[str]) -> None:
        single = {word for word in words if not word or word[-1].isspace() or (word[0] != " " and word[0].isspace()) or "\0" in word}
        for begin in (" ", "\n"):  # a word without its own space follows a line break, whose token is then left out
            joined = [word for word in words.difference(single) if (word[0] == " ") == (begin == " ")]
            extra = int(begin != " ")
            found = ids("".join(joined) if begin == " " else "".join(begin + word for word in joined))
            ends = np.searchsorted(np.cumsum(n_bytes[found]), np.cumsum([len(word.encode()) + extra for word in joined])) + 1
            data, start = found.tobytes(), 0
            for word, end in zip(joined, (4 * ends).tolist()):
                known[word] = data[start + 4 * extra:end]
                start = end
        for word in single:
            known[word] = ids(word).tobytes()

    def cut(text: str) -> list[str]:
        if "\0" in text:
            return [text]
        if DOUBLE_SPACE.search(text):
            return LONE_SPACE.sub("\0 ", text).split("\0")
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")  # lone line breaks are tokens of their own

    def encode(texts: list[str]) -> list[bytes]:
        words = list(map(cut, texts))
        if len(known) > CACHED_WORDS:
            known.clear()
        learn(set().union(*words).difference(known))
        return [b"".join(map(known.__getitem__, own)) for own in words]

    return encode


def _cut(path: str, capacity: int, end: int, with_ids: bool):
    tail = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(path)
        for batch in batches:
            rows, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
            encoded = (data for at in range(0, batch.num_rows, TEXTS_AT_ONCE)
                       for data in encode([text or "" for text in batch.column(1).slice(at, TEXTS_AT_ONCE).to_pylist()]))
            for row, data in enumerate(encoded):
                data += tail
                total = len(data) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    rows.append(row), numbers.append(piece), starts.append(a), lengths.append(b - a)
                    sums.append(zlib.crc32(data[4 * a:4 * b]))
                    if with_ids:
                        ids.append(np.frombuffer(data[4 * a:4 * b], "<i4"))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)
    return cut


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that hold these lengths.

    A dual-feasible function maps lengths so that whatever fits together still does; the
    rounded-up sum of mapped lengths is then a bound.  Tried for every cut c up to half
    the capacity: lengths above capacity - c count as whole sequences, those below c as nothing;
    and for small k, lengths are rounded to k-ths of a sequence.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, mass = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    cuts = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - cuts]
    between = mass[capacity - cuts] - np.where(cuts > 0, mass[cuts - 1], 0)
    best = int(np.max(whole + -(-between // capacity)))
    sizes = np.arange(capacity + 1)
    for k in range(1, 21):
        exact = (k + 1) * sizes % capacity == 0
        mapped = np.where(exact, sizes * k, (k + 1) * sizes // capacity * capacity)
        best = max(best, int(-(-(counts @ mapped) // (k * capacity))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some open sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, place, used = capacity, used, used + 1
        sequence[i], offset[i] = place, capacity - room
        left = room - length
        if left:
            open_by_room[left].append(place)
            rooms |= 1 << left
    return sequence, offset


def _pack_partition(capacity: int):
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "row"], ignore_index=True)
        lengths = part["length"].to_numpy()
        place, offset = best_fit(lengths, capacity)
        return part[["row", "part"]].assign(place=place, offset=offset,
                                            gap=int(place.max()) + 1 - least_sequences(lengths, capacity))
    return pack


def _place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Sequence and offset of every piece shorter than a sequence, by row number."""
    waiting, done = pieces.where(F.col("length") < capacity).select("row", "length"), []
    for turn in range(ROUNDS):
        parts = max(1, -(-waiting.count() // PIECES_PER_PARTITION))
        packed = materialize(
            waiting.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
            .groupBy("part").applyInPandas(_pack_partition(capacity), "row long, part long, place long, offset long, gap long"), "packed")
        gaps = packed.where("gap > 0")
        last = turn == ROUNDS - 1 or gaps.select("part").distinct().count() < 2
        done.append((packed if last else packed.where("gap = 0")).select(
            "row", "offset", (F.lit(turn << 56) + F.col("part") * (1 << 24) + F.col("place")).alias("sequence_id")))
        if last:
            break
        waiting = waiting.join(gaps, "row", "left_semi")
    placed = done[0]
    for more in done[1:]:
        placed = placed.union(more)
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Pack every document, followed by token ``end``, into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut, into whole sequences after a shorter first
    piece.  Returns one row per piece: the id, ``piece``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` there; ``with_ids`` adds
    the token ids.  Sequences have no gaps.

    Null text counts as empty and is a piece of one token.  Rows that repeat an id are packed each; a null id
    stays null.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * with_ids)
    pieces = materialize(rows.mapInArrow(_cut(tokenizer, capacity, end, with_ids), schema)
                         .withColumn("row", F.monotonically_increasing_id()), "pieces")
    placed = pieces.join(_place(pieces, capacity), "row", "left")
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                         F.coalesce("sequence_id", -1 - F.col("row")).alias("sequence_id"),
                         F.coalesce("offset", F.lit(0)).cast("long").alias("offset"), *["ids"] * with_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens of the byte-level 50k vocabulary."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
