"""Conversations as training texts of a limited number of tokens.

A conversation longer than the budget becomes several windows.  Each begins with the system turn and the turns just
before, as far as they are short enough, and goes on with turns that no earlier window had.  Only assistant texts among
these new turns are learned from, so each is learned once.

Where windows begin follows from the running sum of tokens.  It is computed over ranges of sorted turns, and a
conversation is then cut into stretches of many windows, so that one that holds much of the table is dealt out over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.packing import token_encoder
from ratewise.llm.tables import materialize
from ratewise.operators.joins import entity_join

BUDGET = 1024
HISTORY = 256
STRETCH = 64  # windows of new turns between two cuts of a long conversation
ROWS_AT_ONCE = 256

# A turn is "<turn:role>text</turn>" and a line break.  In texts a backslash stands behind every "<" that would begin
# such a mark, and behind every backslash; in roles before every ">" and backslash.
MARK = re.compile(r"\\|<(?=turn:|/turn>)")
TURN = re.compile(r"<turn:((?:[^\\>]|\\.)*)>(.*?)</turn>\n", re.DOTALL)

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape(text: str) -> str:
    """A text without turn marks; ``unescape`` gives it back."""
    return MARK.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def turn_header(role: str) -> str:
    return f"<turn:{re.sub(r'[\\>]', r'\\\g<0>', role)}>"


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted text."""
    return [(re.sub(r"\\(.)", r"\1", role, flags=re.DOTALL), unescape(own)) for role, own in TURN.findall(text)]


def _format(tokenizer: str):
    """Formatted turns with their tokens, and the tokens of the turns before them in the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = token_encoder(tokenizer), 0
        for whole in batches:
            for batch in (whole.slice(at, ROWS_AT_ONCE) for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
                roles = batch.column(2).to_pylist()
                texts = [f"{turn_header(role)}{escape(text)}</turn>\n" for role, text in zip(roles, batch.column(3).to_pylist())]
                tokens = np.array([len(ids) // 4 for ids in encode(texts)], np.int64)
                sums = before + np.cumsum(tokens)
                yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), pa.array(texts, pa.string()), pa.array(tokens), pa.array(sums - tokens)],
                                      ["part", "id", "role", "text", "tokens", "before"])
                before = int(sums[-1])
    return run


def choose_spans(tokens: np.ndarray, first: int, system: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Where the repeated turns, the new turns and the rest begin, for each window over the turns from ``first`` on.

    ``system`` tokens are taken in every window.  A turn that doesn't fit with them is a window by itself.
    """
    sums = np.concatenate([[0], np.cumsum(tokens)])
    while first < len(tokens):
        room = budget - system
        repeated = int(np.searchsorted(sums, sums[first] - max(0, min(history, room - int(tokens[first])))))
        last = int(np.searchsorted(sums, sums[repeated] + room, "right")) - 1
        last = max(last, first + 1)
        yield repeated, first, last
        first = last


def _build(budget: int, history: int, learned: str):
    def windows(rows: list[dict]) -> Iterator[dict]:
        head = [r for r in rows if r["kind"] == 0]
        turns = [r for r in rows if r["kind"] > 0]
        first = next((i for i, r in enumerate(turns) if r["kind"] == 2), len(turns))
        system = sum(r["tokens"] for r in head)
        for repeated, new, end in choose_spans(np.array([r["tokens"] for r in turns], np.int64), first, system, budget, history):
            begins = head and head[0]["stretch"] == 0 and new == first  # here the system turn is new
            old, fresh = turns[repeated:new], turns[new:end]
            old, fresh = ([], head + fresh) if begins else (head + old, fresh)
            at = new_from = sum(len(r["text"]) for r in old)
            spans = []
            for r in fresh:
                if r["role"] == learned:
                    spans.append({"start": at + len(turn_header(learned)), "end": at + len(r["text"]) - len("</turn>\n")})
                at += len(r["text"])
            yield {"id": rows[0]["id"], "before": fresh[0]["before"], "text": "".join(r["text"] for r in old + fresh),
                   "tokens": sum(r["tokens"] for r in old + fresh), "new_from": new_from, "loss": spans}
        if head and head[0]["stretch"] == 0 and first == len(turns):  # nothing but a system turn
            yield {"id": rows[0]["id"], "before": head[0]["before"], "text": head[0]["text"], "tokens": system, "new_from": 0, "loss": []}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def rows():
            nonlocal schema
            for batch in batches:
                schema = pa.schema([("id", batch.schema.field("id").type), ("before", pa.int64()), ("text", pa.string()), ("tokens", pa.int64()),
                                    ("new_from", pa.int64()), ("loss", SPANS)])
                yield from batch.to_pylist()

        found = (window for _, own in groupby(rows(), lambda r: (r["id"], r["stretch"])) for window in windows(list(own)))
        while some := list(islice(found, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(some, schema)
    return run


def format_conversations(turns: DataFrame, tokenizer: str, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", budget: int = BUDGET, history: int = HISTORY, learned: str = "assistant") -> DataFrame:
    """Every conversation as formatted texts of at most ``budget`` tokens, cut between turns.

    Returns one row per window: the id, ``before`` (tokens of the conversation's turns before the new ones; it orders
    the windows), ``text``, ``tokens``, ``new_from`` (where the new turns begin, in characters; all before is repeated)
    and ``loss``, the spans of new ``learned`` texts.  A first turn of role ``system`` stands in every window, unless it takes more than a quarter
    of the budget; up to ``history`` tokens of earlier turns are repeated.  A turn that is too long for the budget isn't cut: its window has
    more tokens.

    Turns are ordered by ``turn_col``, nulls first, then by role and text, so repeated rows are repeated turns.  Null texts and roles
    count as empty.  Rows with a null id are one conversation.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type, order = rows.schema["id"].dataType.simpleString(), ["id", "turn", "role", "text"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "id", "role", "text")
    counted = materialize(ranged.mapInArrow(_format(tokenizer), f"part int, id {id_type}, role string, text string, tokens long, before long"), "turns")

    earlier = F.sum("sum").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per partition
    offsets = counted.groupBy("part").agg(F.sum("tokens").alias("sum")).select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    placed = (counted.join(F.broadcast(offsets), "part").withColumns({"before": F.col("before") + F.col("offset"), "key": F.struct("id")}))
    whole = placed.groupBy("key").agg(F.min("before").alias("start"), F.max("before").alias("last"))
    placed = entity_join(placed.select("key", "id", "role", "text", "tokens", "before"), whole, "key").withColumns(
        {"before": F.col("before") - F.col("start"), "last": F.col("last") - F.col("start")})

    size = STRETCH * budget
    own, stretch = F.floor(F.col("before") / size), lambda at, kind: F.struct(at.alias("stretch"), F.lit(kind).alias("kind"))
    is_system = (F.col("before") == 0) & (F.col("role") == "system") & (F.col("tokens") <= budget // 4)
    near = (own + 1) * size - F.col("before") <= history
    places = (F.when(is_system, F.transform(F.sequence(F.lit(0), F.floor(F.col("last") / size)), lambda at: stretch(at, 0)))
              .when(near, F.array(stretch(own, 2), stretch(own + 1, 1))).otherwise(F.array(stretch(own, 2))))
    dealt = placed.select("id", "role", "text", "tokens", "before", F.explode(places).alias("at")).select("id", "role", "text", "tokens", "before", "at.*")
    built = (dealt.repartition("id", "stretch").sortWithinPartitions("id", "stretch", "kind", "before")
             .mapInArrow(_build(budget, history, learned), f"id {id_type}, before long, text string, tokens long, new_from long, loss array<struct<start: long, end: long>>"))
    return built.withColumnRenamed("id", id_col)
