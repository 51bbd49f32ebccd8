"""Credentials in text, scanned once per distinct content and rule set.

A ledger table holds one row per scanned content (named by its SHA-256) and rule version.
Whatever number of paths or historical versions carry the same content, it is read by the scanner
once; a later run only scans what the ledger lacks under the current rules.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import join_keys, materialize
from ratewise.session import scratch_path
from ratewise.tables import read_table

# Kind, pattern, the group whose length counts, and that length at least.  In this order
# kinds are listed when spans start together.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
LEDGER_SCHEMA = "blob string, rules string, spans array<struct<kind: string, start: long, end: long>>"


def rules_version(rules=RULES) -> str:
    """Name of a rule set; it changes with any change of the rules."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _compiled(rules):
    """One class repeated needs no separate length test: its runs are maximal, so the least length can stand in the pattern."""
    out = []
    for kind, pattern, group, least in rules:
        if group == 0 and re.fullmatch(r"\[[^\]]+\]\+", pattern):
            pattern = f"{pattern[:-1]}{{{least},}}"
        out.append((kind, re.compile(pattern, re.ASCII), group, least))
    return out


def find_spans(text: str, compiled) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each rule that are long enough, by start, then rule order."""
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(compiled)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(rules):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled, version = _compiled(rules), rules_version(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            blobs, spans = [], []
            for text in batch.column(0):
                text = text.as_py() or ""
                blobs.append(hashlib.sha256(text.encode()).hexdigest())
                spans.append([dict(zip(("kind", "start", "end"), x)) for x in find_spans(text, compiled)])
            yield pa.record_batch([pa.array(blobs, pa.string()), pa.array([version] * len(blobs), pa.string()), pa.array(spans, kind)],
                                  ["blob", "rules", "spans"])
    return scan


def scan_versions(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """Findings of every row, reading only contents that the ledger folder lacks and adding them to it.

    Returns one row per input row: the id, ``blob`` (SHA-256 of the text) and ``spans``, an array of
    kind, start and end in code points, end exclusive.  Null text counts as empty and has no spans.  Rows that repeat
    an id or a text are joined by content.  An empty table gives an empty result.  Other columns are ignored.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    rows = versions.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    blobs = materialize(rows.select("id", F.sha2("text", 256).alias("blob")), "blobs")
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == version)
    unseen = (blobs.groupBy("blob").agg(F.min("id").alias("holder")).join(seen, "blob", "left_anti"))
    holders = materialize(unseen.select("holder").distinct(), "unseen")
    held = join_keys(rows, holders, rows["id"].eqNullSafe(holders["holder"]), "left_semi")
    fresh = held.select("text").mapInArrow(_scan(rules), LEDGER_SCHEMA)
    fresh.join(seen.select("blob"), "blob", "left_anti").dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == version)
    return blobs.join(known, "blob").select(F.col("id").alias(id_col), "blob", "spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts by kind, the spans as text and their digest."""
    found = scan_versions(read_table(spark, folder, "documents"), scratch_path(spark, "ledger"))
    listed = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(number(kind) for kind, *_ in RULES),
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
