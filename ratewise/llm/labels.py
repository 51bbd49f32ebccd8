"""Bounded samples of labelled documents, and the fold of a row by its id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(id_col: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def about(rows: DataFrame, most: int, id_col: str) -> DataFrame:
    """At most about ``most`` rows, chosen by a hash of the id, so the choice is repeatable."""
    share = min(1.0, most / max(1, rows.count()))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with a known label, at most about ``most``: columns ``text`` and ``label``.

    Null labels are left out; of repeated ones for an id the largest counts.  The sample of
    labels is small by its bound, so it is sent to the documents rather than the other way.
    """
    known = about(labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()), most, id_col)
    known = known.groupBy(F.col(id_col).alias("labelled_id")).agg(F.max(label).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(known), "labelled_id").select("text", "label")
