"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes what the one before kept and is written as a Parquet table; all but the
last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from ratewise.llm.language_id import UNKNOWN, identify_languages, learn_languages
from ratewise.llm.mixing import balanced_copies, document_sizes
from ratewise.llm.near_duplicates import near_duplicate_components
from ratewise.llm.packing import pack_documents
from ratewise.llm.tables import join_keys, materialize
from ratewise.session import scratch_path
from ratewise.tables import read_table


def document_key(docs: DataFrame) -> Column:
    """Tells documents apart that share an id: the id, null last, and a hash of the text.

    It is unique once exact copies are gone.
    """
    return F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language: null, blank and letterless texts."""
    found = identify_languages(docs, learn_languages(docs))
    unknown = materialize(found.where(F.col("language") == UNKNOWN).select(F.col("doc_id").alias("unknown_id")).distinct(), "unknown")
    letterless = ~F.coalesce("text", F.lit("")).rlike(r"\p{L}")
    return join_keys(docs, unknown, letterless & docs["doc_id"].eqNullSafe(unknown["unknown_id"]), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return drop_exact_duplicates(docs, DigestIndex(spark, scratch_path(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document in each group linked by near-equal texts, that of least id.

    Documents that share an id are judged each by its own text; a null id stays only if there is no other.
    """
    found = near_duplicate_components(docs.select(document_key(docs).alias("key"), "text"), "key")
    gone = materialize(found.where("key <> component_id").select(F.col("key").alias("near_key")).distinct(), "near")
    return join_keys(docs, gone, document_key(docs) == gone["near_key"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    drawn = balanced_copies(document_sizes(docs.select(document_key(docs).alias("key"), "text", "source"), "key"))
    copies = drawn.groupBy(F.col("id").alias("mixed_key")).agg(F.max("copies").alias("copies"))
    copies = materialize(copies.where("copies > 0"), "copies")
    mixed = join_keys(docs, copies, document_key(docs) == copies["mixed_key"], "inner")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
