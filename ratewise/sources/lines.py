"""Parsers for review files stored as a table of lines (file_name, line_no, line_id, line).

A raw input file becomes one row per line, so files of any size spread over
many tasks.  Formats whose records are single lines (Python literals, JSON Lines,
TSV, pair lists) are parsed row by row; the key-value log, whose records span
several lines, is stitched together by a skew-proof running count instead of a
window over a whole file.
"""

from __future__ import annotations

import ast
import json
import math

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.dates import parse_long_form
from ratewise.functions.text import strip_whitespace
from ratewise.operators.ranking import running_sum, with_global_position

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def file_stem(file_name: Column | str = "file_name") -> Column:
    """The base name of a file without any directory part."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]*)$", 1)


def lines_of_kind(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose base name starts with ``prefix``."""
    return lines.where(file_stem().startswith(prefix))


def split_rejects(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) from a parsed table that carries a ``reason`` (null when parsed).

    The parsed table is persisted so that both outputs come from one parse.
    """
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    rows = parsed.where(F.col("reason").isNull()).select(*columns)
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
    return rows, rejects


# ---------------------------------------------------------------- Python literals

LITERAL_FIELDS = [
    # (output column, key in the literal, accepted Python types)
    ("user_id", "userID", (str,)),
    ("item_id", "gameID", (str,)),
    ("hours", "hours", (int, float)),
    ("review_text", "text", (str,)),
    ("date_text", "date", (str,)),
    ("early_access", "early_access", (bool,)),
    ("found_funny", "found_funny", (int,)),
    ("compensation", "compensation", (str,)),
]

LITERAL_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("hours", T.DoubleType()), T.StructField("review_text", T.StringType()),
    T.StructField("date_text", T.StringType()), T.StructField("early_access", T.BooleanType()),
    T.StructField("found_funny", T.IntegerType()), T.StructField("compensation", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def parse_literal_line(line: str) -> tuple[dict | None, str | None]:
    """One line holding one Python dict literal -> (fields, None) or (None, reason).

    ``ast.literal_eval`` only builds constants and containers; it never runs code.
    """
    text = line.strip() if line is not None else ""
    if not text:
        return None, "blank line"
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None, "not a Python literal"
    if not isinstance(value, dict):
        return None, "not a dict"
    out = {}
    for column, key, kinds in LITERAL_FIELDS:
        v = value.get(key)
        if v is None:
            out[column] = None
            continue
        if isinstance(v, bool) and bool not in kinds:
            return None, f"wrong type for {key}"
        if not isinstance(v, kinds):
            return None, f"wrong type for {key}"
        if column == "hours":
            try:
                v = float(v)
            except OverflowError:
                return None, f"out of range {key}"
            if math.isnan(v):
                v = None
        elif isinstance(v, str) and not _is_text(v):
            return None, f"half a character in {key}"
        elif column == "found_funny" and not INT32_MIN <= v <= INT32_MAX:
            return None, f"out of range {key}"
        out[column] = v
    return out, None


def _is_text(value: str) -> bool:
    """Whether a string can be stored: an escape may name half of a surrogate pair."""
    try:
        value.encode()
    except UnicodeEncodeError:
        return False
    return True


def _literal_batches(batches):
    names = [c for c, _, _ in LITERAL_FIELDS]
    for pdf in batches:
        records = []
        for line_id, file_name, line_no, line in zip(pdf["line_id"], pdf["file_name"], pdf["line_no"], pdf["line"]):
            fields, reason = parse_literal_line(line)
            rec = {"line_id": line_id, "file_name": file_name, "line_no": line_no, "reason": reason}
            rec.update(fields or dict.fromkeys(names))
            records.append(rec)
        out = pd.DataFrame.from_records(records, columns=[f.name for f in LITERAL_SCHEMA.fields])
        out["found_funny"] = out["found_funny"].astype("Int32")
        out["early_access"] = out["early_access"].astype("boolean")
        out["hours"] = out["hours"].astype("float64")
        yield out


def read_literal_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Game-review rows from files of Python dict literals, and the rejected lines."""
    parsed = lines.select("line_id", "file_name", "line_no", "line").mapInPandas(_literal_batches, LITERAL_SCHEMA)
    cols = ["line_id"] + [c for c, _, _ in LITERAL_FIELDS]
    return split_rejects(parsed, cols)


# ---------------------------------------------------------------- JSON Lines

JSON_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.IntegerType()), T.StructField("review_text", T.StringType()),
    T.StructField("date_added", T.StringType()), T.StructField("reason", T.StringType()),
])


def _json_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def parse_json_line(line: str) -> tuple[dict | None, str | None]:
    """One JSON object per line -> (fields, None) or (None, reason)."""
    if line is None or not line.strip():
        return None, "empty line"
    try:
        value = json.loads(line)
    except (ValueError, RecursionError):
        return None, "not valid JSON"
    if not isinstance(value, dict):
        return None, "not a JSON object"
    rating = value.get("rating")
    if rating is not None and (isinstance(rating, bool) or not isinstance(rating, int)
                               or not INT32_MIN <= rating <= INT32_MAX):
        return None, "rating is not an integer"
    fields = {column: _json_text(value.get(key)) for column, key in
              (("user_id", "user_id"), ("item_id", "book_id"), ("review_text", "review_text"), ("date_added", "date_added"))}
    if not all(_is_text(v) for v in fields.values() if v is not None):
        return None, "half a character in a text"
    return fields | {"rating": rating}, None


def _json_batches(batches):
    names = ["user_id", "item_id", "rating", "review_text", "date_added"]
    for pdf in batches:
        records = []
        for line_id, file_name, line_no, line in zip(pdf["line_id"], pdf["file_name"], pdf["line_no"], pdf["line"]):
            fields, reason = parse_json_line(line)
            rec = {"line_id": line_id, "file_name": file_name, "line_no": line_no, "reason": reason}
            rec.update(fields or dict.fromkeys(names))
            records.append(rec)
        out = pd.DataFrame.from_records(records, columns=[f.name for f in JSON_SCHEMA.fields])
        out["rating"] = out["rating"].astype("Int32")
        yield out


def read_json_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Book-review rows from JSON Lines files, and the rejected lines.

    ``added_at`` is the wall-clock time in ``date_added`` (day name and offset
    ignored), parsed JVM-side after the Python step.
    """
    parsed = lines.select("line_id", "file_name", "line_no", "line").mapInPandas(_json_batches, JSON_SCHEMA)
    parsed = parsed.withColumn("added_at", parse_long_form(F.col("date_added")))
    cols = ["line_id", "user_id", "item_id", "rating", "review_text", "date_added", "added_at"]
    return split_rejects(parsed, cols)


# ---------------------------------------------------------------- tab-separated values

DELIMITED_FIELDS = ["customer_id", "product_id", "product_title", "star_rating", "helpful_votes", "total_votes"]
DELIMITED_INTS = ["star_rating", "helpful_votes", "total_votes"]


def read_delimited(lines: DataFrame, fields: list[str] = DELIMITED_FIELDS,
                   int_fields: list[str] = DELIMITED_INTS, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """Rows of a delimited file with a header on line 1, split on ``sep`` only.

    Quotes are ordinary characters.  A line with the wrong number of fields, or a
    non-integer in an integer field, goes to the rejects table.  All JVM-side.
    """
    body = lines.where(F.col("line_no") != 1)
    parts = F.split(F.col("line"), sep, -1)
    cols = [F.try_element_at(parts, F.lit(i + 1)).alias(name) for i, name in enumerate(fields)]
    staged = body.select("line_id", "file_name", "line_no", F.size(parts).alias("_nf"), *cols)
    bad_int = F.lit(False)
    for name in int_fields:
        ok = F.col(name).rlike(INTEGER_PATTERN) & F.col(name).try_cast("int").isNotNull()
        bad_int = bad_int | ~F.coalesce(ok, F.lit(False))
    reason = (F.when(F.col("_nf") != len(fields), F.concat(F.lit("expected "), F.lit(len(fields)),
                                                            F.lit(" fields, got "), F.col("_nf").cast("string")))
               .when(bad_int, F.lit("non-integer numeric field")))
    parsed = staged.withColumn("reason", reason)
    for name in int_fields:
        parsed = parsed.withColumn(name, F.when(F.col("reason").isNull(), F.col(name).try_cast("int")))
    return split_rejects(parsed, ["line_id", *fields])


# ---------------------------------------------------------------- key-value log

def read_keyvalue_records(lines: DataFrame, record_key: str = "review/time",
                          value_key: str = "review/overall") -> DataFrame:
    """One (file_name, line_no, time_unix, overall) row per ``record_key`` line.

    ``overall`` is the value of the last ``value_key`` line after the previous
    ``record_key`` line of the same file, so a missing value is never inherited
    from an earlier record.  The segment of a line is the running count of record
    lines up to it in (file_name, line_no) order, computed with a range shuffle
    and per-partition offsets, so a single huge file still spreads over tasks.
    """
    rec_prefix, val_prefix = record_key + ":", value_key + ":"
    tagged = lines.select(
        "file_name", "line_no",
        F.col("line").startswith(rec_prefix).alias("_is_rec"),
        F.col("line").startswith(val_prefix).alias("_is_val"),
        F.when(F.col("line").startswith(rec_prefix),
               strip_whitespace(F.substring(F.col("line"), len(rec_prefix) + 1, 1 << 30)))
         .when(F.col("line").startswith(val_prefix),
               strip_whitespace(F.substring(F.col("line"), len(val_prefix) + 1, 1 << 30))).alias("_v"))
    tagged = tagged.where(F.col("_is_rec") | F.col("_is_val"))
    positioned = with_global_position(tagged, ["file_name", "line_no"], "_pos")
    counted = running_sum(positioned.withColumn("_one", F.col("_is_rec").cast("long")), "_pos", "_one", "_seg")
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    records = counted.where(F.col("_is_rec") & F.col("_v").rlike(INTEGER_PATTERN)) \
        .select("file_name", "line_no", F.col("_v").try_cast("bigint").alias("time_unix"),
                (F.col("_seg") - 1).alias("_seg"))
    values = (counted.where(F.col("_is_val"))
                     .groupBy("file_name", "_seg")
                     .agg(F.max_by("_v", "line_no").alias("_last")))
    number = F.when(F.col("_last").rlike(DECIMAL_PATTERN), F.col("_last").cast("double"))
    return (records.join(values, ["file_name", "_seg"], "left")
                   .select("file_name", "line_no", "time_unix", number.alias("overall")))


# ---------------------------------------------------------------- pair lists

def read_pair_lists(pair_lines: DataFrame, hyphen_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(file_name, line_no, user_id, item_id, out_of) from comma pair files (header
    on line 1, split at the first comma) and hyphenated pair files (user-item or
    user-item-outOf).  Missing parts and non-integer out_of go to rejects."""
    body = pair_lines.where(F.col("line_no") != 1)
    comma = F.instr(F.col("line"), ",")
    pairs = body.select(
        "line_id", "file_name", "line_no",
        F.when(comma > 0, strip_whitespace(F.substring_index(F.col("line"), ",", 1))).alias("user_id"),
        F.when(comma > 0, strip_whitespace(F.expr("substring(line, instr(line, ',') + 1)"))).alias("item_id"),
        F.lit(None).cast("string").alias("_out"), F.lit(2).alias("_nf"))
    parts = F.split(F.col("line"), "-", -1)
    hyph = hyphen_lines.select(
        "line_id", "file_name", "line_no",
        strip_whitespace(F.try_element_at(parts, F.lit(1))).alias("user_id"),
        strip_whitespace(F.try_element_at(parts, F.lit(2))).alias("item_id"),
        strip_whitespace(F.try_element_at(parts, F.lit(3))).alias("_out"), F.size(parts).alias("_nf"))
    both = pairs.unionByName(hyph)
    missing = (F.col("user_id").isNull() | F.col("item_id").isNull() | (F.col("user_id") == "")
               | (F.col("item_id") == "") | (F.col("_nf") > 3))
    bad_out = F.col("_out").isNotNull() & ~F.coalesce(
        F.col("_out").rlike(INTEGER_PATTERN) & F.col("_out").try_cast("int").isNotNull(), F.lit(False))
    parsed = both.withColumn("reason", F.when(missing, F.lit("missing part"))
                                        .when(bad_out, F.lit("out_of is not an integer"))) \
                 .withColumn("out_of", F.when(F.col("reason").isNull(), F.col("_out").try_cast("int")))
    return split_rejects(parsed, ["file_name", "line_no", "user_id", "item_id", "out_of"])
