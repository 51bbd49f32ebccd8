"""Text queries against DuckDB, plus algebraic checks of LSA and text regression."""

import numpy as np
import pytest


def test_token_modes_on_an_apostrophe(spark):
    from pyspark.sql import functions as F
    from ratewise.functions.text import tokens
    df = spark.createDataFrame([("Don't stop",)], "t string")
    row = df.select(tokens("t", "delete").alias("d"), tokens("t", "space").alias("s"),
                    tokens(F.lit("a b\x1fc"), "raw").alias("r")).first()
    assert row["d"] == ["dont", "stop"] and row["s"] == ["don", "t", "stop"] and row["r"] == ["a", "b", "c"]
