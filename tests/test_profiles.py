"""Entity statistics and column profiles against their DuckDB definitions."""

import pytest

from oracle import assert_same, run_sql
from ratewise.plans import profiles as P

CASES = [
    (P.entity_stats, P.ENTITY_STATS_SQL, ["side", "id"]),
    (P.entity_histories, P.ENTITY_HISTORIES_SQL, ["side", "id"]),
    (P.value_counts, P.VALUE_COUNTS_SQL, ["dimension", "value"]),
    (P.profile_columns, P.PROFILE_COLUMNS_SQL, ["column"]),
    (P.entity_shape_stats, P.ENTITY_SHAPE_STATS_SQL, ["side", "id"]),
    (P.entity_quantiles, P.ENTITY_QUANTILES_SQL, ["item_id", "p"]),
    (P.group_zscore, P.GROUP_ZSCORE_SQL, ["user_id", "item_id"]),
    (P.trimmed_mean, P.TRIMMED_MEAN_SQL, ["item_id"]),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql, keys):
    assert_same(query(spark, sf001), run_sql(sf001, sql), keys)


@pytest.mark.parametrize("query,sql,keys", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql, keys):
    assert_same(query(spark, odd_dir), run_sql(odd_dir, sql), keys)


def test_shape_and_trim_on_hand_values(spark):
    """Ratings 1, 2, 2, 5, 9 of one item: skew 1.294263, kurtosis -0.773561, trimmed mean 3."""
    from pyspark.sql import functions as F
    from ratewise.operators.ranking import with_group_position
    df = spark.createDataFrame([(f"u{i}", "a", float(r)) for i, r in enumerate([1, 2, 2, 5, 9])],
                               "user_id string, item_id string, r double")
    g = df.groupBy("item_id").agg(F.count("*").alias("n"), F.skewness("r").alias("g1"),
                                  F.kurtosis("r").alias("g2")).first()
    n = g["n"]
    assert abs(g["g1"] * (n * (n - 1)) ** 0.5 / (n - 2) - 1.294263) < 1e-6
    assert abs(g["g2"] - (-0.773561)) < 1e-6
    pos = with_group_position(df, ["item_id"], ["r", "user_id"], "gpos", "n")
    kept = pos.where((F.col("gpos") >= 1) & (F.col("gpos") < 4)).agg(F.avg("r")).first()[0]
    assert kept == 3.0
