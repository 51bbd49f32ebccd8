"""Plans and odd input that only matter at size: pruned text, salted joins, many rules, damaged lines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.functions.porter import stem
from ratewise.operators import ranking
from ratewise.operators.joins import entity_join
from ratewise.operators.linear import Gram, ridge_solve
from ratewise.plans import  ratings
from ratewise.sources.html import table_rows
from ratewise.sources.lines import parse_json_line, parse_literal_line, read_keyvalue_records


def test_rating_models_do_not_read_review_text(spark, sf001):
    log = ratings.load_rating_log(spark, sf001).groupBy("item_id").agg(F.avg("rating"))
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "item_id" in plan and "review_text" not in plan and "hours" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_equals_the_broadcast_one(spark, how):
    big = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("key"), "id")
    entity = spark.createDataFrame([("hot", 1.5), *((f"k{i}", float(i)) for i in range(0, 50, 2))], "key string, value double")
    rows = lambda **k: sorted(map(tuple, entity_join(big, entity, "key", how, **k).collect()), key=str)
    assert rows(max_broadcast_bytes=0, hot_threshold=100, salts=7) == rows()


def test_stems_of_short_words_follow_the_1980_rules():
    assert [stem(w) for w in ("is", "as", "by", "caresses", "ponies", "relational", "hopping")] == \
        ["i", "a", "by", "caress", "poni", "relat", "hop"]


def test_damaged_lines_are_rejected_one_by_one():
    """Deliberately corrupted lines: half of an escaped emoji, and a number too long for a float."""
    assert parse_json_line('{"user_id": "u1", "review_text": "\\ud83d"}')[0] is None
    assert parse_literal_line("{'userID': 'u1', 'text': '\\ud83d'}")[0] is None
    assert parse_literal_line("{'hours': 1" + "0" * 400 + "}")[0] is None


def test_signed_times_are_integers(spark):
    lines = spark.createDataFrame([(1, "f", 1, "review/overall: 4"), (2, "f", 2, "review/time: -5"), (3, "f", 3, "review/time: x")],
                                  "line_id long, file_name string, line_no long, line string")
    assert [(r.time_unix, r.overall) for r in read_keyvalue_records(lines).collect()] == [(-5, 4.0)]


def mostly_one_value(spark):
    return spark.range(2000).select(F.when(F.col("id") % 5 == 0, None).otherwise(F.lit("g")).alias("g"), "id",
                                    F.when(F.col("id") % 4 == 0, F.col("id") % 97).otherwise(F.lit(50)).cast("double").alias("v"))


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_quantiles_of_a_dominant_value(spark, groups):
    rows, probs = mostly_one_value(spark), [0.0, 0.1, 0.123, 0.5, 0.9, 1.0]
    own = rows.toPandas()
    for r in ranking.exact_quantiles(rows, groups, "v", probs).collect():
        values = own["v"] if not groups else own["v"][own["g"].isna() if r.g is None else own["g"] == r.g]
        assert r.n == len(values) and r.quantile == pytest.approx(np.quantile(values, r.p))
    assert ranking.exact_quantiles(rows, groups, "v", probs).count() == len(probs) * (2 if groups else 1)


def test_positions_in_a_group_that_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "POSITION_BLOCK", 64)
    found = ranking.with_group_position(mostly_one_value(spark), ["g"], ["id"], "pos", "size").toPandas()
    assert len(found) == 2000
    for _, own in found.groupby("g", dropna=False):
        assert own.sort_values("id")["pos"].tolist() == list(range(len(own))) and set(own["size"]) == {len(own)}


def test_dependent_features_get_the_least_weights():
    rng = np.random.default_rng(3)
    flags = np.eye(3)[rng.integers(0, 3, 500)]
    x = np.column_stack([np.ones(500), flags, rng.normal(0, 30, 500)])
    y = x @ [1.0, 0.5, -0.2, 0.1, 0.03] + rng.normal(0, 0.1, 500)
    assert ridge_solve(Gram(x.T @ x, x.T @ y, y @ y, 500)) == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], abs=1e-8)


def test_a_table_in_a_cell_leaves_the_row_around_it_whole():
    """A made-up page."""
    page = "<table><tr><td>f<td>a<td>b<table><tr><td>x<td>y</table></td><td title='1>2'>last</td></tr></table>"
    assert table_rows(page, width=3) == [["a", "bxy", "last"], ["y", None, None]]
