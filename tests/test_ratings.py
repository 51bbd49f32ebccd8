"""Rating log, split and bias baselines against their DuckDB definitions."""

import pytest

from oracle import assert_same, run_sql
from ratewise.plans import ratings as R

CASES = [
    (R.rating_log, R.RATING_LOG_SQL, ["user_id", "item_id"]),
    (R.train_valid_split, R.TRAIN_VALID_SPLIT_SQL, ["user_id", "item_id"]),
    (R.rating_error_report, R.RATING_ERROR_REPORT_SQL, ["model", "true_rating"]),
    (R.mean_baseline_query, R.MEAN_BASELINE_SQL, ["user_id", "item_id"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, keys):
    assert_same(query(spark, sf001), run_sql(sf001, sql), keys)


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql, keys):
    assert_same(query(spark, odd_dir), run_sql(odd_dir, sql), keys)
