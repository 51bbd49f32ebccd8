"""Selection, splits and audits against DuckDB; negative sampling by its rules."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, run_sql
from ratewise.plans import splits as P

CASES = [
    (P.dedupe_first, P.DEDUPE_FIRST_SQL, ["user_id", "item_id"]),
    (P.user_sequences, P.USER_SEQUENCES_SQL, ["user_id"]),
    (P.popular_by_mass, P.POPULAR_BY_MASS_SQL, ["share", "item_id"]),
    (P.top_entities, P.TOP_ENTITIES_SQL, ["side", "id"]),
    (P.audit_split, P.AUDIT_SPLIT_SQL, None),
    (P.kfold_assign, P.KFOLD_ASSIGN_SQL, ["user_id", "item_id"]),
    (P.min_support_filter, P.MIN_SUPPORT_FILTER_SQL, ["user_id", "item_id"]),
    (P.warm_split, P.WARM_SPLIT_SQL, ["user_id", "item_id"]),
    (P.link_records, P.LINK_RECORDS_SQL, ["web_review_id", "app_review_id"]),
    (P.cold_start_flags, P.COLD_START_FLAGS_SQL, ["request_id"]),
    (P.clean_reviews, P.CLEAN_REVIEWS_SQL, ["review_id"]),
    (P.target_encode, P.TARGET_ENCODE_SQL, ["user_id", "item_id"]),
    (P.segment_grid, P.SEGMENT_GRID_SQL, ["user_id", "item_id"]),
    (P.helpfulness_baseline, P.HELPFULNESS_BASELINE_SQL, ["review_id"]),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql, keys):
    assert_same(query(spark, sf001), run_sql(sf001, sql), keys)


@pytest.mark.parametrize("query,sql,keys", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql, keys):
    assert_same(query(spark, odd_dir), run_sql(odd_dir, sql), keys)


def test_unseen_negatives_follow_the_rules(spark, sf001):
    out = P.sample_unseen_negatives(spark, sf001).toPandas()
    pos = out[out.label == 1]
    neg = out[out.label == 0]
    hist = set(zip(pos.user_id, pos.item_id))
    pool = set(pos.item_id)
    assert not any((u, i) in hist for u, i in zip(neg.user_id, neg.item_id))
    assert set(neg.item_id) <= pool
    assert len(set(zip(neg.user_id, neg.item_id))) == len(neg)
    # every user gets min(their positives, unseen pool items) negatives
    n_pos = pos.groupby("user_id").size()
    n_neg = neg.groupby("user_id").size().reindex(n_pos.index, fill_value=0)
    for u in n_pos.index:
        assert n_neg[u] == min(n_pos[u], len(pool) - n_pos[u])


def test_unseen_negatives_for_a_user_who_saw_almost_everything(spark):
    from ratewise.operators.sampling import sample_unseen_negatives
    rows = [("heavy", f"i{k}") for k in range(9)] + [("light", "i0"), ("light", "i9")]
    df = spark.createDataFrame(rows, "user_id string, item_id string")
    out = sample_unseen_negatives(df).where(F.col("label") == 0).toPandas()
    assert list(out[out.user_id == "heavy"].item_id) == ["i9"]
    assert len(out[out.user_id == "light"]) == 2
