"""Reports against DuckDB, and the reading of trades against cases by hand."""

from decimal import Decimal

import pytest

from oracle import assert_same, run_sql
from ratewise.plans import reports as R
from ratewise.sources.html import TRADE_FIELDS

CASES = [(R.activity_report_job, R.ACTIVITY_REPORT_SQL), (R.enrich_pairs, R.ENRICH_PAIRS_SQL), (R.balance_classes, R.BALANCE_CLASSES_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, query, sql):
    for folder in (sf001, odd_dir):
        assert_same(query(spark, folder), run_sql(folder, sql))


def test_trades_are_typed_or_quarantined(spark):
    """Trades made up for the test: signs, commas and cents, a repeated row, and fields that can't be read."""
    def trade(qty, value, ticker="ABC", kind="S - Sale"):
        return tuple({"qty": qty, "value": value, "ticker": ticker, "trade_type": kind}.get(name, "x") for name in TRADE_FIELDS)
    good = [trade("-1,200", "-$1,234"), trade("+5", "+$0.5"), trade("7", "$1,000.25")]
    bad = [trade("1.5", "$3"), trade("3", "3"), trade(None, "$3"), trade("3", "$3", ""), trade("3", "$3", "ABC", None), trade("1" * 16, "$3"), trade(",", "$3")]
    typed, unreadable = R.typed_trades(spark.createDataFrame([*good, good[0], *bad], ", ".join(f"{name} string" for name in TRADE_FIELDS)))
    assert sorted((r.shares, r.amount) for r in typed.collect()) == [(-1200, Decimal("-1234.00")), (5, Decimal("0.50")), (7, Decimal("1000.25"))]
    assert unreadable.count() == len(bad)


def test_trade_totals_cover_every_readable_trade(spark, sf0001):
    typed, _ = R.typed_trades(R.extract_trade_rows(spark, sf0001))
    found = R.insider_trade_totals_job(spark, sf0001).collect()
    assert sum(r.n_trades for r in found) == typed.count() > 0
    assert sum(r["value"] for r in found) == sum(r.amount for r in typed.collect())
