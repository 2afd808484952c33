"""What several results need of an account is computed once, and without sorting where a sum or a maximum will do."""

from __future__ import annotations

import datetime as _dt
from arrears.plans import events as E
from arrears.plans import snapshot as P
from arrears.plans.tables import CleanTables

D = _dt.date(2026, 1, 4)


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _month_sorts(df) -> int:
    return sum("Sort [" in line and "midx" in line for line in _plan(df))


def test_response_rates_need_no_sorted_months(spark, small_dir):
    t = CleanTables.read(spark, small_dir)
    assert _month_sorts(P.action_response_weighted(t.ledger, t.payments, t.actions, D)) == 0


def test_action_features_read_each_action_without_looking_it_up_again(spark, small_dir):
    t = CleanTables.read(spark, small_dir)
    features = P.action_features_snapshot(t.ledger, t.payments, t.actions, t.codes, {}, D)
    assert not [line for line in _plan(features) if "source_file" in line]
    assert _month_sorts(features) == 1


def test_the_hold_out_is_known_from_a_row_itself(spark):
    rows = spark.range(2000).selectExpr("id AS account_id", "date'2025-01-01' AS as_of", "id % 3 AS code")
    marked = rows.withColumn("is_test", E.held_out(0.3, 44))
    assert sorted(marked.drop("code").collect()) == sorted(E.train_test_split(rows, 0.3, 44).collect())
    assert 500 < marked.filter("is_test").count() < 700
