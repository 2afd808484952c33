"""The snapshot panel agrees with the snapshot feature jobs it is built from."""

from __future__ import annotations

from arrears.jobs import events, snapshot
from tests.conftest import assert_same_rows, rows_of_spark


def test_panel_matches_parts(spark, odd_dir):
    panel = snapshot.action_features_snapshot(spark, odd_dir).cache()
    feats = snapshot.debt_features_snapshot(spark, odd_dir)
    cols = feats.columns
    assert_same_rows(rows_of_spark(panel.select(*cols), cols), rows_of_spark(feats, cols), cols)
    assert panel.count() == panel.select("account_id").distinct().count()

    priors = {r.action: r.prior for r in events.action_success_prior(spark, odd_dir).collect()}
    weighted = {(r.account_id, r.action): r.success_rate for r in snapshot.action_response_weighted(spark, odd_dir).collect()}
    actions = [c[len("success_rate_"):] for c in panel.columns if c.startswith("success_rate_")]
    for row in panel.select("account_id", *[f"success_rate_{a}" for a in actions]).collect():
        for a in actions:
            want = weighted.get((row.account_id, a))
            want = priors.get(a, 0.0) if want is None else want
            assert abs(row[f"success_rate_{a}"] - want) < 1e-9
