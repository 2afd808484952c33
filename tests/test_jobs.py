"""Jobs without reference SQL: the split, the table writer, the action ingest's checks."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from arrears.jobs import events, ingest
from arrears.sources import ingest as I
from arrears.sources.raw import RawExport
from arrears.sources.sink import latest
from tests.conftest import table_dir


def test_split_is_seeded_exact_once_and_near_thirty_percent(spark):
    root = table_dir("sf0.01")
    split = events.train_test_split(spark, root)
    n = split.count()
    assert n >= 10_000
    assert split.select("account_id", "as_of").distinct().count() == n
    share = split.filter("is_test").count() / n
    assert abs(share - 0.3) <= 0.01
    again = events.train_test_split(spark, root).repartition(7)
    joined = split.join(again.withColumnRenamed("is_test", "again"), ["account_id", "as_of"])
    assert joined.filter(F.col("is_test") != F.col("again")).count() == 0


def test_convert_all_writes_four_tables_and_reruns_cleanly(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="arrears-convert-")
    first = {r.table: r.rows for r in ingest.convert_all_to_parquet(spark, odd_dir, out).collect()}
    want = {
        "actions": ingest.ingest_actions(spark, odd_dir).count(),
        "ledger": ingest.ingest_ledger(spark, odd_dir).count(),
        "accounts": ingest.ingest_accounts(spark, odd_dir).count(),
        "payments": ingest.ingest_payments(spark, odd_dir).count(),
    }
    assert first == want
    second = {r.table: r.rows for r in ingest.convert_all_to_parquet(spark, odd_dir, out).collect()}
    assert second == want
    assert latest(spark, out, "payments").count() == want["payments"]


def test_action_ids_are_unique_and_unknown_titles_fail(spark, odd_dir):
    actions = ingest.ingest_actions(spark, odd_dir)
    assert actions.select("event_id").distinct().count() == actions.count()
    raw = RawExport(spark, odd_dir)
    # A catalog that lacks one real title must stop the ingest.
    short = raw.action_catalog.filter(F.col("code") != 3)
    with pytest.raises(I.UnknownActionTitle):
        I.ingest_actions(raw.action_rows, raw.action_limits, short)
