"""Month stores: unchanged months keep their files, and a stopped load is never seen."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from arrears.jobs import ingest
from arrears.sources import sink
from arrears.sources.months import Dated, load_months, read_months, state

SCHEMA = "id bigint, day date, amount decimal(18,2)"


def _rows(spark, *months, extra=()):
    days = [dt.date(2025, m, d) for m in months for d in (1, 15, 15)]
    return spark.createDataFrame([(i % 2, d, None) for i, d in enumerate(days)] + list(extra), SCHEMA).repartition(3)


def test_only_changed_months_are_rewritten(spark):
    store = tempfile.mkdtemp(prefix="arrears-months-")
    load = lambda rows: {(r.table, r.period): (r.rows, r.rewritten) for r in load_months(spark, store, {"t": Dated(rows, "day", ["id"])}).collect()}
    march = ("t", dt.date(2025, 3, 1))
    assert load(_rows(spark, 1, 2, 3)) == {("t", dt.date(2025, m, 1)): (3, True) for m in (1, 2, 3)}
    files = set(glob.glob(f"{store}/loads/*/t/*/*.parquet"))

    refund = (9, dt.date(2025, 2, 3), Decimal(1))
    second = _rows(spark, 1, 2, 3, 4, extra=[refund, (9, None, Decimal(5))])
    got = load(second)
    assert got.pop(("t", None)) == (1, True)
    assert {p.month: r for (_, p), r in got.items()} == {1: (3, False), 2: (4, True), 3: (3, False), 4: (3, True)}
    assert files <= set(glob.glob(f"{store}/loads/*/t/*/*.parquet"))
    assert sorted(map(str, read_months(spark, store, "t").collect())) == sorted(map(str, second.collect()))
    assert not any(rewritten for _, rewritten in load(second).values())
    assert load(second.union(second.filter("day = DATE'2025-03-01'")))[march] == (4, True)

    narrow = read_months(spark, store, "t", dt.date(2025, 3, 20), dt.date(2025, 3, 31))
    assert {r.day.month for r in narrow.collect()} == {3} and all("2025-03-01" in f for f in narrow.inputFiles())
    load(second.limit(0))
    assert read_months(spark, store, "t").schema == second.schema and read_months(spark, store, "t").isEmpty()


def test_a_stopped_load_leaves_the_state_before(spark):
    store = tempfile.mkdtemp(prefix="arrears-months-")
    first = _rows(spark, 1, 2)
    load_months(spark, store, {"a": Dated(first, "day"), "b": Dated(first, "day")})
    before = state(spark, store).collect()
    # Made to fail while the second table is written.
    broken = first.selectExpr("id", "day", "CAST(raise_error('stopped') AS DECIMAL(18,2)) AS amount")
    with pytest.raises(PySparkException):
        load_months(spark, store, {"a": Dated(_rows(spark, 1, 3), "day"), "b": Dated(broken, "day")})
    assert state(spark, store).collect() == before
    assert read_months(spark, store, "a").count() == 6


def test_results_of_two_loads_stay_readable(spark, small_dir, odd_dir):
    first = ingest.ingest_payments(spark, small_dir)
    rows = first.count()
    second = ingest.ingest_payments(spark, odd_dir)
    assert (first.count(), second.count()) == (rows, spark.read.parquet(f"{odd_dir}/payment_rows.parquet").count())
    assert sink.latest(spark, ingest.output_root(spark), "payments").count() == second.count()


def test_months_with_a_leading_zero_are_read(spark):
    from arrears.sources.ingest import ingest_ledger
    from arrears.sources.quality import money_parse_audit

    sheet = spark.createDataFrame([(1, "10,50", "2", "1")], "account_id bigint, m2025_01_start string, m2025_01_accr string, m2025_1_paid string")
    assert [(str(r.period), str(r.opening)) for r in ingest_ledger(sheet).collect()] == [("2025-01-01", "10.50")]
    payments = spark.createDataFrame([], "account_id bigint, pay_date string, amount string")
    assert {r.metric: r.parsed for r in money_parse_audit(sheet, payments).collect()}["start"] == 1
