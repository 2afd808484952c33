"""Exports that lack a column or order them differently, and the stored clean tables of a load."""

from __future__ import annotations

import tempfile

from arrears.operators import ledger as L
from arrears.plans import tables
from arrears.sources.raw import read_payments_csv


def test_a_missing_ledger_column_reads_as_zero_in_the_report(spark):
    # Made-up sheet without accruals: account 1 owes 10 in January, account 2 has only zeros.
    sheet = spark.createDataFrame([(1, "10,00", "0"), (2, "0", "0")], "account_id bigint, m2025_1_start string, m2025_1_paid string")
    assert [r.debtors for r in L.monthly_debtors(sheet).collect()] == [1]
    assert sorted(r.account_id for r in L.complete_accounts(sheet).collect()) == [1, 2]
    assert [r.account_id for r in L.active_accounts(sheet).collect()] == [1]
    no_paid = sheet.drop("m2025_1_paid")
    assert [r.debtors for r in L.monthly_debtors(no_paid).collect()] == [1]


def test_csv_columns_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="arrears-csv-")
    with open(f"{folder}/export.csv", "w", encoding="utf-8") as f:
        f.write("amount;note;account_id;pay_date\n5,00;x;7;01.02.2025\n")
    assert [tuple(r) for r in read_payments_csv(spark, folder).collect()] == [(7, "01.02.2025", "5,00", None)]


def test_stored_tables_follow_the_parser_and_survive_a_second_build(spark, small_dir, monkeypatch):
    first = tables.CleanTables.read(spark, small_dir)
    assert tables.CleanTables.read(spark, small_dir).stored == first.stored
    monkeypatch.setattr(tables, "_known", {})
    assert tables.CleanTables.read(spark, small_dir).stored.split(":")[-1] == first.stored.split(":")[-1]
    # A job that started at the same time sees no complete build and makes its own; the first stays readable.
    monkeypatch.setattr(tables, "_known", {})
    monkeypatch.setattr(tables, "complete_runs", lambda *_: [])
    second = tables.CleanTables.read(spark, small_dir)
    assert second.stored != first.stored
    assert second.ledger.count() == spark.read.parquet(f"{first.stored}/ledger").count()
    before = tables.raw_fingerprint(spark, small_dir)
    monkeypatch.setattr(tables, "PARSER_VERSION", tables.PARSER_VERSION + 1)
    assert tables.raw_fingerprint(spark, small_dir) != before
