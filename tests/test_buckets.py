"""The clean tables lie in buckets by account, so work by account does not shuffle them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrears.operators.actions import event_keys
from arrears.operators.ledger import active_accounts
from arrears.plans.tables import CleanTables
from arrears.session import stored_columns
from arrears.sources.buckets import bucketed_table, write_bucketed


def _shuffled(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_active_accounts_have_a_cell_that_is_not_zero(spark):
    # Made-up sheet: zeros only, a late amount, an unreadable cell, an empty cell, no account.
    rows = [(1, "0,00", "0"), (2, "0,00", "5,10"), (3, "0", "#"), (4, None, "0"), (None, "7", "7"), (2, "0", "0")]
    sheet = spark.createDataFrame(rows, "account_id bigint, m2025_1_start string, m2025_2_paid string")
    assert sorted(r.account_id for r in active_accounts(sheet).collect()) == [2, 3, 4]


def test_a_busy_account_is_written_by_several_tasks(spark, tmp_path):
    # Made-up payments: one account has nearly all of them.
    rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(7).alias("account_id"), F.hash("id").alias("amount"))
    advised = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advised)
    spark.conf.set(advised, "100k")
    try:
        write_bucketed(rows, f"{tmp_path}/paid", rows.schema, "account_id", 8, busy_keys=True)
    finally:
        spark.conf.set(advised, before)
    written = bucketed_table(spark, f"{tmp_path}/paid", rows.schema, "account_id", 8)
    assert _shuffled(written.groupBy("account_id").count()) == 0
    assert written.exceptAll(rows).isEmpty() and written.count() == 200_000
    files = spark.read.parquet(f"{tmp_path}/paid").groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] < 100_000


def test_kept_tables_are_compressed_well(spark, tmp_path):
    rows = spark.range(100).withColumn("amount", F.col("id") * 0.5)
    write_bucketed(rows, f"{tmp_path}/kept", rows.schema, "id", 2)
    files = spark.read.parquet(f"{tmp_path}/kept").inputFiles() + stored_columns(rows).inputFiles()
    assert files and all(".zstd." in f for f in files)
