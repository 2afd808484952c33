"""The streaming payment ingest equals the batch ingest and never appends a file twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from arrears.jobs import ingest
from arrears.streaming.payments import start_payment_ingest
from tests.conftest import assert_same_rows, rows_of_spark


def test_stream_matches_batch_and_resumes(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="arrears-stream-")
    landing, table, checkpoint = f"{work}/landing", f"{work}/payments", f"{work}/checkpoint"
    rows = pq.read_table(f"{odd_dir}/payment_rows.parquet")
    half = rows.num_rows // 2
    os.makedirs(landing)
    # First run sees one export file; the second run picks up the next one only.
    pq.write_table(rows.slice(0, half), f"{landing}/export-1.parquet")
    start_payment_ingest(spark, landing, table, checkpoint, once=True).awaitTermination()
    pq.write_table(rows.slice(half), f"{landing}/export-2.parquet")
    start_payment_ingest(spark, landing, table, checkpoint, once=True).awaitTermination()
    # A rerun with nothing new appends nothing.
    start_payment_ingest(spark, landing, table, checkpoint, once=True).awaitTermination()
    cols = ["account_id", "pay_date", "amount"]
    got = rows_of_spark(spark.read.parquet(table), cols)
    want = rows_of_spark(ingest.ingest_payments(spark, odd_dir), cols)
    assert_same_rows(got, want, cols)
