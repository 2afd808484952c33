"""Delimited-text source and sinks, and the stored training panel, round-trip exactly."""

from __future__ import annotations

import glob
import tempfile

from arrears.jobs import  ingest
from arrears.sources import ingest as I
from arrears.sources.raw import RawExport, read_payments_csv
from tests.conftest import assert_same_rows, rows_of_spark


def test_payment_csv_reads_like_the_parquet_export(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="arrears-csv-") + "/payments"
    RawExport(spark, odd_dir).payment_rows.write.csv(folder, sep=";", header=True)
    got = I.ingest_payments(read_payments_csv(spark, folder))
    cols = ["account_id", "pay_date", "amount"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(ingest.ingest_payments(spark, odd_dir), cols), cols)
