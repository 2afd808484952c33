"""Readers of the raw exports stored as Parquet tables, one folder of tables per load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import schema as S

RAW_TABLES = ("acct_flags", "ledger_sheet", "payment_rows", "action_rows", "action_limits", "action_catalog")

_FIXED = {
    "acct_flags": S.ACCT_FLAGS,
    "payment_rows": S.PAYMENT_ROWS,
    "action_rows": S.ACTION_ROWS,
    "action_limits": S.ACTION_LIMITS,
    "action_catalog": S.ACTION_CATALOG,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; tables of known layout are read with their fixed schema.

    The wide ledger sheet keeps the columns it has, because its width grows with
    the months exported; all of its cells are text.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    fixed = _FIXED.get(name)
    if fixed is None:
        return spark.read.parquet(path)
    return spark.read.schema(fixed).parquet(path)


@dataclass(frozen=True)
class RawExport:
    """The raw exports of one load, read lazily from a folder of Parquet tables."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def payment_rows(self) -> DataFrame:
        return self.table("payment_rows")

    @property
    def ledger_sheet(self) -> DataFrame:
        return self.table("ledger_sheet")

    @property
    def acct_flags(self) -> DataFrame:
        return self.table("acct_flags")

    @property
    def action_rows(self) -> DataFrame:
        return self.table("action_rows")

    @property
    def action_limits(self) -> DataFrame:
        return self.table("action_limits")

    @property
    def action_catalog(self) -> DataFrame:
        return self.table("action_catalog")


def read_payments_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a payment export in delimited text (header, ``;`` separator) in the layout of ``payment_rows``.

    Columns are found by their names in the header, in any order; one that is
    missing reads as null, others are left out. All files of one export share
    their header. The result goes through the same ingest as the Parquet export.
    """
    text = spark.read.csv(path, sep=sep, header=True, encoding="UTF-8")
    known = {c.strip(): c for c in text.columns}
    return text.select(
        *[(F.col(f"`{known[f.name]}`") if f.name in known else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in S.PAYMENT_ROWS]
    )
