"""The clean tables of one load, built from the raw exports and kept as Parquet for reuse.

Every feature job starts from the same four clean tables (payments, ledger,
actions, accounts) and the list of active accounts. Building them means parsing every text cell and
reshaping the wide sheet, so they are built once per load and written under
the session's shared checkpoint folder, in a folder named by a fingerprint
of the raw files (path, size and modification time of every file) and of the
parsing rules' version. Each build has a folder of its own there and counts
once its marker is written, so jobs that start together never disturb each
other: later jobs read the first complete build by name. A later
job on the same, unchanged load reads the Parquet tables; a changed export
gets a new fingerprint and is built afresh. This also cuts the lineage: a
lost executor recomputes from the clean tables, not from the raw text.

All clean tables are dealt by account into the same number of buckets, which
grows with the load. Nearly every feature is computed account by account, so
Spark reads the buckets as they are and need not shuffle the tables for each
of them, and a task holds the accounts of one bucket, however large the load.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arrears import schema as S
from arrears.catalog import CatalogAction, catalog_actions
from arrears.session import checkpoint_root, free_finished_steps
from arrears.sources.buckets import bucketed_table, write_bucketed
from arrears.sources.ingest import ingest_accounts, ingest_actions, ingest_ledger, ingest_payments
from arrears.sources.raw import RAW_TABLES, RawExport
from arrears.sources.sink import complete_runs, file_system, mark_complete, run_folder

CLEAN_TABLES = {
    "payments": S.PAYMENTS,
    "ledger": S.LEDGER,
    "actions": S.ACTIONS,
    "accounts": S.ACCOUNTS,
    "active": StructType([S.ACCOUNTS["account_id"]]),
}
#: Tables in which an account may have any number of rows; the others hold one for each account, or each of its months.
BUSY_TABLES = ("payments", "actions")
#: Part of the key of the stored tables: raise it whenever the parsing rules change.
PARSER_VERSION = 4
#: Bytes of raw files for each bucket of the clean tables.
BUCKET_BYTES = 2_000_000
LEAST_BUCKETS = 8
# Folders already built or found in this process, by (checkpoint root, fingerprint).
_known: dict[tuple[str, str], str] = {}
# Catalog rows already read in this process, by stored folder (the fingerprint covers the catalog file).
_catalogs: dict[str, list[CatalogAction]] = {}


def raw_fingerprint(spark: SparkSession, root: str) -> str:
    """Hash of the clean-table layout and of the path, size and modification time of every raw file under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    # The stored layout is part of the key: a new set of clean tables is built afresh.
    h.update(f"{PARSER_VERSION}:{','.join(CLEAN_TABLES)}".encode())
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            h.update(f"{name}:missing;".encode())
            continue
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:24]


def bucket_count(spark: SparkSession, root: str) -> int:
    """Buckets of the clean tables of the raw files under ``root``; the same for every session, since the files decide."""
    size = 0
    for name in RAW_TABLES:
        fs, path = file_system(spark, f"{root.rstrip('/')}/{name}.parquet")
        size += fs.getContentSummary(path).getLength() if fs.exists(path) else 0
    return max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))


class CleanTables:
    """Typed payments, ledger, actions and accounts of a raw export, plus its catalog.

    ``CleanTables.read`` returns tables read from the Parquet copy of the
    load, building it first if needed; ``CleanTables.lazy`` returns the same
    tables as lazy plans over the raw export.
    """

    def __init__(self, raw: RawExport, stored: str | None = None, buckets: int = 0):
        self.raw = raw
        self.stored = stored
        self.buckets = buckets

    @classmethod
    def lazy(cls, spark: SparkSession, root: str) -> "CleanTables":
        return cls(RawExport(spark, root))

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "CleanTables":
        # Tables in buckets by account are then joined on account and day, too, without being dealt anew.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        raw = RawExport(spark, root)
        base = checkpoint_root(spark).rstrip("/")
        key = raw_fingerprint(spark, root)
        buckets = bucket_count(spark, root)
        folder = _known.get((base, key))
        if folder is None:
            builds = f"{base}/arrears-clean/{key}"
            built = complete_runs(spark, builds)
            if built:
                folder = built[0]
            else:
                folder = run_folder(builds)
                lazy = cls(raw, buckets=buckets)
                for name, schema in CLEAN_TABLES.items():
                    write_bucketed(getattr(lazy, name), f"{folder}/{name}", schema, "account_id", buckets, busy_keys=name in BUSY_TABLES)
                    free_finished_steps(spark)
                mark_complete(spark, folder)
            _known[(base, key)] = folder
        return cls(raw, folder, buckets)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def _read(self, name: str) -> DataFrame:
        return bucketed_table(self.spark, f"{self.stored}/{name}", CLEAN_TABLES[name], "account_id", self.buckets)

    @cached_property
    def payments(self) -> DataFrame:
        if self.stored:
            return self._read("payments")
        return ingest_payments(self.raw.payment_rows)

    @cached_property
    def ledger(self) -> DataFrame:
        if self.stored:
            return self._read("ledger")
        sheet = self.raw.ledger_sheet
        # Dealt by account before the months are spread out: a sheet row is far smaller than its month rows.
        return ingest_ledger(sheet.repartition(self.buckets, "account_id") if self.buckets else sheet)

    @cached_property
    def actions(self) -> DataFrame:
        if self.stored:
            return self._read("actions")
        return ingest_actions(self.raw.action_rows, self.raw.action_limits, self.raw.action_catalog)

    @cached_property
    def accounts(self) -> DataFrame:
        if self.stored:
            return self._read("accounts")
        return ingest_accounts(self.raw.acct_flags)

    @cached_property
    def active(self) -> DataFrame:
        """Accounts with a non-zero (or missing) ledger cell: needs the sheet's cells, not the averaged ledger."""
        if self.stored:
            return self._read("active")
        from arrears.operators.ledger import active_accounts

        return active_accounts(self.raw.ledger_sheet)

    @property
    def catalog(self) -> DataFrame:
        return self.raw.action_catalog

    @cached_property
    def all_codes(self) -> list[CatalogAction]:
        """Every catalog action, the control (code 0) included."""
        if self.stored is None:
            return catalog_actions(self.catalog)
        if self.stored not in _catalogs:
            _catalogs[self.stored] = catalog_actions(self.catalog)
        return _catalogs[self.stored]

    @cached_property
    def codes(self) -> list[CatalogAction]:
        """The real actions (codes other than the control)."""
        return [a for a in self.all_codes if a.code != 0]
