"""Ingest jobs: the raw exports become typed tables, plus audits of what failed to parse.

``convert_all_to_parquet`` is the entry job of a load: it writes the four clean
tables together, so that a failure in one leaves none of the new tables
visible, and reports their row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import schema as S
from arrears.jobs.sqlparts import ACTIONS_CTE, LEDGER_CTE, PAYMENTS_CTE, WHITE_SPACE, day_first_sql, money_sql
from arrears.plans.tables import CleanTables
from arrears.session import output_root
from arrears.sources import ingest as I
from arrears.sources import quality as Q
from arrears.sources.months import Dated, load_months
from arrears.sources.raw import RawExport
from arrears.sources.sink import write_table, write_tables


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as the table ``name`` of a new run under the session's output folder, and read back."""
    return df.sparkSession.read.parquet(write_table(df, output_root(df.sparkSession), name))


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed payment table: one row per exported line, unusable text as null."""
    return _written(I.ingest_payments(RawExport(spark, root).payment_rows), "payments")


def ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the long ledger: one row per account and month with opening, accrued and paid."""
    return _written(I.ingest_ledger(RawExport(spark, root).ledger_sheet), "ledger")


def ingest_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Write the account flags as 0/1 doubles, one row per account."""
    return _written(I.ingest_accounts(RawExport(spark, root).acct_flags), "accounts")


def ingest_actions(spark: SparkSession, root: str) -> DataFrame:
    """Write the action log of the sheets in the manifest, with catalog code, name and stage."""
    raw = RawExport(spark, root)
    return _written(I.ingest_actions(raw.action_rows, raw.action_limits, raw.action_catalog), "actions")


def encode_flags_model(spark: SparkSession, root: str) -> DataFrame:
    """Account flags for models: yes 1.0, no 0.0, any other answer missing."""
    return I.encode_flags_model(RawExport(spark, root).acct_flags)


def money_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per money column group: non-null cells, parsed, failed, and parsed cells with white space."""
    raw = RawExport(spark, root)
    return Q.money_parse_audit(raw.ledger_sheet, raw.payment_rows)


def payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw payment lines set aside, with the first reason they cannot be used, as a table of their own."""
    return spark.read.parquet(write_payment_quarantine(spark, root))


def write_payment_quarantine(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the quarantined payment lines as the table ``payment_quarantine``; returns its path."""
    return write_table(Q.payment_quarantine(RawExport(spark, root).payment_rows), out or output_root(spark), "payment_quarantine")


def write_clean_tables(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Build the four clean tables of the load in ``root`` and write them under ``out`` together."""
    clean = CleanTables.lazy(spark, root)
    return write_tables(
        {"actions": clean.actions, "ledger": clean.ledger, "accounts": clean.accounts, "payments": clean.payments},
        out,
    )


def monthly_load(store: str, ledger: DataFrame, payments: DataFrame, actions: DataFrame) -> DataFrame:
    """Bring a delivery's typed tables into the month store ``store``: table, period, rows, and whether the month was rewritten.

    Only months whose rows differ from the stored ones are written; ``sources.months`` reads them back. The number of an
    action event depends on the whole delivery and does not count as a change.
    """
    delivered = {"ledger": Dated(ledger, "period"), "payments": Dated(payments, "pay_date"), "actions": Dated(actions, "action_date", ["event_id"])}
    return load_months(ledger.sparkSession, store, delivered).filter("rows > 0").select("table", "period", "rows", "rewritten")


def convert_all_to_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the four ingests, write the tables and return one row per table with its row count.

    The tables go to ``out``, by default the session's output folder. The
    counts are read back from the written tables, so they describe what was
    committed.
    """
    paths = write_clean_tables(spark, root, out or output_root(spark))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)


INGEST_PAYMENTS_SQL = f"WITH {PAYMENTS_CTE} SELECT account_id, pay_date, amount FROM payments"

INGEST_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT account_id, period, opening, accrued, paid FROM ledger"

_FLAG_MAX = ", ".join(f"max(CASE WHEN {f} = '{S.YES}' THEN 1.0 ELSE 0.0 END) AS {f}" for f in S.FLAG_COLUMNS)
INGEST_ACCOUNTS_SQL = f"SELECT account_id, {_FLAG_MAX} FROM acct_flags WHERE account_id IS NOT NULL GROUP BY account_id"

_FLAG_MODEL = ", ".join(
    f"max(CASE WHEN {f} = '{S.YES}' THEN 1.0 WHEN {f} = '{S.NO}' THEN 0.0 END) AS {f}" for f in S.FLAG_COLUMNS
)
ENCODE_FLAGS_MODEL_SQL = f"SELECT account_id, {_FLAG_MODEL} FROM acct_flags WHERE account_id IS NOT NULL GROUP BY account_id"

INGEST_ACTIONS_SQL = f"""WITH {ACTIONS_CTE}
SELECT row_number() OVER (ORDER BY source_file, sheet_row) AS event_id,
       source_file, sheet_row, account_id, action_date, code, action, stage
FROM actions"""

PAYMENT_QUARANTINE_SQL = f"""SELECT account_id, pay_date, amount,
       CASE WHEN account_id IS NULL THEN 'no_account'
            WHEN {day_first_sql('pay_date')} IS NULL THEN 'bad_date'
            ELSE 'bad_amount' END AS reason
FROM payment_rows
WHERE account_id IS NULL OR {day_first_sql('pay_date')} IS NULL OR {money_sql('amount')} IS NULL"""

MONEY_PARSE_AUDIT_SQL = f"""WITH cells AS (
    SELECT 'ledger_sheet' AS source, regexp_extract(name, '_([a-z]+)$', 1) AS metric, value AS raw
    FROM ledger_sheet UNPIVOT (value FOR name IN (COLUMNS('^m[0-9]+_[0-9]+_(start|accr|paid)$')))
    UNION ALL
    SELECT 'payment_rows', 'amount', amount FROM payment_rows WHERE amount IS NOT NULL
)
SELECT source, metric, count(*) AS cells,
       count({money_sql('raw')}) AS parsed,
       count(*) - count({money_sql('raw')}) AS failed,
       count(CASE WHEN {money_sql('raw')} IS NOT NULL AND regexp_matches(raw, '{WHITE_SPACE}') THEN 1 END) AS spaced
FROM cells GROUP BY source, metric"""
