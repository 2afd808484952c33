"""Payment jobs: clearance dates, current debt, recency and payer statistics.

Payments enter every feature as dated lines (known account and date). Before
any per-account work they are summed per account and day with partial
aggregation, so the bulk payer that holds a tenth of the lines costs one row
per day, not one per line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from arrears import schema as S
from arrears.jobs.sqlparts import LEDGER_CTE, PAYMENTS_CTE, date_sql
from arrears.operators import ledger as L
from arrears.operators import payments as PM
from arrears.plans import snapshot as P
from arrears.plans.tables import CleanTables

D = S.DEFAULT_AS_OF
K = S.DEFAULT_LOOKBACK_MONTHS
# The as-of date of the payer summary.
PAYER_SUMMARY_DATE = _dt.date(2026, 4, 23)


def clearance_dates(spark: SparkSession, root: str) -> DataFrame:
    """For each cleared ledger month, the last payment date within it."""
    t = CleanTables.read(spark, root)
    return PM.clearance_dates(L.ledger_debt_status(t.ledger), t.payments)


def days_since_clearance_snapshot(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Days from the clearance date of the latest cleared visible month to ``d``; 9999 without one."""
    t = CleanTables.read(spark, root)
    return P.days_since_clearance(t.ledger, t.payments, d)


def debt_episode_start(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Start of each account's current debt episode as of ``d``."""
    t = CleanTables.read(spark, root)
    return P.debt_episode_start(t.ledger, t.payments, d)


def current_debt_asof(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Latest known opening balance less the payments since that month began, through ``d``."""
    t = CleanTables.read(spark, root)
    return P.current_debt(t.ledger, t.payments, d)


def payment_recency_frequency(spark: SparkSession, root: str, d: _dt.date | None = None, k: int = K) -> DataFrame:
    """Days since the last payment and payments in the last k months; ``d`` defaults to the latest payment."""
    return PM.payment_recency_frequency(CleanTables.read(spark, root).payments, d, k)


def payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payments with a known amount per account."""
    return PM.payment_counts(CleanTables.read(spark, root).payments)


def payer_summary(spark: SparkSession, root: str, d: _dt.date = PAYER_SUMMARY_DATE, k: int = K) -> DataFrame:
    """Payers, accounts that paid by ``d``, and those among them with no payment in the last k months."""
    return PM.payer_summary(CleanTables.read(spark, root).payments, d, k)


_D = date_sql(D)
_BOTH = f"{LEDGER_CTE}, {PAYMENTS_CTE}"
_VISIBLE = f"""visible AS (SELECT * FROM status WHERE period < {_D}),
universe AS (SELECT DISTINCT account_id FROM visible)"""

CLEARANCE_DATES_SQL = f"""WITH {_BOTH}
SELECT s.account_id, s.period, max(p.pay_date) AS clearance_date
FROM status s JOIN dated p
  ON p.account_id = s.account_id AND CAST(date_trunc('month', p.pay_date) AS DATE) = s.period
WHERE s.end_balance <= 0
GROUP BY s.account_id, s.period"""

_DAYS_SINCE_CLEARANCE = f"""{_BOTH}, {_VISIBLE},
last_cleared AS (SELECT account_id, max(period) AS period FROM visible WHERE end_balance <= 0 GROUP BY account_id),
clearance AS (
    SELECT s.account_id, s.period, max(p.pay_date) AS clearance_date
    FROM status s JOIN dated p
      ON p.account_id = s.account_id AND CAST(date_trunc('month', p.pay_date) AS DATE) = s.period
    WHERE s.end_balance <= 0 GROUP BY s.account_id, s.period
),
dsc AS (
    SELECT u.account_id, CAST(coalesce({_D} - c.clearance_date, {S.NO_CLEARANCE_DAYS}) AS BIGINT) AS days_since_clearance
    FROM universe u LEFT JOIN last_cleared l USING (account_id)
    LEFT JOIN clearance c ON c.account_id = l.account_id AND c.period = l.period
)"""

DAYS_SINCE_CLEARANCE_SNAPSHOT_SQL = f"WITH {_DAYS_SINCE_CLEARANCE} SELECT account_id, days_since_clearance FROM dsc"

DEBT_EPISODE_START_SQL = f"""WITH {_DAYS_SINCE_CLEARANCE}
SELECT account_id, CAST({_D} - CAST(days_since_clearance AS INTEGER) AS DATE) AS debt_start_date FROM dsc"""

CURRENT_DEBT_ASOF_SQL = f"""WITH {_BOTH}, {_VISIBLE},
state AS (
    SELECT account_id, max(period) AS latest_period,
           arg_max(opening, period) FILTER (WHERE opening IS NOT NULL) AS opening
    FROM visible GROUP BY account_id
),
since AS (
    SELECT s.account_id, sum(p.amount) AS paid
    FROM state s JOIN dated p ON p.account_id = s.account_id AND p.pay_date BETWEEN s.latest_period AND {_D}
    GROUP BY s.account_id
)
SELECT s.account_id, CAST(s.opening - coalesce(x.paid, 0) AS DECIMAL(18,2)) AS current_debt
FROM state s LEFT JOIN since x USING (account_id)"""

PAYMENT_RECENCY_FREQUENCY_SQL = f"""WITH {PAYMENTS_CTE}, d AS (SELECT max(pay_date) AS d FROM dated)
SELECT account_id, CAST(d.d - max(pay_date) AS BIGINT) AS days_since_last_payment,
       count(*) FILTER (WHERE pay_date >= CAST(d.d - INTERVAL {K} MONTH AS DATE)) AS payments_last_km
FROM dated, d WHERE pay_date <= d.d GROUP BY account_id, d.d"""

PAYMENT_COUNTS_SQL = f"""WITH {PAYMENTS_CTE}
SELECT account_id, count(amount) AS n_payments FROM payments WHERE account_id IS NOT NULL GROUP BY account_id"""

_PD = date_sql(PAYER_SUMMARY_DATE)
PAYER_SUMMARY_SQL = f"""WITH {PAYMENTS_CTE}, recent AS (
    SELECT account_id,
           count(*) FILTER (WHERE pay_date >= CAST({_PD} - INTERVAL {K} MONTH AS DATE)) AS n
    FROM dated WHERE pay_date <= {_PD} GROUP BY account_id
)
SELECT (SELECT count(DISTINCT account_id) FROM dated) AS payers,
       (SELECT count(*) FROM recent) AS recent_rows,
       (SELECT count(*) FROM recent WHERE n = 0) AS lapsed"""
