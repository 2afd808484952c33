"""Ledger jobs: populations, month-end balances and the ledger window features of one as-of date.

The snapshot date defaults to 2026-01-04 and the look-back to k = 3 months.
Every window feature comes from one pass of ``operators.ledger.anchor_features``
over the long ledger, so all of them share one shuffle and one sort by
account.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import schema as S
from arrears.jobs.sqlparts import LEDGER_CELLS_CTE, LEDGER_CTE, date_sql
from arrears.operators import ledger as L
from arrears.plans import snapshot as P
from arrears.plans.tables import CleanTables
from arrears.sources.raw import RawExport

D = S.DEFAULT_AS_OF
K = S.DEFAULT_LOOKBACK_MONTHS


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return CleanTables.read(spark, root).ledger


def monthly_debtors_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct debtor accounts per month of the turnover sheet, in month order."""
    return L.monthly_debtors(RawExport(spark, root).ledger_sheet)


def active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with any non-zero ledger cell; a missing or unreadable cell counts as non-zero."""
    return L.active_accounts(RawExport(spark, root).ledger_sheet)


def complete_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with at least one fully filled sheet row, and how many such rows."""
    return L.complete_accounts(RawExport(spark, root).ledger_sheet)


def limit_cohort(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The ``n`` smallest active account numbers, an optional cap on a run."""
    return L.limit_cohort(L.active_accounts(RawExport(spark, root).ledger_sheet), n)


def ledger_debt_status(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balance and debtor status of every ledger month."""
    return L.ledger_debt_status(_ledger(spark, root))


def account_universe(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Accounts with a ledger month visible on ``d``, with the count and range of those months."""
    return P.account_universe(_ledger(spark, root), d)


def latest_ledger_state(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Latest visible month and the latest known opening and month-end balance of each account."""
    return P.latest_ledger_state(_ledger(spark, root), d)


def last_cleared_month(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Latest visible month in which each account's balance was cleared."""
    return P.last_cleared_month(_ledger(spark, root), d)


def _snapshot_column(spark: SparkSession, root: str, d: _dt.date, k: int, column: str, name: str) -> DataFrame:
    snap = P.ledger_snapshot(_ledger(spark, root), d, k)
    return snap.select("account_id", F.col(column).alias(name))


def consecutive_debt_months(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Run of latest visible months that ended in debt."""
    snap = P.ledger_snapshot(_ledger(spark, root), d)
    return snap.select("account_id", F.col("consecutive_debt_months").cast("bigint").alias("consecutive_debt_months"))


def payment_fraction_12m(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Share of the last twelve months' ledger rows with a payment."""
    return _snapshot_column(spark, root, d, K, "payment_fraction_12m", "payment_fraction_12m")


def payment_accrual_ratio_lagged(spark: SparkSession, root: str, d: _dt.date = D, k: int = K) -> DataFrame:
    """Recent payments over the bills they pay, each bill paired with the next month's payment."""
    return _snapshot_column(spark, root, d, k, "payment_accrual_ratio_lagged", "payment_accrual_ratio_km")


def payment_accrual_ratio_plain(spark: SparkSession, root: str, d: _dt.date = D, k: int = K) -> DataFrame:
    """Recent payments over recent accruals, without the one-month lag."""
    return _snapshot_column(spark, root, d, k, "payment_accrual_ratio_plain", "payment_accrual_ratio_km")


def balance_trend_recent(spark: SparkSession, root: str, d: _dt.date = D, k: int = K) -> DataFrame:
    """Least-squares slope of the month-end balance over the last k+1 visible months, oldest first."""
    return _snapshot_column(spark, root, d, k, "balance_trend_recent", "balance_trend_slope_km")


def balance_trend_history(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Slope of the month-end balance over all visible months taken newest first."""
    return _snapshot_column(spark, root, d, K, "balance_trend_history", "balance_trend_slope_km")


def debt_to_avg_accrual(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Latest month-end balance in units of the recent average monthly bill."""
    return _snapshot_column(spark, root, d, K, "debt_to_avg_accrual", "debt_to_avg_accrual_3m")


# Reference SQL, as of the default date and look-back.
_D = date_sql(D)
_VISIBLE = f"""{LEDGER_CTE}, visible AS (SELECT * FROM status WHERE period < {_D}),
universe AS (SELECT DISTINCT account_id FROM visible)"""


def _window(lo_months: int, hi_months: int = 0) -> str:
    # Rows with d - lo months <= period < d - hi months, with month arithmetic clamped.
    return (
        f"period >= CAST({_D} - INTERVAL {lo_months} MONTH AS DATE) "
        f"AND period < CAST({_D} - INTERVAL {hi_months} MONTH AS DATE)"
    )


MONTHLY_DEBTORS_REPORT_SQL = f"""WITH {LEDGER_CELLS_CTE}, complete AS (
    SELECT sheet_row_id FROM parsed_cells GROUP BY sheet_row_id
    HAVING bool_and(raw IS NOT NULL) AND bool_and(account_id IS NOT NULL)
), per_row AS (
    SELECT c.sheet_row_id, c.account_id, c.period,
           sum(CASE WHEN metric = 'start' THEN coalesce(v, 0) END)
             - sum(CASE WHEN metric = 'paid' THEN coalesce(v, 0) END) AS eb
    FROM parsed_cells c JOIN complete USING (sheet_row_id)
    GROUP BY c.sheet_row_id, c.account_id, c.period
)
SELECT period, strftime(period, '%m-%Y') AS month, count(DISTINCT account_id) AS debtors
FROM per_row WHERE eb > 0 GROUP BY period ORDER BY period"""

ACTIVE_ACCOUNTS_SQL = f"""WITH {LEDGER_CELLS_CTE}
SELECT account_id FROM parsed_cells WHERE account_id IS NOT NULL
GROUP BY account_id HAVING bool_or(v IS NULL OR v <> 0)"""

COMPLETE_ACCOUNTS_SQL = f"""WITH {LEDGER_CELLS_CTE}, complete AS (
    SELECT sheet_row_id, any_value(account_id) AS account_id FROM parsed_cells GROUP BY sheet_row_id
    HAVING bool_and(raw IS NOT NULL) AND bool_and(account_id IS NOT NULL)
)
SELECT account_id, count(*) AS n_rows FROM complete GROUP BY account_id"""

LIMIT_COHORT_SQL = f"""WITH {LEDGER_CELLS_CTE}, active AS (
    SELECT account_id FROM parsed_cells WHERE account_id IS NOT NULL
    GROUP BY account_id HAVING bool_or(v IS NULL OR v <> 0)
)
SELECT account_id FROM active ORDER BY account_id LIMIT 1000"""

LEDGER_DEBT_STATUS_SQL = f"""WITH {LEDGER_CTE}
SELECT account_id, period, end_balance,
       CASE WHEN end_balance > 0 THEN 'debtor' WHEN end_balance <= 0 THEN 'cleared' END AS status
FROM status"""

ACCOUNT_UNIVERSE_SQL = f"""WITH {_VISIBLE}
SELECT account_id, count(*) AS months, min(period) AS first_period, max(period) AS last_period
FROM visible GROUP BY account_id"""

LATEST_LEDGER_STATE_SQL = f"""WITH {_VISIBLE}
SELECT account_id, max(period) AS latest_period,
       arg_max(opening, period) FILTER (WHERE opening IS NOT NULL) AS opening,
       arg_max(end_balance, period) FILTER (WHERE end_balance IS NOT NULL) AS end_balance
FROM visible GROUP BY account_id"""

LAST_CLEARED_MONTH_SQL = f"""WITH {_VISIBLE}
SELECT account_id, max(period) AS last_cleared FROM visible WHERE end_balance <= 0 GROUP BY account_id"""

CONSECUTIVE_DEBT_MONTHS_SQL = f"""WITH {_VISIBLE}, breaks AS (
    SELECT account_id, max(period) FILTER (WHERE end_balance IS NULL OR end_balance <= 0) AS last_break
    FROM visible GROUP BY account_id
)
SELECT v.account_id, CAST(count(*) FILTER (WHERE b.last_break IS NULL OR v.period > b.last_break) AS BIGINT)
       AS consecutive_debt_months
FROM visible v JOIN breaks b USING (account_id) GROUP BY v.account_id"""

PAYMENT_FRACTION_12M_SQL = f"""WITH {_VISIBLE}, w AS (SELECT * FROM visible WHERE {_window(12)})
SELECT u.account_id,
       coalesce(CAST(count(*) FILTER (WHERE w.paid > 0) AS DOUBLE) / nullif(count(w.account_id), 0), 0.0)
         AS payment_fraction_12m
FROM universe u LEFT JOIN w USING (account_id) GROUP BY u.account_id"""

PAYMENT_ACCRUAL_RATIO_LAGGED_SQL = f"""WITH {_VISIBLE}, w AS (SELECT * FROM visible WHERE {_window(K + 1)}),
agg AS (
    SELECT account_id,
           greatest(coalesce(sum(paid), 0) - coalesce(arg_min(paid, period) FILTER (WHERE paid IS NOT NULL), 0), 0) AS paid_adj,
           greatest(coalesce(sum(accrued), 0) - coalesce(arg_max(accrued, period) FILTER (WHERE accrued IS NOT NULL), 0), 0) AS accr_adj
    FROM w GROUP BY account_id
)
SELECT u.account_id,
       CASE WHEN a.accr_adj > 0 THEN CAST(a.paid_adj AS DOUBLE) / CAST(a.accr_adj AS DOUBLE) ELSE 1.0 END
         AS payment_accrual_ratio_km
FROM universe u LEFT JOIN agg a USING (account_id)"""

PAYMENT_ACCRUAL_RATIO_PLAIN_SQL = f"""WITH {_VISIBLE}, w AS (SELECT * FROM visible WHERE {_window(K + 1)}),
agg AS (SELECT account_id, sum(paid) AS p, sum(accrued) AS a FROM w GROUP BY account_id)
SELECT u.account_id,
       CASE WHEN a.a > 0 THEN CAST(coalesce(a.p, 0) AS DOUBLE) / CAST(a.a AS DOUBLE) ELSE 1.0 END
         AS payment_accrual_ratio_km
FROM universe u LEFT JOIN agg a USING (account_id)"""

BALANCE_TREND_RECENT_SQL = f"""WITH {_VISIBLE}, w AS (
    SELECT account_id, CAST(end_balance AS DOUBLE) AS y,
           CAST(row_number() OVER (PARTITION BY account_id ORDER BY period) - 1 AS DOUBLE) AS x
    FROM visible WHERE {_window(K + 1)}
), fit AS (SELECT account_id, count(y) AS n, regr_slope(y, x) AS b FROM w GROUP BY account_id)
SELECT u.account_id, CASE WHEN f.n >= 2 THEN f.b ELSE 0.0 END AS balance_trend_slope_km
FROM universe u LEFT JOIN fit f USING (account_id)"""

BALANCE_TREND_HISTORY_SQL = f"""WITH {_VISIBLE}, w AS (
    SELECT account_id, CAST(end_balance AS DOUBLE) AS y,
           CAST(row_number() OVER (PARTITION BY account_id ORDER BY period DESC) - 1 AS DOUBLE) AS x
    FROM visible
), fit AS (SELECT account_id, count(y) AS n, regr_slope(y, x) AS b FROM w GROUP BY account_id)
SELECT u.account_id, CASE WHEN f.n >= 2 THEN f.b ELSE 0.0 END AS balance_trend_slope_km
FROM universe u LEFT JOIN fit f USING (account_id)"""

DEBT_TO_AVG_ACCRUAL_SQL = f"""WITH {_VISIBLE}, e AS (
    SELECT account_id, arg_max(end_balance, period) FILTER (WHERE end_balance IS NOT NULL) AS e
    FROM visible GROUP BY account_id
), a AS (SELECT account_id, avg(accrued) AS a FROM visible WHERE {_window(4, 1)} GROUP BY account_id)
SELECT e.account_id,
       CASE WHEN a.a > 0 THEN CAST(e.e AS DOUBLE) / CAST(a.a AS DOUBLE) ELSE CAST(e.e AS DOUBLE) END
         AS debt_to_avg_accrual_3m
FROM e LEFT JOIN a USING (account_id)"""
