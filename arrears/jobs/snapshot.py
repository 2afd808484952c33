"""Snapshot jobs: debt features, cohorts and action history of every account as of one date.

The snapshot family feeds scoring: one row per account with a ledger month
visible on ``d`` (default 2026-01-04), look-back k = 3 months, horizon
h = 14 days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from arrears import schema as S
from arrears.jobs.ledger import (
    BALANCE_TREND_RECENT_SQL,
    CONSECUTIVE_DEBT_MONTHS_SQL,
    DEBT_TO_AVG_ACCRUAL_SQL,
    PAYMENT_ACCRUAL_RATIO_LAGGED_SQL,
    PAYMENT_FRACTION_12M_SQL,
)
from arrears.jobs.events import PAYDAY_SQL
from arrears.jobs.payments import CURRENT_DEBT_ASOF_SQL, DAYS_SINCE_CLEARANCE_SNAPSHOT_SQL
from arrears.jobs.sqlparts import ACTIONS_CTE, LEDGER_CTE, PAYMENTS_CTE, date_sql
from arrears.plans import snapshot as P
from arrears.plans.tables import CleanTables

D = S.DEFAULT_AS_OF
K = S.DEFAULT_LOOKBACK_MONTHS
H = S.DEFAULT_HORIZON_DAYS


def debt_features_snapshot(spark: SparkSession, root: str, d: _dt.date = D, k: int = K) -> DataFrame:
    """The nine debt features of every account visible on ``d``."""
    t = CleanTables.read(spark, root)
    return P.debt_features_snapshot(t.ledger, t.payments, d, k)


def debtor_cohort_snapshot(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """In debt, ever cleared and debt known, for every account of the snapshot."""
    t = CleanTables.read(spark, root)
    return P.debtor_cohort(P.debt_features_snapshot(t.ledger, t.payments, d))


def debt_value_counts(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Accounts per distinct current debt, most common first."""
    t = CleanTables.read(spark, root)
    return P.debt_value_counts(P.debt_features_snapshot(t.ledger, t.payments, d))


def action_history_asof(spark: SparkSession, root: str, d: _dt.date = D) -> DataFrame:
    """Actions up to ``d`` of visible accounts, marked inside or before the current debt episode."""
    t = CleanTables.read(spark, root)
    return P.action_history(t.ledger, t.payments, t.actions, d)


def action_response_weighted(spark: SparkSession, root: str, d: _dt.date = D, h: int = H) -> DataFrame:
    """Debt shares repaid within h days after in-episode uses of each action, per account and action."""
    t = CleanTables.read(spark, root)
    return P.action_response_weighted(t.ledger, t.payments, t.actions, d, h)


def action_features_snapshot(spark: SparkSession, root: str, d: _dt.date = D, k: int = K, h: int = H) -> DataFrame:
    """Snapshot debt features of every account plus its in-episode action history and the horizon label."""
    from arrears.plans import events as E

    t = CleanTables.read(spark, root)
    # At most one prior per catalog action: bounded, read to the driver.
    rows = E.action_success_prior(t.ledger, t.payments, t.actions, h).collect()
    priors = {r["action"]: float(r["prior"]) for r in rows}
    return P.action_features_snapshot(t.ledger, t.payments, t.actions, t.codes, priors, d, k, h)


_D = date_sql(D)


DEBT_FEATURES_SNAPSHOT_SQL = f"""WITH
dsc AS ({DAYS_SINCE_CLEARANCE_SNAPSHOT_SQL}),
frac AS ({PAYMENT_FRACTION_12M_SQL}),
streak AS ({CONSECUTIVE_DEBT_MONTHS_SQL}),
ratio AS ({PAYMENT_ACCRUAL_RATIO_LAGGED_SQL}),
slope AS ({BALANCE_TREND_RECENT_SQL}),
debt AS ({CURRENT_DEBT_ASOF_SQL}),
d2a AS ({DEBT_TO_AVG_ACCRUAL_SQL})
SELECT account_id, dsc.days_since_clearance, frac.payment_fraction_12m, streak.consecutive_debt_months,
       ratio.payment_accrual_ratio_km, slope.balance_trend_slope_km, debt.current_debt, d2a.debt_to_avg_accrual_3m,
       {PAYDAY_SQL.format(day=5).replace('as_of', _D)} AS days_since_advance_5th,
       {PAYDAY_SQL.format(day=20).replace('as_of', _D)} AS days_since_salary_20th
FROM dsc JOIN frac USING (account_id) JOIN streak USING (account_id) JOIN ratio USING (account_id)
JOIN slope USING (account_id) JOIN debt USING (account_id) JOIN d2a USING (account_id)"""

DEBTOR_COHORT_SNAPSHOT_SQL = f"""WITH f AS ({DEBT_FEATURES_SNAPSHOT_SQL})
SELECT account_id, current_debt, coalesce(current_debt > 0, false) AS in_debt,
       days_since_clearance <> {S.NO_CLEARANCE_DAYS} AS ever_cleared, current_debt IS NOT NULL AS debt_known
FROM f"""

DEBT_VALUE_COUNTS_SQL = f"""WITH f AS ({DEBT_FEATURES_SNAPSHOT_SQL})
SELECT current_debt, count(*) AS n FROM f WHERE current_debt IS NOT NULL GROUP BY current_debt
ORDER BY n DESC, current_debt"""

_HISTORY = f"""{LEDGER_CTE}, {PAYMENTS_CTE}, {ACTIONS_CTE},
visible AS (SELECT * FROM status WHERE period < {_D}),
universe AS (SELECT DISTINCT account_id FROM visible),
last_cleared AS (SELECT account_id, max(period) AS period FROM visible WHERE end_balance <= 0 GROUP BY account_id),
clearance AS (
    SELECT s.account_id, s.period, max(p.pay_date) AS clearance_date
    FROM status s JOIN dated p
      ON p.account_id = s.account_id AND CAST(date_trunc('month', p.pay_date) AS DATE) = s.period
    WHERE s.end_balance <= 0 GROUP BY s.account_id, s.period
),
episode AS (
    SELECT u.account_id,
           CAST({_D} - CAST(coalesce({_D} - c.clearance_date, {S.NO_CLEARANCE_DAYS}) AS INTEGER) AS DATE) AS debt_start_date
    FROM universe u LEFT JOIN last_cleared l USING (account_id)
    LEFT JOIN clearance c ON c.account_id = l.account_id AND c.period = l.period
),
history AS (
    SELECT a.source_file, a.sheet_row, a.account_id, a.action_date, a.action, a.action_date >= e.debt_start_date AS in_debt
    FROM actions a JOIN episode e USING (account_id) WHERE a.action_date <= {_D}
),
state AS (
    SELECT account_id, max(period) AS latest_period,
           arg_max(opening, period) FILTER (WHERE opening IS NOT NULL) AS opening
    FROM visible GROUP BY account_id
),
debt AS (
    SELECT s.account_id, s.opening - coalesce((
        SELECT sum(p.amount) FROM dated p
        WHERE p.account_id = s.account_id AND p.pay_date BETWEEN s.latest_period AND {_D}), 0) AS current_debt
    FROM state s
)"""

ACTION_HISTORY_ASOF_SQL = f"WITH {_HISTORY} SELECT * FROM history"

ACTION_RESPONSE_WEIGHTED_SQL = f"""WITH {_HISTORY}, pairs AS (
    SELECT h.account_id, h.action,
           CASE WHEN d.current_debt IS NULL OR d.current_debt = 0 THEN 0.0
                WHEN p.pay_date - h.action_date <= {H}
                  THEN least(CAST(p.amount AS DOUBLE) / CAST(d.current_debt AS DOUBLE), 1.0)
                ELSE 0.0 END AS share
    FROM history h
    JOIN episode e USING (account_id)
    JOIN debt d USING (account_id)
    JOIN dated p ON p.account_id = h.account_id AND p.amount IS NOT NULL
                AND p.pay_date >= h.action_date AND p.pay_date >= e.debt_start_date
    WHERE h.in_debt
), used AS (SELECT DISTINCT account_id, action FROM history WHERE in_debt)
SELECT u.account_id, u.action, s.success_rate
FROM used u LEFT JOIN (SELECT account_id, action, sum(share) AS success_rate FROM pairs GROUP BY account_id, action) s
  USING (account_id, action)"""
