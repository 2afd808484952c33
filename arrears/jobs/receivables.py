"""Receivables control jobs: the aged list, roll rates, reconciliation, campaign results and settlements."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from arrears import schema as S
from arrears.jobs.snapshot import DEBTOR_COHORT_SNAPSHOT_SQL
from arrears.jobs.sqlparts import ACTIONS_CTE, LEDGER_CTE, PAYMENTS_CTE, date_sql
from arrears.plans import receivables as R
from arrears.plans import snapshot as P
from arrears.plans.tables import CleanTables
from arrears.session import output_root
from arrears.streaming.payments import start_payment_ingest

#: The last day that the exports cover.
LAST_DAY = _dt.date(2026, 4, 30)


def debt_aging(spark: SparkSession, root: str) -> DataFrame:
    """Each debtor's month-end debt split by how long its bills have been overdue."""
    return R.debt_aging(CleanTables.read(spark, root).ledger)


def debt_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of accounts moving from one age of debt to another between a month and the next."""
    return R.debt_roll_rates(CleanTables.read(spark, root).ledger)


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where the turnover sheet disagrees with the payment export or with its own previous month."""
    t = CleanTables.read(spark, root)
    return R.ledger_reconciliation(t.ledger, t.payments)


def campaign_results(spark: SparkSession, root: str) -> DataFrame:
    """What past actions cost and brought in, per month and action."""
    t = CleanTables.read(spark, root)
    return R.campaign_results(t.payments, t.actions, t.catalog)


def time_to_payment(spark: SparkSession, root: str, last: _dt.date = LAST_DAY) -> DataFrame:
    """How soon accounts pay after each action, to choose how long to wait before the next one."""
    t = CleanTables.read(spark, root)
    return R.time_to_payment(t.payments, t.actions, t.catalog, last)


def settlement_watch(spark: SparkSession, root: str, d: _dt.date = S.DEFAULT_AS_OF, state: str | None = None) -> DataFrame:
    """Debtors on ``d`` who have settled since, from the payment export read as a stream.

    The stream appends the typed lines that have arrived since the last call
    to a table under ``state`` and stops; settlements are worked out from the
    whole table, so late lines correct earlier results. Without ``state`` the
    watch starts afresh in a folder of its own.
    """
    state = state or f"{output_root(spark)}/settlement_watch/{uuid.uuid4().hex}"
    # A pattern, because a stream takes a plain path for a folder, and an export can be a single file. It fits one name only.
    landing = f"{root.rstrip('/')}/payment_row[s].parquet"
    stream = start_payment_ingest(spark, landing, f"{state}/payments", f"{state}/progress", once=True)
    stream.awaitTermination()
    t = CleanTables.read(spark, root)
    debtors = P.debtor_cohort(P.debt_features_snapshot(t.ledger, t.payments, d)).filter("in_debt")
    return R.settlements(debtors, spark.read.schema(S.PAYMENTS).parquet(f"{state}/payments"), d)


DEBT_AGING_SQL = f"""WITH {LEDGER_CTE}, bills AS (
    SELECT s.account_id, s.period, s.end_balance,
           greatest(coalesce(b1.accrued, 0), 0) AS b1, greatest(coalesce(b2.accrued, 0), 0) AS b2, greatest(coalesce(b3.accrued, 0), 0) AS b3
    FROM status s
    LEFT JOIN ledger b1 ON b1.account_id = s.account_id AND b1.period = s.period - INTERVAL 1 MONTH
    LEFT JOIN ledger b2 ON b2.account_id = s.account_id AND b2.period = s.period - INTERVAL 2 MONTH
    LEFT JOIN ledger b3 ON b3.account_id = s.account_id AND b3.period = s.period - INTERVAL 3 MONTH
    WHERE s.end_balance > 0
)
SELECT account_id, period, end_balance,
       least(end_balance, b1) AS overdue_1m,
       least(greatest(end_balance - b1, 0), b2) AS overdue_2m,
       least(greatest(end_balance - b1 - b2, 0), b3) AS overdue_3m,
       greatest(end_balance - b1 - b2 - b3, 0) AS overdue_older
FROM bills"""

DEBT_ROLL_RATES_SQL = f"""WITH aging AS ({DEBT_AGING_SQL}), {LEDGER_CTE}, ages AS (
    SELECT account_id, period,
           CASE WHEN overdue_older > 0 THEN 4 WHEN overdue_3m > 0 THEN 3 WHEN overdue_2m > 0 THEN 2 ELSE 1 END AS age
    FROM aging
    UNION ALL SELECT account_id, period, 0 FROM status WHERE end_balance <= 0
)
SELECT a.period, a.age AS from_age, b.age AS to_age, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY a.period, a.age) AS share
FROM ages a JOIN ages b ON b.account_id = a.account_id AND b.period = a.period + INTERVAL 1 MONTH
GROUP BY a.period, a.age, b.age"""

LEDGER_RECONCILIATION_SQL = f"""WITH {LEDGER_CTE}, {PAYMENTS_CTE}, monthly AS (
    SELECT account_id, CAST(date_trunc('month', pay_date) AS DATE) AS period, sum(amount) AS s
    FROM dated WHERE amount IS NOT NULL GROUP BY ALL
), issues AS (
    SELECT l.account_id, l.period, 'paid_differs' AS issue, coalesce(m.s, 0) AS expected, l.paid AS found
    FROM ledger l LEFT JOIN monthly m USING (account_id, period) WHERE l.paid <> coalesce(m.s, 0)
    UNION ALL
    SELECT l.account_id, l.period, 'opening_differs', b.opening + b.accrued - b.paid, l.opening
    FROM ledger l JOIN ledger b ON b.account_id = l.account_id AND b.period = l.period - INTERVAL 1 MONTH
    WHERE l.opening <> b.opening + b.accrued - b.paid
    UNION ALL
    SELECT m.account_id, m.period, 'no_ledger_month', m.s, NULL
    FROM monthly m ANTI JOIN ledger l USING (account_id, period)
)
SELECT *, found - expected AS difference FROM issues"""

TIME_TO_PAYMENT_SQL = f"""WITH {ACTIONS_CTE}, {PAYMENTS_CTE}, uses AS (
    SELECT DISTINCT account_id, action_date, code, action FROM dated_actions WHERE action_date <= {date_sql(LAST_DAY)}
), next_use AS (
    SELECT u.account_id, u.action_date, min(n.action_date) AS next_date
    FROM uses u JOIN dated_actions n ON n.account_id = u.account_id AND n.action_date > u.action_date GROUP BY ALL
), next_paid AS (
    SELECT u.account_id, u.action_date, min(p.pay_date) AS paid
    FROM uses u JOIN dated p ON p.account_id = u.account_id AND p.pay_date >= u.action_date AND p.amount > 0 GROUP BY ALL
), watched AS (
    SELECT code, action, action_date, paid, least(coalesce(next_date - 1, {date_sql(LAST_DAY)}), {date_sql(LAST_DAY)}) AS until
    FROM uses LEFT JOIN next_use USING (account_id, action_date) LEFT JOIN next_paid USING (account_id, action_date)
), ended AS (
    SELECT code, action, coalesce(paid <= until, false) AS was_paid,
           CASE WHEN paid <= until THEN paid - action_date ELSE until - action_date END AS end_day
    FROM watched
), days AS (
    SELECT code, action, unnest(range(0, longest + 1)) AS day
    FROM (SELECT code, action, max(end_day) AS longest FROM ended GROUP BY code, action)
), counted AS (
    SELECT d.code, d.action, d.day, count(*) AS at_risk, count(*) FILTER (e.was_paid AND e.end_day = d.day) AS answered
    FROM days d JOIN ended e ON e.code = d.code AND e.end_day >= d.day GROUP BY d.code, d.action, d.day
)
SELECT code, action, CAST(day AS INTEGER) AS day, at_risk, answered,
       1 - product(1 - answered / at_risk) OVER (PARTITION BY code ORDER BY day) AS share_paid
FROM counted"""

CAMPAIGN_RESULTS_SQL = f"""WITH {ACTIONS_CTE}, {PAYMENTS_CTE}, uses AS (
    SELECT DISTINCT account_id, action_date, code FROM dated_actions
), lines AS (
    SELECT row_number() OVER () AS line, * FROM dated WHERE amount IS NOT NULL
), credited AS (
    SELECT l.line, any_value(l.amount) AS amount, max(u.action_date) AS used_on, arg_min(u.code, (-epoch(u.action_date), u.code)) AS code
    FROM lines l JOIN uses u ON u.account_id = l.account_id AND l.pay_date - u.action_date BETWEEN 0 AND {S.DEFAULT_HORIZON_DAYS}
    GROUP BY l.line
), won AS (
    SELECT date_trunc('month', used_on) AS period, code, sum(amount) AS recovered FROM credited GROUP BY ALL
), counted AS (
    SELECT date_trunc('month', action_date) AS period, code, count(*) AS uses, count(DISTINCT account_id) AS accounts FROM uses GROUP BY ALL
)
SELECT CAST(n.period AS DATE) AS period, n.code, c.action, n.uses, n.accounts, n.uses * c.cost AS cost,
       coalesce(w.recovered, 0) AS recovered, coalesce(w.recovered, 0) - n.uses * c.cost AS profit
FROM counted n JOIN action_catalog c USING (code) LEFT JOIN won w USING (period, code)"""

_D = date_sql(S.DEFAULT_AS_OF)
SETTLEMENT_WATCH_SQL = f"""WITH cohort AS ({DEBTOR_COHORT_SNAPSHOT_SQL}), {PAYMENTS_CTE}, running AS (
    SELECT c.account_id, c.current_debt, t.pay_date,
           (SELECT sum(p.amount) FROM dated p WHERE p.account_id = c.account_id AND p.pay_date > {_D} AND p.pay_date <= t.pay_date) AS paid
    FROM cohort c JOIN (SELECT DISTINCT account_id, pay_date FROM dated WHERE amount IS NOT NULL AND pay_date > {_D}) t USING (account_id)
    WHERE c.in_debt
)
SELECT account_id, any_value(current_debt) AS current_debt, min(pay_date) AS settled_on, arg_min(paid, pay_date) AS paid_by_then
FROM running WHERE paid >= current_debt GROUP BY account_id"""
