"""Event jobs: features, labels and priors as of each day on which an account got an action.

The event family feeds training: one row per distinct (account_id, as_of)
action day. Defaults: look-back k = 3 months, response horizon h = 14 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears import schema as S
from arrears.jobs.sqlparts import ACTIONS_CTE, LEDGER_CTE, PAYMENTS_CTE
from arrears.plans import events as E
from arrears.plans.tables import CleanTables

K = S.DEFAULT_LOOKBACK_MONTHS
H = S.DEFAULT_HORIZON_DAYS


def days_since_payday(spark: SparkSession, root: str) -> DataFrame:
    """Days since the latest 5th and 20th of a month for each action date."""
    return E.days_since_payday(CleanTables.read(spark, root).actions)


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Heating-season flag and cyclic calendar encodings for each action date."""
    return E.seasonality(CleanTables.read(spark, root).actions)


def days_since_clearance_events(spark: SparkSession, root: str) -> DataFrame:
    """Days from the latest clearance on or before each action day; 9999 if none."""
    t = CleanTables.read(spark, root)
    return E.days_since_clearance_events(t.ledger, t.payments, E.event_keys(t.actions))


def debt_features_events(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """The nine debt features as of each action day."""
    t = CleanTables.read(spark, root)
    return E.debt_features_events(t.ledger, t.payments, t.actions, k)


def payments_in_horizon(spark: SparkSession, root: str, h: int = H) -> DataFrame:
    """Payments within h days from each action day, the label's numerator."""
    t = CleanTables.read(spark, root)
    return E.payments_in_horizon(t.payments, E.event_keys(t.actions), h)


def repayment_target_events(spark: SparkSession, root: str, h: int = H) -> DataFrame:
    """Share of the debt repaid within h days of each action day, the training label."""
    t = CleanTables.read(spark, root)
    return E.repayment_target_events(t.ledger, t.payments, t.actions, h)


def debt_at_action(spark: SparkSession, root: str, h: int = H) -> DataFrame:
    """Debt when each action was applied and the share of it repaid within h days."""
    t = CleanTables.read(spark, root)
    return E.debt_at_action(t.ledger, t.payments, t.actions, h).drop("action")


def action_success_prior(spark: SparkSession, root: str, h: int = H) -> DataFrame:
    """Average repayment share per action type over its history, highest first."""
    t = CleanTables.read(spark, root)
    return E.action_success_prior(t.ledger, t.payments, t.actions, h)


def days_since_each_action(spark: SparkSession, root: str) -> DataFrame:
    """Days since each action type was last used, for each action day; -9999 if never."""
    t = CleanTables.read(spark, root)
    return E.days_since_each_action(t.actions, t.codes)


def collection_stage(spark: SparkSession, root: str) -> DataFrame:
    """Highest collection stage by each action day and days since its latest action."""
    t = CleanTables.read(spark, root)
    return E.collection_stage(t.ledger, t.payments, t.actions, t.codes)


def recent_action_counts(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Actions in the last k months before each action day, inside and before the debt episode."""
    t = CleanTables.read(spark, root)
    return E.recent_action_counts(t.ledger, t.payments, t.actions, k)


def action_response_flags(spark: SparkSession, root: str, h: int = H) -> DataFrame:
    """Whether some past use of each action type was followed by a payment within h days."""
    t = CleanTables.read(spark, root)
    return E.action_response_flags(t.payments, t.actions, t.codes, h)


def filled_success_rates(spark: SparkSession, root: str, h: int = H) -> DataFrame:
    """Response flags with gaps filled by each action type's prior."""
    t = CleanTables.read(spark, root)
    flags = E.action_response_flags(t.payments, t.actions, t.codes, h)
    priors = E.action_success_prior(t.ledger, t.payments, t.actions, h)
    return E.filled_success_rates(flags, priors, t.codes)


def train_test_split(spark: SparkSession, root: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """The action-day keys with a seeded 70/30 hold-out flag."""
    return E.train_test_split(E.event_keys(CleanTables.read(spark, root).actions), test_fraction, seed)


def target_histogram(spark: SparkSession, root: str, bins: int = 70) -> DataFrame:
    """Equal-width histogram of the repayment targets above 0.01."""
    t = CleanTables.read(spark, root)
    return E.target_histogram(E.repayment_target_events(t.ledger, t.payments, t.actions), bins)


# Reference SQL. The action columns follow the catalog's real actions, codes 1 to 10.
CATALOG_ACTIONS = (
    (1, "auto_call"),
    (2, "email"),
    (3, "sms"),
    (4, "operator_call"),
    (5, "restriction_notice"),
    (6, "site_visit"),
    (7, "court_filing"),
    (8, "formal_claim"),
    (9, "disconnect"),
    (10, "court_order"),
)
_ALL = f"{LEDGER_CTE}, {PAYMENTS_CTE}, {ACTIONS_CTE}"

_CLEARANCE = """clearance AS (
    SELECT s.account_id, s.period, max(p.pay_date) AS clearance_date
    FROM status s JOIN dated p
      ON p.account_id = s.account_id AND CAST(date_trunc('month', p.pay_date) AS DATE) = s.period
    WHERE s.end_balance <= 0 GROUP BY s.account_id, s.period
), dsc_events AS (
    SELECT k.account_id, k.as_of,
           CAST(coalesce(k.as_of - max(c.clearance_date), 9999) AS BIGINT) AS days_since_clearance
    FROM event_keys k LEFT JOIN clearance c ON c.account_id = k.account_id AND c.clearance_date <= k.as_of
    GROUP BY k.account_id, k.as_of
)"""

_EVENT_DEBT = """ev_state AS (
    SELECT k.account_id, k.as_of, max(l.period) AS latest_period,
           arg_max(l.opening, l.period) FILTER (WHERE l.opening IS NOT NULL) AS opening
    FROM event_keys k LEFT JOIN ledger l ON l.account_id = k.account_id AND l.period < k.as_of
    GROUP BY k.account_id, k.as_of
), ev_debt AS (
    SELECT s.account_id, s.as_of, CAST(s.opening - coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS current_debt
    FROM ev_state s LEFT JOIN dated p
      ON p.account_id = s.account_id AND p.pay_date BETWEEN s.latest_period AND s.as_of
    GROUP BY s.account_id, s.as_of, s.opening
), horizon AS (
    SELECT k.account_id, k.as_of, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS paid_after_k_days
    FROM event_keys k LEFT JOIN dated p ON p.account_id = k.account_id AND p.pay_date BETWEEN k.as_of AND k.as_of + 14
    GROUP BY k.account_id, k.as_of
), targets AS (
    SELECT d.account_id, d.as_of, nullif(d.current_debt, 0) AS current_debt, h.paid_after_k_days,
           CASE WHEN d.current_debt IS NULL OR d.current_debt = 0 THEN 0.0
                ELSE greatest(0.0, least(1.0, CAST(h.paid_after_k_days AS DOUBLE) / CAST(d.current_debt AS DOUBLE))) END
             AS target
    FROM ev_debt d JOIN horizon h USING (account_id, as_of)
)"""

_DEBT_AT_ACTION = """uses AS (SELECT DISTINCT account_id, action_date, code, action FROM dated_actions),
at_action AS (
    SELECT u.account_id, u.action_date, u.code, u.action,
           CASE WHEN l.opening IS NOT NULL THEN CAST(greatest(l.opening - coalesce((
               SELECT sum(p.amount) FROM dated p WHERE p.account_id = u.account_id
                 AND p.pay_date >= CAST(date_trunc('month', u.action_date) AS DATE) AND p.pay_date < u.action_date), 0), 0)
             AS DECIMAL(18,2)) END AS debt_at_action,
           CAST(coalesce((SELECT sum(p.amount) FROM dated p WHERE p.account_id = u.account_id
                 AND p.pay_date BETWEEN u.action_date AND u.action_date + 14), 0) AS DECIMAL(18,2)) AS paid_after
    FROM uses u LEFT JOIN ledger l
      ON l.account_id = u.account_id AND l.period = CAST(date_trunc('month', u.action_date) AS DATE)
), successes AS (
    SELECT *, CASE WHEN debt_at_action IS NULL OR debt_at_action = 0 THEN 0.0
                   ELSE least(CAST(paid_after AS DOUBLE) / CAST(debt_at_action AS DOUBLE), 1.0) END AS success
    FROM at_action
), priors AS (
    SELECT action, avg(success) AS prior, count(*) AS n_uses FROM successes GROUP BY action
)"""

_FLAGS = ", ".join(f"max(CASE WHEN r.code = {c} THEN 1.0 END) AS success_rate_{a}" for c, a in CATALOG_ACTIONS)
_RESPONSES = f"""responses AS (
    SELECT DISTINCT a.account_id, a.code, a.action_date, p.pay_date
    FROM dated_actions a JOIN dated p
      ON p.account_id = a.account_id AND p.pay_date BETWEEN a.action_date AND a.action_date + 14
), flags AS (
    SELECT k.account_id, k.as_of, {_FLAGS}
    FROM event_keys k LEFT JOIN responses r
      ON r.account_id = k.account_id AND r.action_date <= k.as_of AND r.pay_date <= k.as_of
    GROUP BY k.account_id, k.as_of
)"""

DAYS_SINCE_CLEARANCE_EVENTS_SQL = f"WITH {_ALL}, {_CLEARANCE} SELECT * FROM dsc_events"

PAYDAY_SQL = """CAST(as_of - CASE WHEN day(as_of) >= {day} THEN make_date(year(as_of), month(as_of), {day})
     ELSE CAST(make_date(year(as_of), month(as_of), {day}) - INTERVAL 1 MONTH AS DATE) END AS INTEGER)"""

DAYS_SINCE_PAYDAY_SQL = f"""WITH {ACTIONS_CTE}
SELECT DISTINCT action_date AS as_of,
       {PAYDAY_SQL.format(day=5).replace('as_of', 'action_date')} AS days_since_advance_5th,
       {PAYDAY_SQL.format(day=20).replace('as_of', 'action_date')} AS days_since_salary_20th
FROM dated_actions"""

SEASONALITY_SQL = f"""WITH {ACTIONS_CTE}, days AS (SELECT DISTINCT action_date AS as_of FROM dated_actions)
SELECT as_of,
       CASE WHEN month(as_of) IN (10, 11, 12, 1, 2, 3, 4) THEN 1 ELSE 0 END AS is_heating_season,
       round(cos(2 * pi() * (month(as_of) - 1) / 12), 4) AS season_temperature_cos,
       round(sin(2 * pi() * (month(as_of) - 1) / 12), 4) AS season_temperature_sin,
       round(cos(2 * pi() * (dayofyear(as_of) - 1) / dayofyear(make_date(year(as_of), 12, 31))), 4) AS season_day_cos,
       round(sin(2 * pi() * (dayofyear(as_of) - 1) / dayofyear(make_date(year(as_of), 12, 31))), 4) AS season_day_sin
FROM days"""

PAYMENTS_IN_HORIZON_SQL = f"WITH {_ALL}, {_EVENT_DEBT} SELECT account_id, as_of, paid_after_k_days FROM horizon"

REPAYMENT_TARGET_EVENTS_SQL = f"WITH {_ALL}, {_EVENT_DEBT} SELECT * FROM targets"

DEBT_AT_ACTION_SQL = f"""WITH {_ALL}, {_DEBT_AT_ACTION}
SELECT account_id, action_date, code, debt_at_action, paid_after, success FROM successes"""

ACTION_SUCCESS_PRIOR_SQL = f"WITH {_ALL}, {_DEBT_AT_ACTION} SELECT * FROM priors ORDER BY prior DESC, action"

_SINCE = ", ".join(
    f"CAST(coalesce(k.as_of - max(a.action_date) FILTER (WHERE a.code = {c}), {S.NEVER_USED_DAYS}) AS INTEGER) AS days_since_{a}"
    for c, a in CATALOG_ACTIONS
)
DAYS_SINCE_EACH_ACTION_SQL = f"""WITH {ACTIONS_CTE}
SELECT k.account_id, k.as_of, {_SINCE}
FROM event_keys k LEFT JOIN dated_actions a ON a.account_id = k.account_id AND a.action_date <= k.as_of
GROUP BY k.account_id, k.as_of"""

COLLECTION_STAGE_SQL = f"""WITH {_ALL}, {_CLEARANCE}, hist AS (
    SELECT k.account_id, k.as_of, a.action_date, a.stage,
           CASE a.stage WHEN 'informing' THEN 1 WHEN 'restriction' THEN 2 WHEN 'court' THEN 3 END AS rank
    FROM event_keys k JOIN dated_actions a ON a.account_id = k.account_id AND a.action_date <= k.as_of
    WHERE a.stage IS NOT NULL
), top AS (SELECT account_id, as_of, max(rank) AS rank FROM hist GROUP BY account_id, as_of),
st AS (
    SELECT h.account_id, h.as_of, any_value(h.stage) AS stage, max(h.action_date) AS last_day
    FROM hist h JOIN top t USING (account_id, as_of, rank) GROUP BY h.account_id, h.as_of
)
SELECT d.account_id, d.as_of, coalesce(st.stage, 'nothing') AS current_stage,
       CAST(coalesce(d.as_of - st.last_day, d.days_since_clearance) AS INTEGER) AS days_in_stage
FROM dsc_events d LEFT JOIN st USING (account_id, as_of)"""

RECENT_ACTION_COUNTS_SQL = f"""WITH {_ALL}, {_CLEARANCE}
SELECT d.account_id, d.as_of,
       count(a.action_date) FILTER (WHERE a.action_date >= d.as_of - CAST(d.days_since_clearance AS INTEGER))
         AS actions_last_km_in_debt,
       count(a.action_date) FILTER (WHERE a.action_date < d.as_of - CAST(d.days_since_clearance AS INTEGER))
         AS actions_last_km_out_debt
FROM dsc_events d LEFT JOIN dated_actions a
  ON a.account_id = d.account_id AND a.action_date BETWEEN CAST(d.as_of - INTERVAL {K} MONTH AS DATE) AND d.as_of
GROUP BY d.account_id, d.as_of"""

ACTION_RESPONSE_FLAGS_SQL = f"WITH {_ALL}, {_RESPONSES} SELECT * FROM flags"

_FILLED = ", ".join(
    f"coalesce(f.success_rate_{a}, (SELECT prior FROM priors WHERE action = '{a}'), 0.0) AS success_rate_{a}"
    for _, a in CATALOG_ACTIONS
)
FILLED_SUCCESS_RATES_SQL = f"""WITH {_ALL}, {_RESPONSES}, {_DEBT_AT_ACTION}
SELECT f.account_id, f.as_of, {_FILLED} FROM flags f"""

TARGET_HISTOGRAM_SQL = f"""WITH {_ALL}, {_EVENT_DEBT}, v AS (SELECT target AS t FROM targets WHERE target > 0.01),
b AS (SELECT min(t) AS lo, max(t) AS hi, (max(t) - min(t)) / 70 AS w FROM v),
binned AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((v.t - b.lo) / b.w) AS INTEGER) + 1, 70) END AS bin,
           b.lo, b.w
    FROM v, b
)
SELECT bin, any_value(lo) + (bin - 1) * any_value(w) AS lower, any_value(lo) + bin * any_value(w) AS upper,
       count(*) AS n
FROM binned GROUP BY bin"""

DEBT_FEATURES_EVENTS_SQL = f"""WITH {_ALL}, {_CLEARANCE}, {_EVENT_DEBT}, vis AS (
    SELECT k.account_id, k.as_of, l.period, l.paid, l.accrued, l.end_balance,
           row_number() OVER (PARTITION BY k.account_id, k.as_of ORDER BY l.period DESC) - 1 AS pos
    FROM event_keys k JOIN status l ON l.account_id = k.account_id AND l.period < k.as_of
), breaks AS (
    SELECT account_id, as_of, max(period) FILTER (WHERE end_balance IS NULL OR end_balance <= 0) AS last_break
    FROM vis GROUP BY account_id, as_of
), agg AS (
    SELECT v.account_id, v.as_of,
           count(*) FILTER (WHERE v.period >= CAST(v.as_of - INTERVAL 12 MONTH AS DATE)) AS n12,
           count(*) FILTER (WHERE v.period >= CAST(v.as_of - INTERVAL 12 MONTH AS DATE) AND v.paid > 0) AS p12,
           count(*) FILTER (WHERE b.last_break IS NULL OR v.period > b.last_break) AS streak,
           sum(v.paid) FILTER (WHERE v.period >= CAST(v.as_of - INTERVAL {K + 1} MONTH AS DATE)) AS wp,
           sum(v.accrued) FILTER (WHERE v.period >= CAST(v.as_of - INTERVAL {K + 1} MONTH AS DATE)) AS wa,
           count(v.end_balance) AS n_eb,
           regr_slope(CAST(v.end_balance AS DOUBLE), CAST(v.pos AS DOUBLE)) AS slope,
           arg_max(v.end_balance, v.period) FILTER (WHERE v.end_balance IS NOT NULL) AS e,
           avg(CAST(v.accrued AS DOUBLE)) FILTER (WHERE v.period >= CAST(v.as_of - INTERVAL 4 MONTH AS DATE)
                                              AND v.period < CAST(v.as_of - INTERVAL 1 MONTH AS DATE)) AS a
    FROM vis v JOIN breaks b USING (account_id, as_of)
    GROUP BY v.account_id, v.as_of
)
SELECT k.account_id, k.as_of, d.days_since_clearance,
       CASE WHEN g.n12 > 0 THEN CAST(g.p12 AS DOUBLE) / g.n12 ELSE 0.0 END AS payment_fraction_12m,
       CAST(coalesce(g.streak, 0) AS BIGINT) AS consecutive_debt_months,
       CASE WHEN g.wa > 0 THEN CAST(coalesce(g.wp, 0) AS DOUBLE) / CAST(g.wa AS DOUBLE) ELSE 1.0 END
         AS payment_accrual_ratio_km,
       CASE WHEN g.n_eb >= 2 THEN g.slope ELSE 0.0 END AS balance_trend_slope_km,
       CASE WHEN g.account_id IS NOT NULL THEN e.current_debt END AS current_debt,
       CASE WHEN g.a > 0 THEN CAST(g.e AS DOUBLE) / g.a ELSE CAST(g.e AS DOUBLE) END AS debt_to_avg_accrual_3m,
       {PAYDAY_SQL.format(day=5).replace('as_of', 'k.as_of')} AS days_since_advance_5th,
       {PAYDAY_SQL.format(day=20).replace('as_of', 'k.as_of')} AS days_since_salary_20th
FROM event_keys k
JOIN dsc_events d USING (account_id, as_of)
JOIN ev_debt e USING (account_id, as_of)
LEFT JOIN agg g USING (account_id, as_of)"""
