"""The snapshot feature family: every account as of one date.

All functions take clean tables (see ``plans.tables.CleanTables``) and a
single as-of date ``d``. Accounts without a ledger month visible on ``d`` are
absent from every result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears import schema as S
from arrears.functions import capped_share, days_since_monthday, repayment_target
from arrears.operators.actions import stage_columns
from arrears.operators.ledger import anchor_features, ledger_debt_status, snapshot_anchors, visible_ledger, with_end_balance
from arrears.operators.payments import daily_payments
from arrears.operators.timeline import day_number


def account_universe(ledger: DataFrame, d: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Accounts with a visible ledger month on ``d``: month count, first and last period."""
    return (
        visible_ledger(ledger, d)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("months"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )


def ledger_snapshot(ledger: DataFrame, d: _dt.date = S.DEFAULT_AS_OF, k: int = S.DEFAULT_LOOKBACK_MONTHS) -> DataFrame:
    """All ledger window features of every account as of ``d`` (see ``anchor_features``).

    Only visible months (period before ``d``) can fall in a frame, so the
    ledger is filtered first; the filter reaches the Parquet scan.
    """
    visible = visible_ledger(ledger, d)
    return anchor_features(visible, snapshot_anchors(visible, d), k).filter(F.col("months") > 0)


def _latest_known(value: str) -> Column:
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col("period"))).alias(value)


def latest_ledger_state(ledger: DataFrame, d: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Latest visible period, latest non-null opening and latest non-null month-end balance.

    One aggregate for each account: no month is sorted for it.
    """
    visible = with_end_balance(visible_ledger(ledger, d))
    return visible.groupBy("account_id").agg(F.max("period").alias("latest_period"), _latest_known("opening"), _latest_known("end_balance"))


def last_cleared_month(ledger: DataFrame, d: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Latest visible month with a month-end balance <= 0; accounts never cleared are absent."""
    visible = visible_ledger(ledger_debt_status(ledger), d)
    return (
        visible.filter(F.col("status") == "cleared")
        .groupBy("account_id")
        .agg(F.max("period").alias("last_cleared"))
    )


def debt_state(ledger: DataFrame, payments: DataFrame, d: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """``current_debt`` and ``days_since_clearance`` of every account visible on ``d``.

    The debt is the latest known opening less the payments dated from the latest visible month through ``d``.
    The days count from the last payment in the latest cleared visible month; 9999 if there is none. That
    payment may fall after ``d``, giving a negative value.

    Both need only three values of an account's ledger and its payment days, so the ledger is
    aggregated once and meets the payment days once.
    """
    visible = with_end_balance(visible_ledger(ledger, d))
    state = visible.groupBy("account_id").agg(
        F.max("period").alias("latest_period"),
        _latest_known("opening"),
        F.max(F.when(F.col("end_balance") <= 0, F.col("period"))).alias("last_cleared"),
    )
    day = F.col("pay_date")
    sums = (
        state.join(daily_payments(payments).select("account_id", "pay_date", "amount"), "account_id", "left")
        .groupBy("account_id", "opening")
        .agg(
            F.sum(F.when(day.between(F.col("latest_period"), F.lit(d)), F.col("amount"))).alias("paid_since"),
            F.max(F.when(F.trunc(day, "MM") == F.col("last_cleared"), day)).alias("clearance_date"),
        )
    )
    return sums.select(
        "account_id",
        (F.col("opening") - F.coalesce(F.col("paid_since"), F.lit(0))).cast(S.MONEY).alias("current_debt"),
        F.coalesce(F.datediff(F.lit(d), "clearance_date"), F.lit(S.NO_CLEARANCE_DAYS)).cast("bigint").alias("days_since_clearance"),
    )


def current_debt(ledger: DataFrame, payments: DataFrame, d: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Latest known opening less the payments dated from the latest visible month through ``d``."""
    return debt_state(ledger, payments, d).select("account_id", "current_debt")


def days_since_clearance(ledger: DataFrame, payments: DataFrame, d: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Days from the clearance date of the latest cleared visible month to ``d``; 9999 if none."""
    return debt_state(ledger, payments, d).select("account_id", "days_since_clearance")


def _episode_start(d: _dt.date) -> Column:
    return F.date_sub(F.lit(d), F.col("days_since_clearance").cast("int"))


def debt_episode_start(ledger: DataFrame, payments: DataFrame, d: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Start of the current debt episode: ``d`` minus the snapshot days since clearance."""
    return days_since_clearance(ledger, payments, d).select("account_id", _episode_start(d).alias("debt_start_date"))


def debt_features_snapshot(
    ledger: DataFrame, payments: DataFrame, d: _dt.date = S.DEFAULT_AS_OF, k: int = S.DEFAULT_LOOKBACK_MONTHS
) -> DataFrame:
    """The nine debt features of every account visible on ``d``."""
    snap = ledger_snapshot(ledger, d, k)
    lit_d = F.lit(d)
    return (
        snap.join(debt_state(ledger, payments, d), "account_id").select(
            "account_id",
            "days_since_clearance",
            "payment_fraction_12m",
            F.col("consecutive_debt_months").cast("bigint").alias("consecutive_debt_months"),
            F.col("payment_accrual_ratio_lagged").alias("payment_accrual_ratio_km"),
            F.col("balance_trend_recent").alias("balance_trend_slope_km"),
            "current_debt",
            F.col("debt_to_avg_accrual").alias("debt_to_avg_accrual_3m"),
            days_since_monthday(lit_d, S.ADVANCE_DAY).cast("int").alias("days_since_advance_5th"),
            days_since_monthday(lit_d, S.SALARY_DAY).cast("int").alias("days_since_salary_20th"),
        )
    )


def debtor_cohort(features: DataFrame) -> DataFrame:
    """Flags of the cohort filters: in debt, ever cleared, debt known."""
    return features.select(
        "account_id",
        "current_debt",
        F.coalesce(F.col("current_debt") > 0, F.lit(False)).alias("in_debt"),
        (F.col("days_since_clearance") != S.NO_CLEARANCE_DAYS).alias("ever_cleared"),
        F.col("current_debt").isNotNull().alias("debt_known"),
    )


def debt_value_counts(features: DataFrame) -> DataFrame:
    """Accounts per distinct known current debt, most common first."""
    return (
        features.filter(F.col("current_debt").isNotNull())
        .groupBy("current_debt")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .orderBy(F.desc("n"), "current_debt")
    )


def _marked_actions(actions: DataFrame, state: DataFrame, d: _dt.date) -> DataFrame:
    """Actions dated on or before ``d`` of the accounts of ``state`` (see ``debt_state``), marked in or before the debt episode."""
    marked = actions.filter(F.col("action_date") <= F.lit(d)).join(state, "account_id")
    return marked.withColumn("in_debt", F.col("action_date") >= _episode_start(d))


def action_history(
    ledger: DataFrame, payments: DataFrame, actions: DataFrame, d: _dt.date = S.DEFAULT_AS_OF
) -> DataFrame:
    """Actions dated on or before ``d`` of visible accounts, marked in or before the debt episode."""
    marked = _marked_actions(actions, debt_state(ledger, payments, d), d)
    return marked.select("source_file", "sheet_row", "account_id", "action_date", "action", "in_debt")


def action_response_weighted(
    ledger: DataFrame,
    payments: DataFrame,
    actions: DataFrame,
    d: _dt.date = S.DEFAULT_AS_OF,
    h: int = S.DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Snapshot response rate per (account, action) over in-episode uses.

    Each payment on or after a use adds ``min(amount / current_debt, 1)`` when
    it is at most h days after the use, else 0; with a debt of 0 or null every
    pair adds 0. The value is null when no payment follows any use. Every
    payment is capped on its own, so the capped values are summed per day and
    each use reads its window [use, use + h] on the account's sorted days.
    """
    state = debt_state(ledger, payments, d)
    known = payments.filter(
        F.col("account_id").isNotNull() & F.col("pay_date").isNotNull() & F.col("amount").isNotNull()
    )
    capped = (
        known.join(state.select("account_id", "current_debt"), "account_id")
        .groupBy("account_id", F.col("pay_date").alias("date"))
        .agg(F.sum(capped_share(F.col("amount"), F.col("current_debt"))).alias("share"))
    )
    # Repeated uses of an action on one day read the same window: each (account, action, day) has
    # one row with its number of uses, so the rows are bounded by days, not by sheet rows.
    uses = (
        _marked_actions(actions, state, d)
        .filter("in_debt")
        .groupBy("account_id", "action", F.col("action_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    timeline = capped.unionByName(uses, allowMissingColumns=True).withColumn("day", day_number("date"))
    ahead = Window.partitionBy("account_id").orderBy("day").rangeBetween(0, h)
    paid_on = F.when(F.col("uses").isNull(), F.col("date"))
    windows = timeline.select(
        "account_id",
        "action",
        "date",
        "uses",
        F.coalesce(F.sum("share").over(ahead), F.lit(0.0)).alias("share"),
        F.max(paid_on).over(Window.partitionBy("account_id")).alias("last_pay_date"),
    ).filter(F.col("uses").isNotNull())
    return (
        windows.groupBy("account_id", "action")
        .agg(F.sum(F.col("share") * F.col("uses")).alias("share"), F.min("date").alias("first_use"), F.max("last_pay_date").alias("last_pay_date"))
        .select("account_id", "action", F.when(F.col("last_pay_date") >= F.col("first_use"), F.col("share")).alias("success_rate"))
    )


def action_features_snapshot(
    ledger: DataFrame,
    payments: DataFrame,
    actions: DataFrame,
    codes,
    priors: dict[str, float],
    d: _dt.date = S.DEFAULT_AS_OF,
    k: int = S.DEFAULT_LOOKBACK_MONTHS,
    h: int = S.DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """The snapshot debt features plus the action history of the current debt episode, as of ``d``.

    Days since each action type, stage and the weighted response rates see
    only in-episode actions; recent counts are split inside and before the
    episode; the label is the payments in [d, d + h] over the current debt.
    Every part is one aggregate per account, joined on the account.
    """
    feats = debt_features_snapshot(ledger, payments, d, k)
    history = _marked_actions(actions, debt_state(ledger, payments, d), d)
    lit_d = F.lit(d)
    in_ep = F.col("in_debt")
    ranks = S.STAGE_RANKS
    per_account = history.groupBy("account_id").agg(
        *[F.max(F.when(in_ep & (F.col("code") == a.code), F.col("action_date"))).alias(f"last_{a.action}") for a in codes],
        *[F.max(F.when(in_ep & (F.col("stage") == s), F.col("action_date"))).alias(f"last_stage_{s}") for s in ranks],
        F.count_if(in_ep & (F.col("action_date") >= F.add_months(lit_d, -k))).cast("bigint").alias("actions_last_km_in_debt"),
        F.count_if(~in_ep & (F.col("action_date") >= F.add_months(lit_d, -k))).cast("bigint").alias("actions_last_km_out_debt"),
    )
    weighted = action_response_weighted(ledger, payments, actions, d, h)
    rates = weighted.groupBy("account_id").agg(
        *[F.max(F.when(F.col("action") == a.action, F.col("success_rate"))).alias(f"success_rate_{a.action}") for a in codes]
    )
    horizon = (
        payments.filter(F.col("pay_date").between(lit_d, F.date_add(lit_d, h)) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("amount").alias("paid_after_k_days"))
    )
    stage, days = stage_columns(lit_d, F.col("days_since_clearance"))
    joined = (
        feats.join(per_account, "account_id", "left")
        .join(rates, "account_id", "left")
        .join(horizon, "account_id", "left")
    )
    paid = F.coalesce(F.col("paid_after_k_days"), F.lit(0)).cast(S.MONEY)
    return joined.select(
        *feats.columns,
        F.date_sub(lit_d, F.col("days_since_clearance").cast("int")).alias("debt_start_date"),
        *[F.coalesce(F.datediff(lit_d, f"last_{a.action}"), F.lit(S.NEVER_USED_DAYS)).cast("int").alias(f"days_since_{a.action}") for a in codes],
        stage.alias("current_stage"),
        days.alias("days_in_stage"),
        F.coalesce("actions_last_km_in_debt", F.lit(0)).cast("bigint").alias("actions_last_km_in_debt"),
        F.coalesce("actions_last_km_out_debt", F.lit(0)).cast("bigint").alias("actions_last_km_out_debt"),
        *[
            F.coalesce(F.col(f"success_rate_{a.action}"), F.lit(float(priors.get(a.action, 0.0)))).alias(f"success_rate_{a.action}")
            for a in codes
        ],
        paid.alias("paid_after_k_days"),
        repayment_target(paid, F.col("current_debt")).alias("target"),
    )
