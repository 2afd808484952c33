"""The event feature family: features as of each day on which an account got an action.

Keys are the distinct (account_id, as_of) action days, so several actions on
one day never multiply rows or sums. Ledger features depend only on the
account and the anchor month of ``as_of`` and come from one window pass over
the ledger (``operators.ledger.anchor_features``); payment features come from
per-account timelines of daily sums (``operators.timeline``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears import schema as S
from arrears.catalog import CatalogAction
from arrears.functions import anchor_month, capped_share, days_since_monthday, repayment_target, seasonality_columns
from arrears.operators import actions as A
from arrears.operators.ledger import anchor_features, ledger_debt_status
from arrears.operators.payments import clearance_dates, daily_payments
from arrears.operators.timeline import asof, window_sums
from arrears.session import stored


def event_keys(actions: DataFrame) -> DataFrame:
    """Distinct (account_id, as_of) days with an action."""
    return A.event_keys(actions)


def action_days(actions: DataFrame) -> DataFrame:
    """Distinct action dates, named ``as_of``."""
    return A.dated_actions(actions).select(F.col("action_date").alias("as_of")).distinct()


def days_since_payday(actions: DataFrame) -> DataFrame:
    """Days since the latest advance day (5th) and salary day (20th) for each action date."""
    return action_days(actions).select(
        "as_of",
        days_since_monthday(F.col("as_of"), S.ADVANCE_DAY).cast("int").alias("days_since_advance_5th"),
        days_since_monthday(F.col("as_of"), S.SALARY_DAY).cast("int").alias("days_since_salary_20th"),
    )


def seasonality(actions: DataFrame) -> DataFrame:
    """Heating-season flag and cyclic month and day-of-year encodings for each action date."""
    return action_days(actions).select("as_of", *[c.alias(n) for n, c in seasonality_columns(F.col("as_of")).items()])


def days_since_clearance_events(ledger: DataFrame, payments: DataFrame, keys: DataFrame) -> DataFrame:
    """Days from the latest clearance date on or before each key day, any month; 9999 if none."""
    clear = clearance_dates(ledger_debt_status(ledger), payments).select("account_id", "clearance_date")
    found = asof(clear, keys.select("account_id", "as_of"), value_time="clearance_date", probe_time="as_of", lasts=["clearance_date"])
    return found.select(
        "account_id",
        "as_of",
        F.coalesce(F.datediff("as_of", "last_clearance_date"), F.lit(S.NO_CLEARANCE_DAYS))
        .cast("bigint")
        .alias("days_since_clearance"),
    )


def event_ledger_features(ledger: DataFrame, keys: DataFrame, k: int = S.DEFAULT_LOOKBACK_MONTHS) -> DataFrame:
    """Ledger window features of each key as of its anchor month; the key rows ride through the ledger pass."""
    return anchor_features(ledger, keys.withColumn("anchor", anchor_month("as_of")), k)


def current_debt_events(payments: DataFrame, ledger_feats: DataFrame) -> DataFrame:
    """Latest visible opening less payments from the latest visible month through the key day.

    Null with no visible month or no known opening. The payment sum over the
    interval is the difference of two running sums read at the interval ends.
    """
    bounds = ledger_feats.select("account_id", "as_of", "latest_period", "opening")
    since = A.interval_sums(
        daily_payments(payments),
        "pay_date",
        "amount",
        bounds.select("account_id", "as_of", "latest_period"),
        ["account_id", "as_of"],
        {"paid_since": (F.col("latest_period"), F.col("as_of"))},
    )
    return bounds.join(since, ["account_id", "as_of"], "left").select(
        "account_id",
        "as_of",
        (F.col("opening") - F.coalesce(F.col("paid_since"), F.lit(0))).cast(S.MONEY).alias("current_debt"),
    )


def debt_features_events(
    ledger: DataFrame, payments: DataFrame, actions: DataFrame, k: int = S.DEFAULT_LOOKBACK_MONTHS
) -> DataFrame:
    """The nine debt features as of every action day; keys without a visible month keep defaults."""
    keys = event_keys(actions)
    feats = event_ledger_features(ledger, keys, k)
    dsc = days_since_clearance_events(ledger, payments, keys)
    debt = current_debt_events(payments, feats)
    visible = F.coalesce(F.col("months"), F.lit(0)) > 0
    return (
        feats.join(dsc, ["account_id", "as_of"])
        .join(debt, ["account_id", "as_of"])
        .select(
            "account_id",
            "as_of",
            "days_since_clearance",
            F.coalesce("payment_fraction_12m", F.lit(0.0)).alias("payment_fraction_12m"),
            F.coalesce("consecutive_debt_months", F.lit(0)).cast("bigint").alias("consecutive_debt_months"),
            F.coalesce("payment_accrual_ratio_plain", F.lit(1.0)).alias("payment_accrual_ratio_km"),
            F.coalesce("balance_trend_history", F.lit(0.0)).alias("balance_trend_slope_km"),
            F.when(visible, F.col("current_debt")).alias("current_debt"),
            F.when(visible, F.col("debt_to_avg_accrual")).alias("debt_to_avg_accrual_3m"),
            days_since_monthday(F.col("as_of"), S.ADVANCE_DAY).cast("int").alias("days_since_advance_5th"),
            days_since_monthday(F.col("as_of"), S.SALARY_DAY).cast("int").alias("days_since_salary_20th"),
        )
    )


def payments_in_horizon(payments: DataFrame, keys: DataFrame, h: int = S.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Sum of payments dated in [as_of, as_of + h] for each key; 0 if none."""
    sums = window_sums(
        daily_payments(payments),
        keys.select("account_id", "as_of"),
        value_time="pay_date",
        value_col="amount",
        key_time="as_of",
        frames={"paid_after_k_days": (0, h)},
    )
    return sums.select("account_id", "as_of", F.col("paid_after_k_days").cast(S.MONEY).alias("paid_after_k_days"))


def repayment_target_events(
    ledger: DataFrame, payments: DataFrame, actions: DataFrame, h: int = S.DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Share of the debt on each action day repaid within h days, clipped to [0, 1]."""
    return repayment_target_on(ledger, payments, event_keys(actions), h)


def repayment_target_on(ledger: DataFrame, payments: DataFrame, keys: DataFrame, h: int = S.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """The same share for any distinct (account_id, as_of) keys."""
    debt = current_debt_events(payments, event_ledger_features(ledger, keys))
    paid = payments_in_horizon(payments, keys, h)
    joined = debt.join(paid, ["account_id", "as_of"])
    return joined.select(
        "account_id",
        "as_of",
        F.when(F.col("current_debt") != 0, F.col("current_debt")).alias("current_debt"),
        "paid_after_k_days",
        repayment_target(F.col("paid_after_k_days"), F.col("current_debt")).alias("target"),
    )


def debt_at_action(ledger: DataFrame, payments: DataFrame, actions: DataFrame, h: int = S.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Debt carried when each action was applied and the share of it repaid within h days.

    One row per distinct (account, action date, code). The debt is the opening
    of the action's own month less that month's payments strictly before the
    action, floored at 0; null without a ledger row or opening.
    """
    uses = A.dated_actions(actions).select("account_id", "action_date", "code", "action").distinct()
    sums = window_sums(
        daily_payments(payments),
        uses.select("account_id", "action_date").distinct(),
        value_time="pay_date",
        value_col="amount",
        key_time="action_date",
        frames={"paid_after": (0, h)},
        month_before="paid_before",
    )
    opening = ledger.select("account_id", F.col("period").alias("month"), "opening")
    # greatest() skips nulls, so an unknown opening is kept null explicitly.
    debt = F.when(F.col("opening").isNotNull(), F.greatest(F.col("opening") - F.col("paid_before"), F.lit(0))).cast(S.MONEY)
    per_day = (
        sums.withColumn("month", F.trunc("action_date", "MM"))
        .join(opening, ["account_id", "month"], "left")
        .select("account_id", "action_date", debt.alias("debt_at_action"), F.col("paid_after").cast(S.MONEY).alias("paid_after"))
    )
    return uses.join(per_day, ["account_id", "action_date"]).select(
        "account_id",
        "action_date",
        "code",
        "action",
        "debt_at_action",
        "paid_after",
        capped_share(F.col("paid_after"), F.col("debt_at_action")).alias("success"),
    )


def action_success_prior(ledger: DataFrame, payments: DataFrame, actions: DataFrame, h: int = S.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Mean repayment share and number of uses per action, highest share first."""
    return A.success_prior(debt_at_action(ledger, payments, actions, h))


def days_since_each_action(actions: DataFrame, codes: Sequence[CatalogAction]) -> DataFrame:
    """Days since each catalog action was last used on or before each action day; -9999 if never."""
    return A.days_since_each_action(A.action_day_state(actions, codes), codes)


def collection_stage(ledger: DataFrame, payments: DataFrame, actions: DataFrame, codes: Sequence[CatalogAction]) -> DataFrame:
    """Highest stage reached by each action day and days since the latest action of that stage."""
    state = A.action_day_state(actions, codes)
    dsc = days_since_clearance_events(ledger, payments, state.select("account_id", "as_of"))
    joined = state.join(dsc, ["account_id", "as_of"])
    stage, days = A.stage_columns(F.col("as_of"), F.col("days_since_clearance"))
    return joined.select("account_id", "as_of", stage.alias("current_stage"), days.alias("days_in_stage"))


def recent_action_counts(
    ledger: DataFrame, payments: DataFrame, actions: DataFrame, k: int = S.DEFAULT_LOOKBACK_MONTHS
) -> DataFrame:
    """Actions in [as_of - k months, as_of], inside and before the current debt episode."""
    keys = event_keys(actions)
    dsc = days_since_clearance_events(ledger, payments, keys)
    bounds = dsc.select(
        "account_id",
        "as_of",
        F.add_months("as_of", -k).alias("lo"),
        F.date_sub("as_of", F.col("days_since_clearance").cast("int")).alias("debt_start_date"),
    )
    per_day = A.dated_actions(actions).groupBy("account_id", "action_date").agg(F.count(F.lit(1)).alias("n"))
    sums = A.interval_sums(
        per_day,
        "action_date",
        "n",
        bounds,
        ["account_id", "as_of"],
        {
            "all": (F.col("lo"), F.col("as_of")),
            "in_debt": (F.greatest(F.col("lo"), F.col("debt_start_date")), F.col("as_of")),
        },
    )
    return sums.select(
        "account_id",
        "as_of",
        F.col("in_debt").cast("bigint").alias("actions_last_km_in_debt"),
        (F.col("all") - F.col("in_debt")).cast("bigint").alias("actions_last_km_out_debt"),
    )


def action_response_flags(
    payments: DataFrame, actions: DataFrame, codes: Sequence[CatalogAction], h: int = S.DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """1.0 when a use of the action on or before the day was followed by a payment within h days by then; else null."""
    responses = A.first_response_days(actions, payments, h)
    return A.response_flags(event_keys(actions), responses, codes)


def filled_success_rates(flags: DataFrame, priors: DataFrame, codes: Sequence[CatalogAction]) -> DataFrame:
    """Response flags with each gap filled by the action's prior, or 0 without one.

    The prior table has at most one row per catalog action, so it is read to
    the driver and applied as literals.
    """
    rows = priors.select("action", "prior").collect()
    return A.fill_with_priors(flags, {r["action"]: float(r["prior"]) for r in rows}, codes)


def held_out(test_fraction: float = 0.3, seed: int = 42) -> Column:
    """Whether a row belongs to the hold-out: true with probability ``test_fraction``, from a seeded hash of its key.

    The draw depends only on the key (account_id, as_of) and the seed, never on partitioning or
    row order, so a rerun gives the same split.
    """
    u = (F.xxhash64(F.col("account_id"), F.col("as_of"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(
        1 << 53
    )
    return u < F.lit(test_fraction)


def train_test_split(keys: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Mark each key row that is ``held_out``."""
    return keys.select("account_id", "as_of", held_out(test_fraction, seed).alias("is_test"))


def target_histogram(targets: DataFrame, bins: int = 70, threshold: float = 0.01) -> DataFrame:
    """Equal-width histogram of the targets above ``threshold``; empty bins are absent.

    The bounds are one scalar subquery; the bins are one partially
    aggregated ``groupBy``.
    """
    # The values are read twice (bounds, then bins): a checkpoint keeps one computation of the targets.
    values = targets.filter(F.col("target") > threshold).select(F.col("target").cast("double").alias("t"))
    values = stored(values)
    bounds = values.agg(F.struct(F.min("t").alias("lo"), F.max("t").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(F.col("t") - lo, width)) + 1
    bin_no = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = values.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        "n",
    )
