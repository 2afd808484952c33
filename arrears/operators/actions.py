"""Action-history operators: per-day action state, responses to actions and priors.

Event keys are the distinct (account_id, as_of) days on which an account got
an action; computing features per key rather than per action row means that
several actions on one day never multiply rows or sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears import schema as S
from arrears.catalog import CatalogAction
from arrears.operators.payments import dated_payments
from arrears.operators.timeline import asof, day_number


def dated_actions(actions: DataFrame) -> DataFrame:
    return actions.filter(F.col("action_date").isNotNull())


def event_keys(actions: DataFrame) -> DataFrame:
    """Distinct (account_id, as_of) action days."""
    return dated_actions(actions).select("account_id", F.col("action_date").alias("as_of")).distinct()


def action_day_state(actions: DataFrame, codes: Sequence[CatalogAction]) -> DataFrame:
    """For every action day of an account, the latest date on or before it of each code and stage.

    Columns ``last_<action>`` per catalog code and ``last_stage_<stage>`` per
    stage. The actions are first reduced to one row per account and day
    (partial aggregation before the shuffle), then a running max per account.
    """
    per_day = dated_actions(actions).groupBy("account_id", F.col("action_date").alias("as_of")).agg(
        *[F.max(F.when(F.col("code") == a.code, F.col("action_date"))).alias(f"day_{a.action}") for a in codes],
        *[F.max(F.when(F.col("stage") == s, F.col("action_date"))).alias(f"day_stage_{s}") for s in S.STAGE_RANKS],
    )
    running = Window.partitionBy("account_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    day_cols = [f"day_{a.action}" for a in codes] + [f"day_stage_{s}" for s in S.STAGE_RANKS]
    return per_day.select(
        "account_id",
        "as_of",
        *[F.max(c).over(running).alias("last_" + c[len("day_"):]) for c in day_cols],
    )


def days_since_each_action(state: DataFrame, codes: Sequence[CatalogAction]) -> DataFrame:
    """Days since each catalog action was last used on or before the day; -9999 if never."""
    return state.select(
        "account_id",
        "as_of",
        *[
            F.coalesce(F.datediff("as_of", f"last_{a.action}"), F.lit(S.NEVER_USED_DAYS))
            .cast("int")
            .alias(f"days_since_{a.action}")
            for a in codes
        ],
    )


def stage_columns(as_of: Column, fallback_days: Column) -> tuple[Column, Column]:
    """current_stage and days_in_stage from ``last_stage_<stage>`` columns.

    The stage is the highest-ranked one reached; days count from the latest
    action of that stage. With no action the stage is 'nothing' and the days
    are ``fallback_days``.
    """
    stages = sorted(S.STAGE_RANKS, key=S.STAGE_RANKS.get, reverse=True)
    stage = F.lit(S.NO_STAGE)
    days = fallback_days
    for s in reversed(stages):
        reached = F.col(f"last_stage_{s}").isNotNull()
        stage = F.when(reached, F.lit(s)).otherwise(stage)
        days = F.when(reached, F.datediff(as_of, F.col(f"last_stage_{s}"))).otherwise(days)
    return stage, days.cast("int")


def interval_sums(
    values: DataFrame,
    value_time: str,
    value_col: str,
    keys: DataFrame,
    key_cols: Sequence[str],
    intervals: dict[str, tuple[Column, Column]],
) -> DataFrame:
    """For each key row and each named interval [lo, hi] (inclusive), the sum of ``value_col``.

    Each interval becomes two probes, the day before ``lo`` and ``hi``, and one
    timeline pass gives the running sum at every probe; the difference is the
    interval sum. An empty interval (hi < lo) sums to 0. ``values`` must hold
    one row per account and day.
    """
    probe_structs = []
    for name, (lo, hi) in intervals.items():
        probe_structs.append(F.struct(F.lit(f"{name}:lo").alias("tag"), F.date_sub(lo, 1).alias("t")))
        probe_structs.append(F.struct(F.lit(f"{name}:hi").alias("tag"), hi.alias("t")))
    bounds = [
        c
        for name, (lo, hi) in intervals.items()
        for c in (lo.alias(f"_{name}_lo"), hi.alias(f"_{name}_hi"))
    ]
    probes = keys.select(*key_cols, *bounds, F.inline(F.array(*probe_structs)))
    probes = probes.drop(*[c for name in intervals for c in (f"_{name}_lo", f"_{name}_hi")])
    timed = asof(
        values.select("account_id", value_time, value_col),
        probes,
        value_time=value_time,
        probe_time="t",
        sums=[value_col],
    )
    cum = f"sum_{value_col}"
    grouped = timed.groupBy(*key_cols).agg(
        *[F.max(F.when(F.col("tag") == f"{name}:{end}", F.col(cum))).alias(f"{name}_{end}") for name in intervals for end in ("lo", "hi")],
        *[F.max(F.when(F.col("tag") == f"{name}:{end}", F.col("t"))).alias(f"{name}_{end}_t") for name in intervals for end in ("lo", "hi")],
    )
    return grouped.select(
        *key_cols,
        *[
            F.when(F.col(f"{name}_hi_t") > F.col(f"{name}_lo_t"), F.col(f"{name}_hi") - F.col(f"{name}_lo"))
            .otherwise(F.lit(0))
            .alias(name)
            for name in intervals
        ],
    )


def first_response_days(actions: DataFrame, payments: DataFrame, h: int) -> DataFrame:
    """Per (account_id, code), the earliest day on which some use got a payment within h days.

    Payment days and uses form one sorted timeline per account; a use looks
    ``h`` days ahead on it, no further. Payments of any amount count.
    """
    pay_days = dated_payments(payments).select("account_id", F.col("pay_date").alias("pay_day")).distinct()
    uses = dated_actions(actions).select("account_id", "code", "action_date").distinct()
    timeline = uses.unionByName(pay_days, allowMissingColumns=True)
    timeline = timeline.withColumn("day", day_number(F.coalesce("action_date", "pay_day")))
    ahead = Window.partitionBy("account_id").orderBy("day").rangeBetween(0, h)
    answered = timeline.withColumn("response", F.min("pay_day").over(ahead)).filter(F.col("action_date").isNotNull())
    return answered.groupBy("account_id", "code").agg(F.min("response").alias("first_response"))


def response_flags(keys: DataFrame, responses: DataFrame, codes: Sequence[CatalogAction]) -> DataFrame:
    """success_rate_<action> = 1.0 when a use on or before the key day got a response by that day, else null."""
    per_account = responses.groupBy("account_id").agg(
        *[F.min(F.when(F.col("code") == a.code, F.col("first_response"))).alias(f"r_{a.action}") for a in codes]
    )
    joined = keys.join(per_account, "account_id", "left")
    return joined.select(
        "account_id",
        "as_of",
        *[
            F.when(F.col(f"r_{a.action}") <= F.col("as_of"), F.lit(1.0)).alias(f"success_rate_{a.action}")
            for a in codes
        ],
    )


def success_prior(debt_at_action: DataFrame) -> DataFrame:
    """Mean repayment share and use count per action name, highest share first."""
    return (
        debt_at_action.groupBy("action")
        .agg(F.avg("success").alias("prior"), F.count(F.lit(1)).cast("bigint").alias("n_uses"))
        .orderBy(F.desc("prior"), "action")
    )


def fill_with_priors(flags: DataFrame, priors: dict[str, float], codes: Sequence[CatalogAction]) -> DataFrame:
    """Replace each null success_rate_<action> by the action's prior, or 0 without one."""
    return flags.withColumns(
        {
            f"success_rate_{a.action}": F.coalesce(
                F.col(f"success_rate_{a.action}"), F.lit(float(priors.get(a.action, 0.0)))
            )
            for a in codes
        }
    )
