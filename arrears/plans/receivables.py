"""Receivables control: aged debt, its movement between months, reconciliation, campaign results, settlements.

All functions take clean tables (see ``plans.tables.CleanTables``). Payments
are summed per account and day or month before any join or window, so a bulk
payer costs its number of days, not its number of lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears import schema as S
from arrears.functions import month_index
from arrears.operators.actions import dated_actions
from arrears.operators.ledger import with_end_balance
from arrears.operators.payments import daily_payments, dated_payments
from arrears.operators.timeline import asof

#: Bills of this many past months are told apart; older debt is one part.
AGED_MONTHS = 3
OVERDUE_PARTS = tuple(f"overdue_{j}m" for j in range(1, AGED_MONTHS + 1))


def _account_months() -> Window:
    return Window.partitionBy("account_id").orderBy("midx")


def _months_away(column: str | Column, months: int) -> Column:
    """The column's value in the account's row exactly ``months`` calendar months away; null without one."""
    return F.max(column).over(_account_months().rangeBetween(months, months))


def debt_aging(ledger: DataFrame) -> DataFrame:
    """Month-end debt split by the age of its bills, one row per account and month in debt.

    Payments settle the oldest bills first, so the debt is made of the newest
    bills that have fallen due: last month's accrual, then the one before. What
    they do not explain is ``overdue_older``.
    """
    rows = with_end_balance(ledger).withColumn("midx", month_index("period"))
    bills = {f"bill_{j}": F.greatest(F.coalesce(_months_away("accrued", -j), F.lit(0)), F.lit(0)) for j in range(1, AGED_MONTHS + 1)}
    rest = rows.withColumns(bills).filter(F.col("end_balance") > 0).withColumn("rest", F.col("end_balance"))
    for j, part in enumerate(OVERDUE_PARTS, 1):
        rest = rest.withColumn(part, F.least("rest", f"bill_{j}").cast(S.MONEY))
        rest = rest.withColumn("rest", (F.col("rest") - F.col(part)).cast(S.MONEY))
    return rest.select("account_id", "period", "end_balance", *OVERDUE_PARTS, F.col("rest").alias("overdue_older"))


def debt_roll_rates(ledger: DataFrame) -> DataFrame:
    """Share of accounts moving from one age of debt to another between a month and the next.

    The age is 0 for a cleared month, else that of the oldest unpaid bill in
    months; ``AGED_MONTHS + 1`` stands for anything older. Months with an
    unknown balance have no age.
    """
    age = F.when(F.col("overdue_older") > 0, AGED_MONTHS + 1)
    for j in range(AGED_MONTHS, 1, -1):
        age = age.when(F.col(f"overdue_{j}m") > 0, j)
    in_debt = debt_aging(ledger).select("account_id", "period", age.otherwise(1).alias("age"))
    cleared = with_end_balance(ledger).filter(F.col("end_balance") <= 0).select("account_id", "period", F.lit(0).alias("age"))
    ages = in_debt.unionByName(cleared).withColumn("midx", month_index("period"))
    moves = (
        ages.withColumn("to_age", _months_away("age", 1))
        .filter(F.col("to_age").isNotNull())
        .groupBy("period", F.col("age").alias("from_age"), "to_age")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    # At most a few rows per month are left here.
    total = F.sum("accounts").over(Window.partitionBy("period", "from_age"))
    return moves.withColumn("share", F.col("accounts") / total)


def ledger_reconciliation(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Where the turnover sheet disagrees with the payment export or with its own previous month.

    One row per account, month and issue: ``paid_differs`` (the sheet's paid
    is not the sum of the month's payments), ``opening_differs`` (the opening
    is not last month's opening plus accrual less paid) and
    ``no_ledger_month`` (payments in a month without a ledger row). Unknown
    values are never read as 0, so they raise no issue.
    """
    paid_in = (
        daily_payments(payments)
        .filter(F.col("known_lines") > 0)
        .groupBy("account_id", F.trunc("pay_date", "MM").alias("period"))
        .agg(F.sum("amount").cast(S.MONEY).alias("exported"))
    )
    carried = (F.col("opening") + F.col("accrued") - F.col("paid")).cast(S.MONEY)
    rows = (
        ledger.withColumn("midx", month_index("period"))
        .withColumn("carried", carried)
        .withColumn("carried", _months_away("carried", -1))
        .select("account_id", "period", "opening", "paid", "carried", F.lit(True).alias("in_ledger"))
    )
    joined = rows.join(paid_in, ["account_id", "period"], "full")
    exported = F.coalesce("exported", F.lit(0).cast(S.MONEY))

    def issue(name: str, found: Column, expected: Column, holds: Column) -> Column:
        return F.when(holds, F.struct(F.lit(name).alias("issue"), expected.alias("expected"), found.cast(S.MONEY).alias("found")))

    issues = F.array(
        issue("paid_differs", F.col("paid"), exported, F.col("paid") != exported),
        issue("opening_differs", F.col("opening"), F.col("carried"), F.col("opening") != F.col("carried")),
        issue("no_ledger_month", F.lit(None), exported, F.col("in_ledger").isNull()),
    )
    return joined.select("account_id", "period", F.inline(F.array_compact(issues))).withColumn(
        "difference", (F.col("found") - F.col("expected")).cast(S.MONEY)
    )


def campaign_results(payments: DataFrame, actions: DataFrame, catalog: DataFrame, h: int = S.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Cost and recovered money of past actions per month and action, every payment counted once.

    A payment belongs to the account's latest use at most ``h`` days before it
    (the lowest code among several on that day), in the month of that use.
    """
    uses = dated_actions(actions).select("account_id", "action_date", "code").distinct()
    month = F.trunc("action_date", "MM").alias("period")
    counted = (
        uses.groupBy(month, "code", "account_id")
        .agg(F.count(F.lit(1)).alias("uses"))
        .groupBy("period", "code")
        .agg(F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("accounts"))
    )
    # Both value columns are set on every use day, so their latest values come from the same day.
    days = uses.groupBy("account_id", F.col("action_date").alias("used_on")).agg(F.min("code").alias("used_code")).withColumn("day", F.col("used_on"))
    credited = asof(
        days, daily_payments(payments).select("account_id", "pay_date", "amount"), value_time="day", probe_time="pay_date", lasts=["used_on", "used_code"]
    ).filter(F.datediff("pay_date", "last_used_on") <= h)
    recovered = credited.groupBy(F.trunc("last_used_on", "MM").alias("period"), F.col("last_used_code").alias("code")).agg(
        F.sum("amount").alias("recovered")
    )
    cost = (F.col("uses") * F.coalesce("cost", F.lit(0))).cast(S.MONEY)
    won = F.coalesce("recovered", F.lit(0)).cast(S.MONEY)
    return (
        counted.join(recovered, ["period", "code"], "left")
        .join(catalog.select("code", "action", "cost"), "code")
        .select("period", "code", "action", "uses", "accounts", cost.alias("cost"), won.alias("recovered"), (won - cost).cast(S.MONEY).alias("profit"))
    )


def time_to_payment(payments: DataFrame, actions: DataFrame, catalog: DataFrame, last: _dt.date) -> DataFrame:
    """How soon accounts pay after each action, one row per action and day since its use (Kaplan-Meier estimate).

    A use is watched until the day before the account's next action day, or
    until ``last``, and is answered by the first payment in that time. Uses
    watched only briefly leave ``at_risk`` when their time ends, so they do
    not count as unpaid.
    """
    uses = dated_actions(actions).groupBy("account_id", F.col("action_date").alias("day")).agg(F.collect_set("code").alias("codes"))
    paid = dated_payments(payments).filter(F.col("amount") > 0).select("account_id", F.col("pay_date").alias("day"), F.lit(True).alias("paid")).distinct()
    later = Window.partitionBy("account_id").orderBy("day")
    days = (
        uses.join(paid, ["account_id", "day"], "full")
        .withColumn("next_paid", F.min(F.when(F.col("paid"), F.col("day"))).over(later.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("next_use", F.min(F.when(F.col("codes").isNotNull(), F.col("day"))).over(later.rowsBetween(1, Window.unboundedFollowing)))
        .filter(F.col("codes").isNotNull() & (F.col("day") <= F.lit(last)))
    )
    until = F.least(F.date_sub("next_use", 1), F.lit(last))
    answered = F.coalesce(F.col("next_paid") <= until, F.lit(False))
    watched = F.datediff(F.when(answered, F.col("next_paid")).otherwise(until), "day")
    ended = (
        days.select(F.explode("codes").alias("code"), watched.alias("to"), answered.cast("long").alias("answered"))
        .groupBy("code", "to")
        .agg(F.count(F.lit(1)).alias("ended"), F.sum("answered").alias("answered"))
    )
    # From here on there is one row per action and day.
    every = ended.groupBy("code").agg(F.max("to").alias("end")).select("code", F.explode(F.sequence(F.lit(0), "end")).alias("to"))
    by_day = Window.partitionBy("code").orderBy("to")
    counted = every.join(ended, ["code", "to"], "left").na.fill(0, ["ended", "answered"])
    counted = counted.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    all_paid = F.max(F.col("answered") == F.col("at_risk")).over(by_day)
    unpaid = F.exp(F.sum(F.log1p(-F.col("answered") / F.col("at_risk"))).over(by_day))
    return counted.withColumn("share_paid", F.when(all_paid, 1.0).otherwise(1 - unpaid)).join(catalog.select("code", "action"), "code").select(
        "code", "action", F.col("to").alias("day"), "at_risk", "answered", "share_paid"
    )


def settlements(debtors: DataFrame, payments: DataFrame, d: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Debtors whose payments after ``d`` have reached their debt on ``d``, with the first day on which they did.

    ``debtors`` holds (account_id, current_debt). The result depends only on
    the payments known, not on the order in which they came: a late line
    changes it on the next call.
    """
    later = dated_payments(payments).filter(F.col("pay_date") > F.lit(d))
    paid = F.sum("amount").over(Window.partitionBy("account_id").orderBy("pay_date"))
    reached = (
        daily_payments(later)
        .filter(F.col("known_lines") > 0)
        .select("account_id", "pay_date", paid.cast(S.MONEY).alias("paid"))
        .join(debtors.select("account_id", "current_debt"), "account_id")
        .filter(F.col("paid") >= F.col("current_debt"))
    )
    first = F.min(F.struct("pay_date", "paid", "current_debt"))
    return reached.groupBy("account_id").agg(first.alias("first")).select(
        "account_id", "first.current_debt", F.col("first.pay_date").alias("settled_on"), F.col("first.paid").alias("paid_by_then")
    )
