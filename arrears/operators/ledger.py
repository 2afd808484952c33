"""Ledger operators: month-end balances and the debt features of visible months.

A ledger month is visible on date d when its period is before d. Every ledger
feature depends only on the account and the latest visible month, the
*anchor* (the month of d - 1 day); the look-back windows in months translate
to fixed month ranges around the anchor:

* ``d - 12 months <= period < d``        is anchor-11 .. anchor
* ``d - (k+1) months <= period < d``     is anchor-k .. anchor
* ``d - 4 months <= period < d - 1 month`` is anchor-3 .. anchor-1

``anchor_features`` therefore adds one marker row per requested
(account, anchor) to the account's ledger rows and computes every feature
with window frames over the month number, in a single sort per account. No
ledger row is paired with every anchor, so the work is linear in the ledger
and the anchors, and a busy account costs no more than its months.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears import schema as S
from arrears.functions import anchor_month, month_index, parse_money, parse_money_or_zero
from arrears.sources.ingest import ledger_cells, ledger_months


def sheet_cell_columns(sheet: DataFrame) -> list[str]:
    """Names of the start, accr and paid cells that a wide sheet has, month by month."""
    return [columns[metric] for _, _, columns in ledger_months(sheet) for metric in S.LEDGER_METRICS if metric in columns]


def complete_rows(sheet: DataFrame) -> Column:
    """True for a sheet row whose account and every start, accr and paid cell are filled."""
    filled = [F.col("account_id").isNotNull()] + [F.col(c).isNotNull() for c in sheet_cell_columns(sheet)]
    return reduce(lambda a, b: a & b, filled)


def monthly_debtors(sheet: DataFrame) -> DataFrame:
    """Distinct debtor accounts per month over the complete sheet rows, in month order.

    Cells that fail to parse count as 0; a row is a debtor in a month when
    opening minus paid is above 0. The month label is ``MM-yyyy``. The
    distinct count is a two-level aggregate: partial distinct (account,
    month) pairs per task, then a count per month.
    """
    cells = ledger_cells(sheet.filter(complete_rows(sheet)), parse=parse_money_or_zero)
    debtors = cells.filter((F.col("opening") - F.col("paid")) > 0)
    return (
        debtors.groupBy("period")
        .agg(F.countDistinct("account_id").cast("bigint").alias("debtors"))
        .select("period", F.date_format("period", "MM-yyyy").alias("month"), "debtors")
        .orderBy("period")
    )


def active_accounts(sheet: DataFrame) -> DataFrame:
    """Accounts with a non-zero ledger cell on some sheet row; null or unreadable cells count as non-zero.

    A column that the sheet lacks says nothing about an account and is left out.
    """
    cells = F.array(*[F.col(c) for c in sheet_cell_columns(sheet)])
    # The search ends at the first such cell, mostly the first or second, so few cells are parsed.
    nonzero = F.exists(cells, lambda cell: F.coalesce(parse_money(cell) != 0, F.lit(True)))
    return sheet.filter(F.col("account_id").isNotNull() & nonzero).select("account_id").distinct()


def complete_accounts(sheet: DataFrame) -> DataFrame:
    """Accounts with at least one complete sheet row, and the number of such rows."""
    return (
        sheet.filter(complete_rows(sheet))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def limit_cohort(accounts: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest account numbers of ``accounts``: a distributed top-n, no global sort."""
    return accounts.select("account_id").orderBy("account_id").limit(n)


def ledger_debt_status(ledger: DataFrame) -> DataFrame:
    """Month-end balance ``opening - paid`` and status 'debtor' (> 0) or 'cleared' (<= 0).

    The month's own accrual falls due the next month and is left out. The
    balance is null when opening or paid is null, and so is the status.
    """
    eb = (F.col("opening") - F.col("paid")).cast(S.MONEY)
    status = F.when(eb > 0, "debtor").when(eb <= 0, "cleared")
    return ledger.select("account_id", "period", eb.alias("end_balance"), status.alias("status"))


def with_end_balance(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("end_balance", (F.col("opening") - F.col("paid")).cast(S.MONEY))


def snapshot_anchors(ledger: DataFrame, as_of: _dt.date) -> DataFrame:
    """One anchor row per ledger account for a single as-of date."""
    return ledger.select("account_id").distinct().withColumn("anchor", anchor_month(F.lit(as_of)))


def anchor_features(ledger: DataFrame, anchors: DataFrame, k: int = S.DEFAULT_LOOKBACK_MONTHS) -> DataFrame:
    """Ledger features of each (account_id, anchor) row of ``anchors``, whose other columns are kept.

    Rows that belong to a key of their own, such as a day, carry it along, so no join has to bring the features
    back to it. Without other columns equal rows count once. Columns:

    * ``months``, ``first_period``, ``latest_period``: visible months (period <= anchor).
    * ``opening``, ``end_balance``: latest non-null value of each, picked on its own.
    * ``last_cleared``: latest visible month with end_balance <= 0.
    * ``consecutive_debt_months``: run of latest visible rows with end_balance > 0;
      a null balance breaks it, a calendar month without a row does not.
    * ``payment_fraction_12m``: share of rows in anchor-11..anchor with paid > 0, 0 if none.
    * ``payment_accrual_ratio_plain``, ``payment_accrual_ratio_lagged``: over anchor-k..anchor.
    * ``balance_trend_recent``: slope of end_balance on row position, oldest first,
      over anchor-k..anchor; ``balance_trend_history``: over all visible rows,
      newest first. 0 with fewer than two non-null balances.
    * ``debt_to_avg_accrual``: end_balance over the mean accrual of anchor-3..anchor-1,
      or end_balance itself when that mean is missing or not positive.
    """
    real = with_end_balance(ledger).select(
        "account_id",
        month_index("period").alias("midx"),
        "period",
        "opening",
        "accrued",
        "paid",
        "end_balance",
        F.lit(True).alias("real"),
    )
    carried = [c for c in anchors.columns if c not in ("account_id", "anchor")]
    markers = anchors.select(
        "account_id",
        month_index("anchor").alias("midx"),
        F.col("anchor").alias("period"),
        F.lit(None).cast(S.MONEY).alias("opening"),
        F.lit(None).cast(S.MONEY).alias("accrued"),
        F.lit(None).cast(S.MONEY).alias("paid"),
        F.lit(None).cast(S.MONEY).alias("end_balance"),
        F.lit(False).alias("real"),
        *carried,
    )
    rows = real.unionByName(markers if carried else markers.distinct(), allowMissingColumns=True)

    by_month = Window.partitionBy("account_id").orderBy("midx")
    upto = by_month.rangeBetween(Window.unboundedPreceding, 0)

    def frame(lo: int, hi: int) -> Window:
        return by_month.rangeBetween(lo, hi)

    def real_only(c: Column) -> Column:
        return F.when(F.col("real"), c)

    # Position of each real row among the account's real rows, oldest first.
    rows = rows.withColumn("pos", F.count(real_only(F.lit(1))).over(upto))
    in_debt = F.col("end_balance") > 0
    breaks = F.col("real") & ~F.coalesce(in_debt, F.lit(False))

    last_window = frame(-k, 0)
    paid_sum = F.coalesce(F.sum("paid").over(last_window), F.lit(0))
    accr_sum = F.coalesce(F.sum("accrued").over(last_window), F.lit(0))
    first_paid = F.coalesce(F.first("paid", ignorenulls=True).over(last_window), F.lit(0))
    last_accr = F.coalesce(F.last("accrued", ignorenulls=True).over(last_window), F.lit(0))
    paid_adj = F.greatest(paid_sum - first_paid, F.lit(0)).cast("double")
    accr_adj = F.greatest(accr_sum - last_accr, F.lit(0)).cast("double")
    rows_12 = F.count(real_only(F.lit(1))).over(frame(-11, 0))
    paid_12 = F.count(real_only(F.when(F.col("paid") > 0, 1))).over(frame(-11, 0))
    # The exact decimal sum decides the sign: accruals that cancel out are 0, not a rounding rest.
    accr_3 = F.sum("accrued").over(frame(-3, -1))
    avg_accr = accr_3.cast("double") / F.count("accrued").over(frame(-3, -1))
    eb_latest = F.last("end_balance", ignorenulls=True).over(upto)
    eb_double = F.col("end_balance").cast("double")
    pos_double = F.col("pos").cast("double")

    feats = rows.select(
        "account_id",
        *carried,
        "real",
        F.col("period").alias("anchor"),
        F.col("pos").alias("months"),
        F.min(real_only(F.col("period"))).over(upto).alias("first_period"),
        F.max(real_only(F.col("period"))).over(upto).alias("latest_period"),
        F.last("opening", ignorenulls=True).over(upto).alias("opening"),
        eb_latest.alias("end_balance"),
        F.max(F.when(F.col("end_balance") <= 0, F.col("period"))).over(upto).alias("last_cleared"),
        (F.col("pos") - F.coalesce(F.max(F.when(breaks, F.col("pos"))).over(upto), F.lit(0))).alias(
            "consecutive_debt_months"
        ),
        F.when(rows_12 > 0, paid_12 / rows_12).otherwise(F.lit(0.0)).alias("payment_fraction_12m"),
        F.when(accr_sum > 0, paid_sum.cast("double") / accr_sum.cast("double"))
        .otherwise(F.lit(1.0))
        .alias("payment_accrual_ratio_plain"),
        F.when(accr_adj > 0, paid_adj / accr_adj).otherwise(F.lit(1.0)).alias("payment_accrual_ratio_lagged"),
        F.coalesce(F.regr_slope(eb_double, pos_double).over(last_window), F.lit(0.0)).alias("balance_trend_recent"),
        F.coalesce(-F.regr_slope(eb_double, pos_double).over(upto), F.lit(0.0)).alias("balance_trend_history"),
        F.when(accr_3 > 0, eb_latest.cast("double") / avg_accr)
        .otherwise(eb_latest.cast("double"))
        .alias("debt_to_avg_accrual"),
    )
    out = feats.filter(~F.col("real")).drop("real")
    # A negative zero slope reads as 0.0.
    for c in ("balance_trend_recent", "balance_trend_history"):
        out = out.withColumn(c, F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)))
    return out


def visible_ledger(ledger: DataFrame, as_of: _dt.date) -> DataFrame:
    """Ledger rows visible on ``as_of`` (period before the date)."""
    return ledger.filter(F.col("period") < F.lit(as_of))
