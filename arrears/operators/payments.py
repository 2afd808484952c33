"""Payment operators: daily sums, clearance dates and payer statistics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears import schema as S


def dated_payments(payments: DataFrame) -> DataFrame:
    """Payments with a known account and date; the population of every payment feature."""
    return payments.filter(F.col("account_id").isNotNull() & F.col("pay_date").isNotNull())


def daily_payments(payments: DataFrame) -> DataFrame:
    """One row per account and payment day: summed known amounts, line count and known-amount count.

    Partial aggregation collapses the lines of a bulk payer before the shuffle,
    so a payer holding a large share of the lines costs at most one row per day.
    """
    return (
        dated_payments(payments)
        .groupBy("account_id", "pay_date")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0).cast(S.MONEY)).alias("amount"),
            F.count(F.lit(1)).alias("lines"),
            F.count("amount").alias("known_lines"),
        )
    )


def clearance_dates(status: DataFrame, payments: DataFrame) -> DataFrame:
    """For each cleared ledger month, the last payment date within it (any amount).

    ``status`` is ``ledger_debt_status``. Cleared months without a payment give no row.
    """
    monthly_last = (
        dated_payments(payments)
        .groupBy("account_id", F.trunc("pay_date", "MM").alias("period"))
        .agg(F.max("pay_date").alias("clearance_date"))
    )
    cleared = status.filter(F.col("status") == "cleared").select("account_id", "period")
    return cleared.join(monthly_last, ["account_id", "period"], "inner")


def latest_payment_date(payments: DataFrame) -> Column:
    """The latest dated payment, as a scalar subquery: the default as-of date of recency features."""
    return dated_payments(payments).agg(F.max("pay_date")).scalar()


def payment_recency_frequency(
    payments: DataFrame,
    as_of: _dt.date | None = None,
    k: int = S.DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    """Days since the last payment on or before ``as_of`` and the payment count in the last k months.

    Without ``as_of`` the latest payment date in the table is used, computed
    by Spark as a scalar subquery. Accounts with no payment by the date are
    absent; repeated lines count each time. One partially aggregated
    ``groupBy``: a bulk payer collapses to one row per task before the shuffle.
    """
    d = F.lit(as_of) if as_of is not None else latest_payment_date(payments)
    lo = F.add_months(d, -k)
    return (
        dated_payments(payments)
        .filter(F.col("pay_date") <= d)
        .groupBy("account_id")
        .agg(
            F.datediff(d, F.max("pay_date")).cast("bigint").alias("days_since_last_payment"),
            F.count_if(F.col("pay_date") >= lo).cast("bigint").alias("payments_last_km"),
        )
    )


def payment_counts(payments: DataFrame) -> DataFrame:
    """Known-amount payments per account, over every line with an account, any date."""
    return (
        payments.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count("amount").cast("bigint").alias("n_payments"))
    )


def payer_summary(payments: DataFrame, as_of: _dt.date, k: int = S.DEFAULT_LOOKBACK_MONTHS) -> DataFrame:
    """One row: distinct payers, accounts with a payment by ``as_of``, and those lapsed in the last k months.

    One aggregate per account, then one global aggregate, so both counts come
    from a single pass over the payments.
    """
    lit_d = F.lit(as_of)
    per_account = (
        dated_payments(payments)
        .groupBy("account_id")
        .agg(
            F.count_if(F.col("pay_date") <= lit_d).alias("by_date"),
            F.count_if(F.col("pay_date").between(F.add_months(lit_d, -k), lit_d)).alias("recent"),
        )
    )
    return per_account.agg(
        F.count(F.lit(1)).cast("bigint").alias("payers"),
        F.count_if(F.col("by_date") > 0).cast("bigint").alias("recent_rows"),
        F.count_if((F.col("by_date") > 0) & (F.col("recent") == 0)).cast("bigint").alias("lapsed"),
    )
