"""Audits of the raw exports: money cells that fail to parse and payment lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import schema as S
from arrears.functions import has_white_space, parse_day_first, parse_money
from arrears.sources.ingest import ledger_months


def payment_quarantine(payment_rows: DataFrame) -> DataFrame:
    """Raw payment lines that cannot be used, with the first reason, text unchanged.

    Reasons, in order: ``no_account``, ``bad_date``, ``bad_amount``. Repeated
    lines appear as often as in the export.
    """
    reason = (
        F.when(F.col("account_id").isNull(), "no_account")
        .when(parse_day_first("pay_date").isNull(), "bad_date")
        .when(parse_money("amount").isNull(), "bad_amount")
    )
    return payment_rows.select("account_id", "pay_date", "amount", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _counts(raw: str) -> list:
    # cells, parsed and spaced over one text column, as partial-aggregated counts.
    parsed = parse_money(raw).isNotNull()
    return [
        F.count(raw).cast("bigint").alias("cells"),
        F.count_if(parsed).cast("bigint").alias("parsed"),
        F.count_if(parsed & has_white_space(raw)).cast("bigint").alias("spaced"),
    ]


def money_parse_audit(ledger_sheet: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Per money column group: non-null cells, how many parse, how many fail, how many hold spaces.

    Ledger months are pooled per metric and sheet rows without an account are
    included. The sheet's cells are first turned into (metric, text) rows
    inside the scan stage, so each count is one expression per metric; both
    sources are grouped with partial aggregation.
    """
    cells = [
        F.struct(F.lit(metric).alias("metric"), F.col(column).alias("raw"))
        for _, _, columns in ledger_months(ledger_sheet)
        for metric, column in columns.items()
    ]
    ledger = (
        ledger_sheet.select(F.inline(F.array(*cells)))
        .groupBy("metric")
        .agg(*_counts("raw"))
        .select(F.lit("ledger_sheet").alias("source"), "metric", "cells", "parsed", "spaced")
    )
    payment = payment_rows.agg(*_counts("amount")).select(
        F.lit("payment_rows").alias("source"), F.lit("amount").alias("metric"), "cells", "parsed", "spaced"
    )
    both = ledger.unionByName(payment)
    return both.select("source", "metric", "cells", "parsed", (F.col("cells") - F.col("parsed")).alias("failed"), "spaced")
