"""The four ingest jobs: raw exports to typed payment, ledger, account and action tables.

Each function is lazy and returns the clean DataFrame.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from arrears import schema as S
from arrears.functions import parse_day_first, parse_money

# Sheet column names of the wide ledger: m{year}_{month}_{metric}.
_LEDGER_COLUMN = re.compile(r"^m(\d{4})_(\d{1,2})_([a-z]+)$")
# Multiplier that places the sheet index above the row number in event ids.
_EVENT_ID_STRIDE = 1_000_000_000_000


def ingest_payments(payment_rows: DataFrame) -> DataFrame:
    """Typed payments, one row per exported line; unusable text becomes null, no row is dropped."""
    return payment_rows.select(
        F.col("account_id").cast("bigint").alias("account_id"),
        parse_day_first("pay_date").alias("pay_date"),
        parse_money("amount").alias("amount"),
    )


def ledger_months(sheet: DataFrame) -> list[tuple[int, int, dict[str, str]]]:
    """Year, month and the columns of start, accr and paid in the sheet, in order.

    A month spelt in two ways (``1`` and ``01``) is listed twice.
    """
    found: dict[tuple[int, str], dict[str, str]] = {}
    for name in sheet.columns:
        m = _LEDGER_COLUMN.match(name)
        if m and m.group(3) in S.LEDGER_METRICS and 1 <= int(m.group(2)) <= 12:
            found.setdefault((int(m.group(1)), m.group(2)), {})[m.group(3)] = name
    return sorted(((year, int(month), columns) for (year, month), columns in found.items()), key=lambda f: f[:2])


def ledger_cells(sheet: DataFrame, parse=parse_money, absent: str | None = None) -> DataFrame:
    """One row per sheet row and month: account_id, period and the three parsed cells.

    The wide row is turned into month rows of raw text with ``inline`` inside
    the scan stage (no shuffle), and each metric is then parsed by one
    expression, so the plan stays small however many months the sheet has. A
    metric column missing from the sheet reads as the text ``absent``.
    """
    structs = []
    for year, month, columns in ledger_months(sheet):
        fields = [F.make_date(F.lit(year), F.lit(month), F.lit(1)).alias("period")]
        for metric, clean in S.LEDGER_METRICS.items():
            raw = F.col(columns[metric]) if metric in columns else F.lit(absent).cast("string")
            fields.append(raw.alias(clean))
        structs.append(F.struct(*fields))
    months = sheet.select("account_id", F.inline(F.array(*structs)))
    return months.select("account_id", "period", *[parse(F.col(c)).alias(c) for c in S.LEDGER_METRICS.values()])


def ingest_ledger(sheet: DataFrame) -> DataFrame:
    """Long ledger: one row per (account_id, period) with opening, accrued and paid.

    Rows without an account are dropped. An account on several sheet rows gets
    the mean of its non-null values per month and metric, rounded half up to
    2 places. Months whose three values are all null have no row.
    """
    cells = ledger_cells(sheet.filter(F.col("account_id").isNotNull()))
    metrics = list(S.LEDGER_METRICS.values())
    months = cells.groupBy("account_id", "period").agg(*[F.round(F.avg(m), 2).cast(S.MONEY).alias(m) for m in metrics])
    # Filtered after the means: before them, the test would parse every cell once more.
    return months.filter(F.coalesce(*metrics).isNotNull())


def ingest_accounts(acct_flags: DataFrame) -> DataFrame:
    """Account flags as 0/1 doubles, one row per account: 1.0 only for the exact text 'Да'."""
    flags = acct_flags.filter(F.col("account_id").isNotNull()).select(
        "account_id", *[F.col(f).eqNullSafe(S.YES).cast("double").alias(f) for f in S.FLAG_COLUMNS]
    )
    return flags.groupBy("account_id").agg(*[F.max(f).alias(f) for f in S.FLAG_COLUMNS])


def encode_flags_model(acct_flags: DataFrame) -> DataFrame:
    """Account flags for models: 'Да' 1.0, 'Нет' 0.0, any other answer missing (null)."""

    def code(c: str):
        return F.when(F.col(c) == S.YES, 1.0).when(F.col(c) == S.NO, 0.0)

    flags = acct_flags.filter(F.col("account_id").isNotNull()).select(
        "account_id", *[code(f).alias(f) for f in S.FLAG_COLUMNS]
    )
    return flags.groupBy("account_id").agg(*[F.max(f).alias(f) for f in S.FLAG_COLUMNS])


def manifest_sheets(action_limits: DataFrame) -> DataFrame:
    """Distinct non-blank sheet stems of the manifest with a dense sheet index and the noted limit."""
    stems = (
        action_limits.filter(F.col("stem").isNotNull())
        .groupBy("stem")
        .agg(F.max("limit_value").alias("limit_value"))
    )
    return stems.withColumn("sheet_index", F.row_number().over(Window.orderBy("stem")).cast("bigint"))


class UnknownActionTitle(ValueError):
    """An action sheet names an action that the catalog does not have."""


def ingest_actions(action_rows: DataFrame, action_limits: DataFrame, catalog: DataFrame, check: bool = True) -> DataFrame:
    """Typed action log of the sheets listed in the manifest.

    Only sheets whose stem is listed are read. Every read row's title must be a
    catalog title; ``check`` runs that test as a job first and raises
    ``UnknownActionTitle``, and the row expression also fails the query if an
    unknown title reaches it. Rows without an account are dropped; unparseable
    dates stay as null. ``event_id`` is built from the sheet index and the sheet
    row, so it is unique and the same on every run.
    """
    sheets = manifest_sheets(action_limits).select(F.col("stem").alias("source_file"), "sheet_index")
    read = action_rows.join(sheets, "source_file", "inner")
    titled = read.join(
        catalog.select("title", "code", "action", "stage"),
        "title",
        "left",
    )
    if check:
        bad = titled.filter(F.col("code").isNull()).select("title").limit(5).collect()
        if bad:
            raise UnknownActionTitle(f"action titles missing from the catalog: {sorted({r.title for r in bad})}")
    guarded_code = F.when(
        F.col("code").isNull(), F.raise_error(F.concat(F.lit("unknown action title: "), F.col("title")))
    ).otherwise(F.col("code"))
    return titled.filter(F.col("account_id").isNotNull()).select(
        (F.col("sheet_index") * _EVENT_ID_STRIDE + F.col("sheet_row")).alias("event_id"),
        "source_file",
        "sheet_row",
        "account_id",
        parse_day_first("action_date").alias("action_date"),
        guarded_code.cast("int").alias("code"),
        "action",
        "stage",
    )
