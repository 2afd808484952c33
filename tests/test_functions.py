"""Column functions on the edge cases of the exported text."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from arrears.functions import days_since_monthday, parse_day_first, parse_money, seasonality_columns
from arrears.sources.ingest import ingest_ledger


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_money_text(spark):
    # Made-up cells in the export's styles: no-break and narrow no-break thousands, credits, junk.
    values = ["1234,50", "1234", "-350,00", "12 345,60", " 7 000 ", "12,34,56", "", "-", "#Н/Д", "1,234", "+5", None]
    want = [Decimal("1234.50"), Decimal("1234.00"), Decimal("-350.00"), Decimal("12345.60"), Decimal("7000.00"),
            None, None, None, None, None, None, None]
    assert _one(spark, parse_money, values) == want


def test_day_first_dates(spark):
    values = ["05.03.2025", "5.3.2025", "01.10.2025 00:00:00", "18.04.2026 15:30", " 07.01.2026 ", "31.02.2025",
              "2025-13-01", "05.03.25", "", None]
    want = [dt.date(2025, 3, 5), dt.date(2025, 3, 5), dt.date(2025, 10, 1), dt.date(2026, 4, 18), dt.date(2026, 1, 7),
            None, None, None, None, None]
    assert _one(spark, parse_day_first, values) == want


def test_white_space_around_dates_and_in_money(spark):
    # Made-up cells: line breaks, narrow and ideographic spaces, a year that does not exist.
    assert _one(spark, parse_day_first, ["\n5.3.2025 \u2028", "\u30005.3.2025 1:02:03\t", "5.3.0000", "5.3.2025 x\n", "x\n5.3.2025"]) == [
        dt.date(2025, 3, 5), dt.date(2025, 3, 5), None, None, None,
    ]
    assert _one(spark, parse_money, ["1\u202f234,5\n", "12\u2028", "\xa07,\xa050", "1e3"]) == [Decimal("1234.50"), Decimal("12.00"), Decimal("7.50"), None]


def test_ledger_cells_are_parsed_once(spark):
    sheet = spark.createDataFrame([(1, "5,00", None, "2"), (1, "7", "", "-"), (2, "-", None, "")], "account_id long, m2025_1_start string, m2025_1_accr string, m2025_1_paid string")
    ledger = ingest_ledger(sheet)
    assert [tuple(r) for r in ledger.collect()] == [(1, dt.date(2025, 1, 1), Decimal("6.00"), None, Decimal("2.00"))]
    plan = ledger._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "RLIKE" in line]


def test_days_since_paydays(spark):
    days = [dt.date(2025, 3, 4), dt.date(2025, 3, 5), dt.date(2025, 3, 19), dt.date(2025, 3, 20), dt.date(2025, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(days_since_monthday(F.col("d"), 5), days_since_monthday(F.col("d"), 20)).collect()]
    assert got == [(27, 12), (0, 13), (14, 27), (15, 0), (27, 12)]


def test_seasonality_leap_year_and_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31),), (dt.date(2025, 10, 1),)], "d date")
    cols = seasonality_columns(F.col("d"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    # 31 December of a leap year is day 366 of 366; October's month angle is 3π/2, a zero cosine.
    assert rows[0]["season_day_cos"] == round(math.cos(2 * math.pi * 365 / 366), 4)
    assert rows[1]["is_heating_season"] == 1 and rows[1]["season_temperature_cos"] == 0.0
    assert str(rows[1]["season_temperature_cos"]) == "0.0"
