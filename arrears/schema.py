"""Fixed schemas, column names and defaults shared by the whole library."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The 16 account flag columns, in sheet order.
FLAG_COLUMNS = (
    "remote_disconnect",
    "has_phone",
    "has_benefits",
    "has_gas",
    "urban",
    "bill_regional",
    "bill_postal",
    "bill_electronic",
    "not_resident",
    "private_house",
    "apartment_block",
    "dormitory",
    "meter_vestibule",
    "meter_pole",
    "meter_indoors",
    "meter_stairwell",
)

# Answer texts of the flag sheets: yes and no.
YES = "Да"
NO = "Нет"

# Ledger metrics as they appear in the sheet column names, and their clean names.
LEDGER_METRICS = {"start": "opening", "accr": "accrued", "paid": "paid"}

# Collection stages and their ranks; "nothing" means no action yet.
STAGE_RANKS = {"informing": 1, "restriction": 2, "court": 3}
NO_STAGE = "nothing"

# Sentinels of the feature tables.
NO_CLEARANCE_DAYS = 9999
NEVER_USED_DAYS = -9999

# Defaults of the feature and decision jobs.
DEFAULT_AS_OF = _dt.date(2026, 1, 4)
DEFAULT_LOOKBACK_MONTHS = 3
DEFAULT_HORIZON_DAYS = 14
ADVANCE_DAY = 5
SALARY_DAY = 20
HEATING_MONTHS = (10, 11, 12, 1, 2, 3, 4)

MONEY = T.DecimalType(18, 2)

PAYMENT_ROWS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("pay_date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("method", T.StringType()),
    ]
)

ACTION_ROWS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("action_date", T.StringType()),
    ]
)

ACTION_LIMITS = T.StructType(
    [
        T.StructField("stem", T.StringType()),
        T.StructField("limit_value", T.DoubleType()),
    ]
)

ACTION_CATALOG = T.StructType(
    [
        T.StructField("code", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("cost", MONEY),
        T.StructField("quota", T.LongType()),
        T.StructField("allowed_stages", T.ArrayType(T.StringType())),
        T.StructField("required_flag", T.StringType()),
    ]
)

ACCT_FLAGS = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("address_guid", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in FLAG_COLUMNS]
)

PAYMENTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("pay_date", T.DateType()),
        T.StructField("amount", MONEY),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("opening", MONEY),
        T.StructField("accrued", MONEY),
        T.StructField("paid", MONEY),
    ]
)

ACTIONS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("action_date", T.DateType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("stage", T.StringType()),
    ]
)

ACCOUNTS = T.StructType(
    [T.StructField("account_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in FLAG_COLUMNS]
)
