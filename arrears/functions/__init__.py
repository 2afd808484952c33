"""Column expressions: parsing of exported text, calendar features and ratios.

Everything here returns a pyspark ``Column`` built from native Spark
functions, so it stays inside whole-stage code generation.
"""

from arrears.functions.calendar import days_since_monthday, seasonality_columns
from arrears.functions.parse import (
    anchor_month,
    has_white_space,
    month_index,
    parse_day_first,
    parse_money,
    parse_money_or_zero,
    strip_white_space,
)
from arrears.functions.ratios import capped_share, repayment_target

__all__ = [
    "anchor_month",
    "capped_share",
    "days_since_monthday",
    "has_white_space",
    "month_index",
    "parse_day_first",
    "parse_money",
    "parse_money_or_zero",
    "repayment_target",
    "seasonality_columns",
    "strip_white_space",
]
