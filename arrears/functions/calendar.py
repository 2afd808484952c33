"""Calendar features of a date: days since pay days and seasonal encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrears.schema import HEATING_MONTHS


def days_since_monthday(date: Column, day: int) -> Column:
    """Days from the latest ``day`` of a month that is on or before ``date``; 0 on it."""
    this_month = F.date_add(F.trunc(date, "MM"), day - 1)
    latest = F.when(F.dayofmonth(date) >= day, this_month).otherwise(F.add_months(this_month, -1))
    return F.datediff(date, latest)


def _round4(x: Column) -> Column:
    # Round half away from zero to 4 places and write a negative zero as 0.0.
    r = F.round(x, 4)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def seasonality_columns(date: Column) -> dict[str, Column]:
    """Heating-season flag and cyclic encodings of month and day of year."""
    month_angle = 2 * math.pi * (F.month(date) - 1) / 12
    year_days = F.dayofyear(F.last_day(F.make_date(F.year(date), F.lit(12), F.lit(1))))
    day_angle = 2 * math.pi * (F.dayofyear(date) - 1) / year_days
    return {
        "is_heating_season": F.month(date).isin(*HEATING_MONTHS).cast("int"),
        "season_temperature_cos": _round4(F.cos(month_angle)),
        "season_temperature_sin": _round4(F.sin(month_angle)),
        "season_day_cos": _round4(F.cos(day_angle)),
        "season_day_sin": _round4(F.sin(day_angle)),
    }
