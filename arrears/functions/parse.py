"""Parsing of the exported text cells: money, day-first dates and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrears.schema import MONEY

# The Unicode White_Space characters, in code point order: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A decimal number with at most two fraction digits and an optional minus.
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# d.M.yyyy, optionally followed by one space and H:mm or H:mm:ss, within white space; else the whole text.
# (?U) makes \s Unicode-aware. Year 0 does not exist.
_DAY_FIRST_TEXT = (
    r"(?U)^\s*([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\s*\z|(?s)^.+"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(text: Column | str) -> Column:
    """Remove every Unicode white-space character from ``text`` (a character map, no regex)."""
    return F.translate(_col(text), WHITE_SPACE_CHARS, "")


def has_white_space(text: Column | str) -> Column:
    """True when ``text`` holds any Unicode white space."""
    return F.length(strip_white_space(text)) < F.length(_col(text))


def parse_money(text: Column | str) -> Column:
    """Exported money text to DECIMAL(18,2); null when it is not a number.

    White space (thousands separators) is removed and the decimal comma becomes
    a point. Anything but an optionally negative number with at most two
    fraction digits gives null, so ``12,34,56``, ``-``, ``#Н/Д`` and empty text
    are null.
    """
    # Nearly every cell has no white space but no-break spaces; two replacements cost far less than the character map.
    usual = F.replace(F.replace(_col(text), F.lit("\xa0"), F.lit("")), F.lit(","), F.lit("."))
    # One character map deletes white space and turns the decimal comma into a point.
    cleaned = F.translate(_col(text), "," + WHITE_SPACE_CHARS, ".")
    return F.when(usual.rlike(_DECIMAL_TEXT), usual.try_cast(MONEY)).when(cleaned.rlike(_DECIMAL_TEXT), cleaned.try_cast(MONEY))


def parse_money_or_zero(text: Column | str) -> Column:
    """``parse_money`` with failures read as 0, as the monthly report counts them."""
    return F.coalesce(parse_money(text), F.lit(0).cast(MONEY))


def parse_day_first(text: Column | str) -> Column:
    """Day-first date text (``d.M.yyyy`` with an optional time) to DATE.

    Surrounding white space is ignored and the time of day is dropped. An
    impossible calendar date, any other layout, empty text or null gives null.
    """
    # One pass rewrites the date as yyyy-M-d; any other text becomes "--", which is no date.
    return F.regexp_replace(_col(text), _DAY_FIRST_TEXT, "$3-$2-$1").try_cast("date")


def month_index(date: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1), for month-range windows."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1


def anchor_month(as_of: Column | str) -> Column:
    """First day of the latest ledger month visible on ``as_of``.

    Ledger periods are month starts and a month is visible when its period is
    before the as-of date, so the latest visible month is the month of the day
    before ``as_of``.
    """
    return F.trunc(F.date_sub(_col(as_of), 1), "MM")
