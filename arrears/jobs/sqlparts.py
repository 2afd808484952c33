"""Shared pieces of the reference SQL: text parsing and the clean tables as common table expressions.

The SQL is written for DuckDB over the raw tables, registered as views under
their own names. It restates the definitions literally (``period < d`` rather
than month-number windows, joins rather than timelines), so that it checks
the rewrites the Spark jobs make.
"""

from __future__ import annotations

# Unicode white space in RE2 terms: ASCII controls, next line, and the space separators.
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\pZ]"
# Day-first date with an optional time, and a decimal with at most two fraction digits.
DAY_FIRST_PATTERN = r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]{1,2})?"


def money_sql(x: str) -> str:
    """DuckDB expression: exported money text to DECIMAL(18,2), null when it is not a number."""
    cleaned = f"replace(regexp_replace({x}, '{WHITE_SPACE}', '', 'g'), ',', '.')"
    return f"(CASE WHEN regexp_full_match({cleaned}, '{DECIMAL_PATTERN}') THEN TRY_CAST({cleaned} AS DECIMAL(18,2)) END)"


def day_first_sql(x: str) -> str:
    """DuckDB expression: day-first date text with an optional time to DATE, null when invalid."""
    trimmed = f"regexp_replace({x}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({trimmed}, '{DAY_FIRST_PATTERN}') "
        f"THEN CAST(try_strptime(split_part({trimmed}, ' ', 1), '%d.%m.%Y') AS DATE) END)"
    )


PAYMENTS_CTE = f"""payments AS (
    SELECT account_id, {day_first_sql('pay_date')} AS pay_date, {money_sql('amount')} AS amount
    FROM payment_rows
), dated AS (
    SELECT * FROM payments WHERE account_id IS NOT NULL AND pay_date IS NOT NULL
)"""

LEDGER_CELLS_CTE = f"""sheet AS (
    SELECT row_number() OVER () AS sheet_row_id, * FROM ledger_sheet
), cells AS (
    SELECT sheet_row_id, account_id,
           CAST(regexp_extract(name, '^m([0-9]+)_', 1) AS INTEGER) AS y,
           CAST(regexp_extract(name, '^m[0-9]+_([0-9]+)_', 1) AS INTEGER) AS m,
           regexp_extract(name, '_([a-z]+)$', 1) AS metric,
           value AS raw
    FROM sheet UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^m[0-9]+_[0-9]+_(start|accr|paid)$')))
), parsed_cells AS (
    SELECT sheet_row_id, account_id, make_date(y, m, 1) AS period, metric, raw, {money_sql('raw')} AS v
    FROM cells
)"""



def mean_half_up_sql(v: str) -> str:
    """DuckDB expression: exact mean of a DECIMAL(18,2) column, rounded half up to cents.

    DuckDB's ``avg`` of decimals is a double, so the mean is taken in integer cents.
    """
    cents = f"CAST(sum({v}) * 100 AS HUGEINT)"
    n = f"count({v})"
    rounded = f"sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n}))"
    return f"CAST(CAST({rounded} AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"


LEDGER_CTE = f"""{LEDGER_CELLS_CTE}, ledger AS (
    SELECT account_id, period,
           {mean_half_up_sql("CASE WHEN metric = 'start' THEN v END")} AS opening,
           {mean_half_up_sql("CASE WHEN metric = 'accr' THEN v END")} AS accrued,
           {mean_half_up_sql("CASE WHEN metric = 'paid' THEN v END")} AS paid
    FROM parsed_cells WHERE account_id IS NOT NULL
    GROUP BY account_id, period
    HAVING count(v) > 0
), status AS (
    SELECT account_id, period, opening, accrued, paid, opening - paid AS end_balance FROM ledger
)"""

ACTIONS_CTE = f"""actions AS (
    SELECT r.source_file, r.sheet_row, r.account_id, {day_first_sql('r.action_date')} AS action_date,
           c.code, c.action, c.stage
    FROM action_rows r
    JOIN (SELECT DISTINCT stem FROM action_limits WHERE stem IS NOT NULL) s ON r.source_file = s.stem
    JOIN action_catalog c ON r.title = c.title
    WHERE r.account_id IS NOT NULL
), dated_actions AS (
    SELECT * FROM actions WHERE action_date IS NOT NULL
), event_keys AS (
    SELECT DISTINCT account_id, action_date AS as_of FROM dated_actions
)"""


def date_sql(d) -> str:
    return f"DATE '{d.isoformat()}'"
