"""SQL text fragments for the reference SQL of the queries.

Each query module carries a plain-SQL statement of what the query returns,
written for an embedded SQL engine (DuckDB dialect) over the raw tables
registered as views under their own names. Tests run both and compare.
These helpers spell out the few expressions every statement shares.
"""

from __future__ import annotations

from procurespark.functions.expressions import WHITE_SPACE

# The white-space set as a SQL expression of code points.
WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITE_SPACE)


def strip_sql(c: str) -> str:
    return f"trim({c}, {WS_SQL})"


def date_sql(c: str) -> str:
    """Year-month-day text to a date, null when not a valid calendar date."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
    )


def r2_sql(x: str) -> str:
    return f"(round_even(({x})::DOUBLE * 100, 0) / 100)"


def money_sum_sql(x: str) -> str:
    return f"sum(({x})::DECIMAL(18,2))::DOUBLE"


def money_sum0_sql(x: str) -> str:
    return f"coalesce(sum(({x})::DECIMAL(18,2))::DOUBLE, 0.0)"


def money_avg_sql(x: str) -> str:
    return f"(sum(({x})::DECIMAL(18,2))::DOUBLE / nullif(count({x}), 0))"


def pct_sql(num: str, den: str) -> str:
    """num / den * 100 in doubles, null when den is 0."""
    return f"(({num})::DOUBLE / nullif(({den})::DOUBLE, 0) * 100)"
