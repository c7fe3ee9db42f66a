"""Column expressions shared by the operators.

Every helper returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, Ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class (Java and RE2 syntax).
WHITE_SPACE_CLASS = r"\t-\r \x{85}\p{Z}"

# A date written year-month-day with a four-digit year and one- or two-digit
# month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def parse_ymd(c: str | Column) -> Column:
    """Text to date when it is a valid calendar date in year-month-day form, else null."""
    c = col(c)
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def r2(x: Column) -> Column:
    """Round to two places, half to even on the value scaled by 100."""
    return F.rint(x * 100.0) / 100.0


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null for a zero or null denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def money(c: str | Column) -> Column:
    """Dollar amount as an exact decimal of cents, so that sums do not depend on row order."""
    return col(c).cast("decimal(18,2)")


def sum_money(c: str | Column) -> Column:
    """Exact sum of a dollar column, returned as a double; null when there are no values."""
    return F.sum(money(c)).cast("double")


def sum_money0(c: str | Column) -> Column:
    """Exact sum of a dollar column; 0 when there are no values."""
    return F.coalesce(sum_money(c), F.lit(0.0))


def mean_money(c: str | Column) -> Column:
    """Mean of a dollar column from its exact sum."""
    return F.try_divide(sum_money(c), F.count(col(c)).cast("double"))


def mean_hundredths(c: str | Column) -> Column:
    """Mean of a value already rounded to hundredths, from its exact sum."""
    return mean_money(c)


def count_where(cond: Column) -> Column:
    """Number of rows where the condition holds; null never holds."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col(later), col(earlier))


def first_word(c: str | Column) -> Column:
    """First run of non-white-space characters."""
    return F.nullif(F.regexp_extract(col(c), f"[^{WHITE_SPACE_CLASS}]+", 0), F.lit(""))


def one_decimal_text(x: Column) -> Column:
    """Value rounded half to even at one decimal place, written with exactly one decimal."""
    return F.format_string("%.1f", (F.rint(x * 10.0) / 10.0))
