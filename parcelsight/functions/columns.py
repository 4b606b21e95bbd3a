"""Column expressions shared by every job.

Each helper maps columns to a column and stays inside Spark's generated code
(no Python UDFs). Where a rule is also needed in SQL text (scores, guarded
ratios) it is written once as a SQL snippet so that Spark and the DuckDB
checks in the tests evaluate the very same arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding blanks:
# "12", "-3.5", " 7. ", ".25". Exponents, "NaN", "Infinity", "20*30" are not.
PLAIN_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"

# Calendar seasons by month number, in reporting order.
SEASON_MONTHS = {
    "Winter": [12, 1, 2],
    "Spring": [3, 4, 5],
    "Summer": [6, 7, 8],
    "Autumn": [9, 10, 11],
}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: str | Column) -> Column:
    """Round half-to-even to two decimals on ``x * 100`` (numpy's rule)."""
    return F.rint(col_(c) * 100) / 100


def r2_sql(expr: str) -> str:
    """SQL text of :func:`r2` for Spark SQL."""
    return f"(rint(({expr}) * 100) / 100)"


def plain_number(c: str | Column) -> Column:
    """Text → double when it is a plain decimal number, else null."""
    c = col_(c).cast("string")
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), F.trim(c).try_cast("double"))


def number_or_zero(c: str | Column) -> Column:
    """Coerce a loose numeric column to double; unreadable or null → 0."""
    return F.coalesce(plain_number(c), F.lit(0.0))


def period_key(year: str | Column, month: str | Column) -> Column:
    """'YYYY-MM' period key with a zero-padded month."""
    return F.format_string("%04d-%02d", col_(year), col_(month))


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """A date from its parts, or null when the parts do not form a date."""
    text = F.format_string("%04d-%02d-%02d", col_(year), col_(month), col_(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def inclusive_days(start: Column, end: Column, fallback: int = 30) -> Column:
    """Days from start to end plus one; ``fallback`` when a date is missing."""
    return F.coalesce(F.datediff(end, start) + 1, F.lit(fallback))


def season_of(month: str | Column) -> Column:
    """Season name of a month number (null for anything else)."""
    m = col_(month)
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when(m.isin(months), F.lit(name)) if expr is None
                else expr.when(m.isin(months), F.lit(name)))
    return expr


def season_flag(month: str | Column, season: str) -> Column:
    return col_(month).isin(SEASON_MONTHS[season]).cast("int")


def first_digit_run(c: str | Column) -> Column:
    """The first run of digits in a text as a double, null when there is none."""
    digits = F.regexp_extract(col_(c).cast("string"), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI mode raises otherwise)."""
    return F.when(den != 0, num / den)


# Fractional measures (weights, hours, shares) are summed as decimals: the
# total is then exact, so it does not depend on how rows were partitioned,
# and a half-way value rounds the same way on every run.
EXACT_DECIMAL = "decimal(38,10)"


def _as_decimal(c: Column) -> Column:
    # NaN, infinities and values beyond the decimal range become null (skipped)
    # instead of failing the job.
    return c.try_cast(EXACT_DECIMAL)


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of a fractional column, as a double."""
    return F.sum(_as_decimal(col_(c))).cast("double")


def weighted_avg(c: str | Column, weight: str) -> Column:
    """Order-independent mean of a fractional column whose rows stand for
    ``weight`` rows each (nulls skipped)."""
    d = _as_decimal(col_(c))
    n = F.sum(F.when(d.isNotNull(), F.col(weight)))
    return F.when(n > 0, F.sum(d * F.col(weight)).cast("double") / n)


def exact_avg(c: str | Column) -> Column:
    """Order-independent mean of a fractional column (nulls skipped)."""
    d = _as_decimal(col_(c))
    n = F.count(d)
    return F.when(n > 0, F.sum(d).cast("double") / n)
