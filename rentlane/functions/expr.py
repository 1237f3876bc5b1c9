"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loyalty tier thresholds in points: Gold from 1000, Silver from 500.
GOLD_POINTS = 1000
SILVER_POINTS = 500
# One loyalty point per full 100 currency units of a completed rental.
POINTS_UNIT = 100


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_equals(c: str | Column, value: str) -> Column:
    """Text equality ignoring letter case only (spaces and accents count)."""
    return F.lower(col(c)) == value.lower()


def tier_of(points: str | Column) -> Column:
    """Gold at 1000 points or more, Silver at 500 or more, else Bronze.

    A null balance counts as 0, so it is Bronze.
    """
    p = F.coalesce(col(points), F.lit(0))
    return (F.when(p >= GOLD_POINTS, "Gold")
            .when(p >= SILVER_POINTS, "Silver")
            .otherwise("Bronze"))


def points_for_cost(cost: str | Column) -> Column:
    """Loyalty points for a rental cost: cost / 100 truncated toward zero."""
    return F.expr(f"CAST(({_sql(cost)}) DIV {POINTS_UNIT} AS BIGINT)")


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("expected a column name")


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(col(c), 256)


def month_of(c: str | Column) -> Column:
    """A date or timestamp as its yyyy-MM month label."""
    return F.date_format(col(c), "yyyy-MM")


def wall_time(value) -> Column:
    """A Python datetime (or None) as a wall-clock timestamp literal, read
    from its text so that no time zone is applied."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(c: str | Column) -> Column:
    """The start of the hour holding a wall-clock timestamp, as a wall-clock
    timestamp; independent of the session time zone."""
    c = col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


# A form date: four-digit year, then month and day of one or two digits,
# separated by dashes, with nothing around it.
_FORM_DATE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_form_date(c: str | Column) -> Column:
    """Parse a typed date 'yyyy-m-d'; null unless it is a real calendar date."""
    c = col(c)
    return F.when(c.rlike(_FORM_DATE), F.try_to_date(c, "yyyy-M-d"))


def parse_whole_number(c: str | Column) -> Column:
    """A typed whole number: an optional sign and digits, nothing around them;
    null unless it fits 32 bits."""
    c = col(c)
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("int"))


def parse_money(c: str | Column) -> Column:
    """A typed amount: an optional sign, digits and, after a point, more digits.

    Rounded to cents, halves away from zero; null unless decimal(10,2) holds it.
    """
    c = col(c)
    # Only the third decimal decides how to round.
    digits = F.regexp_extract(c, r"\A([+-]?[0-9]+(?:\.[0-9]{1,3})?)(?:[0-9]*)\z", 1)
    return F.round(F.nullif(digits, F.lit("")).try_cast("decimal(38,3)"), 2).try_cast("decimal(10,2)")


def like_term(term: str) -> str:
    """A search term as a LIKE pattern matching it anywhere in the text.

    ``%`` and ``_`` stay wildcards. A backslash before an ordinary character
    is dropped, since LIKE only allows it before ``%``, ``_`` or itself.
    """
    # Read from the left, so that an escaped backslash stays whole.
    term = re.sub(r"(\\[%_\\])|\\", r"\1", term or "")
    return f"%{term}%"


def contains_ci(c: str | Column, term: str) -> Column:
    """Case-insensitive LIKE '%term%'; a null value never matches."""
    return col(c).ilike(like_term(term))


def concat_space(a: str | Column, b: str | Column) -> Column:
    """``a || ' ' || b``; null when either part is null."""
    return F.concat(col(a), F.lit(" "), col(b))


def missing_text(c: str | Column) -> Column:
    """True when a text value is null or empty (spaces-only is present)."""
    c = col(c)
    return c.isNull() | (c == "")


def sorted_violations(*checks: tuple[Column, str | Column]) -> Column:
    """Sorted array of the codes whose condition holds (empty when none)."""
    arr = F.array(*[F.when(cond, code if isinstance(code, Column) else F.lit(code))
                    for cond, code in checks])
    return F.array_sort(F.array_compact(arr))
