"""Column expressions shared by the table builders and the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks: ASCII whitespace plus every Unicode space separator (no-break space included).
BLANK = r"[\s\p{Z}]"

# A 12-hour clock reading 'h:mm AM' / 'h:mm PM': hour 1-12 with an optional leading zero,
# minute 00-59, one space, meridiem. Matched after upper-casing and trimming outer blanks.
CLOCK_PATTERN = r"^(0?[1-9]|1[0-2]):([0-5][0-9]) ([AP]M)$"

# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A measurement such as '45 °F': a signed integer token after leading blanks, ending at a
# blank or at the end of the text.
LEADING_INT_PATTERN = r"^" + BLANK + r"*([+-]?[0-9]+)(?:" + BLANK + r"|$)"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing blanks, including Unicode spaces."""
    return F.regexp_replace(c, r"^" + BLANK + r"+|" + BLANK + r"+$", "")


def clock_text(c: Column) -> Column:
    """Normalised clock text (upper case, outer blanks removed) for matching."""
    return F.upper(strip_blanks(c))


def clock_is_valid(c: Column) -> Column:
    """True when the text is a valid 12-hour clock reading; NULL input gives false."""
    return F.coalesce(clock_text(c).rlike(CLOCK_PATTERN), F.lit(False))


def clock_hour(c: Column) -> Column:
    """Hour of day 0-23 of a 12-hour clock reading, NULL when it does not parse.

    12 AM is hour 0 and 12 PM is hour 12.
    """
    t = clock_text(c)
    h12 = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("int")
    pm = F.regexp_extract(t, CLOCK_PATTERN, 3) == F.lit("PM")
    hour = (h12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(clock_is_valid(c), hour)


def clock_minute(c: Column) -> Column:
    """Minute 0-59 of a 12-hour clock reading, NULL when it does not parse."""
    return F.when(clock_is_valid(c), F.regexp_extract(clock_text(c), CLOCK_PATTERN, 2).try_cast("int"))


def clock_to_hour(c: Column) -> Column:
    """12-hour clock text to a zero-padded 24-hour hour ('1:51 PM' -> '13')."""
    return F.lpad(clock_hour(c).cast("string"), 2, "0")


def date_is_valid(c: Column) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd."""
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.coalesce(c.rlike(DATE_PATTERN) & parsed.isNotNull(), F.lit(False))


def normalize_date(c: Column) -> Column:
    """A valid yyyy-MM-dd date string, re-formatted; NULL otherwise."""
    return F.when(date_is_valid(c), F.try_to_date(c, "yyyy-MM-dd").cast("string"))


def strip_unit(c: Column) -> Column:
    """Integer before the unit of a measurement ('45 °F' -> 45); NULL when there is none."""
    token = F.regexp_extract(c, LEADING_INT_PATTERN, 1)
    return F.when(c.rlike(LEADING_INT_PATTERN), token.try_cast("int"))


def hour_key(ts: Column) -> Column:
    """Hour bucket of a wall-clock timestamp as 'yyyy-MM-dd HH'.

    Taken from the timestamp's text so no session time zone applies and nothing
    is rounded: 10:59 belongs to hour 10.
    """
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 13)


def composite_key(date_col: Column, hour_col: Column) -> Column:
    """Date and hour joined by a space, as the weather key."""
    return F.concat_ws(" ", date_col, hour_col)


def weekend_flag(ts: Column) -> Column:
    """1 on Saturday or Sunday, otherwise 0 (NULL also gives 0)."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def fill_from(value: Column, fallback: Column) -> Column:
    """A missing value takes the fallback."""
    return F.coalesce(value, fallback)


def null_indicator(c: Column) -> Column:
    """1 when the value is NULL, else 0."""
    return c.isNull().cast("int")


def money(c: Column) -> Column:
    """A dollar amount as an exact decimal, so that sums do not depend on row order."""
    return c.cast("decimal(22,6)")


def money_total(df_cols: list[str]) -> Column:
    """Row total of several money columns; a NULL term makes the total NULL."""
    total = money(F.col(df_cols[0]))
    for name in df_cols[1:]:
        total = total + money(F.col(name))
    return total


def exact_sum(c: Column) -> Column:
    """Sum of a double column computed exactly in decimal, returned as double."""
    return F.sum(money(c)).cast("double")


def exact_avg(c: Column) -> Column:
    """Mean of a double column, summed exactly in decimal; NULLs skipped."""
    return (F.sum(money(c)).cast("double") / F.count(c)).cast("double")


def rounded_percent(part: Column, whole: Column) -> Column:
    """part x 100 / whole, rounded half up to two decimals."""
    pct = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.round(pct, 2).cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, fractions kept."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def location_int(c: Column) -> Column:
    """A zone id stored as text read as an integer; non-integers give NULL."""
    return c.try_cast("long")
