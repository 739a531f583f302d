"""Date parsing rules used across the weather jobs.

Three readings of the observation date text exist side by side:

* ``strict_mdy`` - the typed analyses: ``M/d/yyyy`` with one or two digits for
  month and day, a four-digit year and nothing else. Impossible dates are NULL.
* ``rolled_mdy`` - the line-oriented jobs: the text must *start* with
  ``digits/digits/digits``; trailing text is ignored and a day or month out of
  range rolls over into the next month or year (``13/4/2012`` is 2013-01-04).
* ``day_first`` - the clean-up export: trimmed text read as ``d/M/yyyy`` first,
  then ``M/d/yyyy``, rendered as ``dd/MM/yyyy``.

All are plain column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio.functions.text import strip_whitespace

# One or two digits for month and day, four for the year, nothing around them.
STRICT_MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Leading digits/digits/digits; whatever follows is ignored.
LENIENT_MDY_PATTERN = r"^([0-9]+)/([0-9]+)/([0-9]+)"
# Days that a date can lie after year 0, less a margin for counting 366 days a year.
LAST_DAY = 2_147_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(parsed: Column, month_text: Column, day_text: Column) -> Column:
    """``parsed`` only if it kept the month and day of the text.

    This keeps impossible dates NULL whatever time-parser policy the session
    uses (a lenient parser would roll 2/30 over to March).
    """
    ok = (F.month(parsed) == month_text.cast("int")) & (F.dayofmonth(parsed) == day_text.cast("int"))
    return F.when(ok, parsed)


def strict_mdy(text: Column | str) -> Column:
    """``M/d/yyyy`` text to DATE; anything else, impossible dates included, is NULL."""
    t = _col(text)
    parts = F.split(t, "/", 3)
    parsed = _checked(F.try_to_date(t, "M/d/yyyy"), F.get(parts, 0), F.get(parts, 1))
    return F.when(t.rlike(STRICT_MDY_PATTERN), parsed)


def has_lenient_mdy(text: Column | str) -> Column:
    """True when the text starts with ``digits/digits/digits``."""
    return _col(text).rlike(LENIENT_MDY_PATTERN)


def rolled_mdy(text: Column | str) -> Column:
    """Lenient ``M/d/yyyy``: the leading three numbers, out-of-range parts rolled over.

    Month 13 is January of the next year, day 30 of February is 2 March, month 0
    is December of the previous year. Only numbers beyond any date that Spark can
    hold, about five million years, give NULL.
    """
    t = _col(text)
    # The text starts with three digit runs, so splitting on non-digits gives
    # month, day and year first; the limit keeps the tail in one piece.
    parts = F.split(t, "[^0-9]+", 4)
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    year = F.get(parts, 2).try_cast("int")
    months_from_zero = year.cast("bigint") * 12 + month - 1
    base_year = F.floor(months_from_zero / 12).cast("int")
    base_month = (months_from_zero - base_year.cast("bigint") * 12 + 1).cast("int")
    in_range = has_lenient_mdy(t) & (base_year.cast("bigint") * 366 + day <= LAST_DAY)
    first_of_month = F.make_date(base_year, base_month, F.lit(1))
    return F.when(in_range, F.date_add(first_of_month, day - 1))


def day_first(text: Column | str) -> Column:
    """Trimmed date text read day-first, else month-first, rendered ``dd/MM/yyyy``.

    The second number tells which reading to try. Beyond 12 it is no month. Up to 12, month-first
    gives a real date only where day-first does too. So each date is parsed once.
    """
    parts = F.split(F.regexp_extract(strip_whitespace(_col(text)), STRICT_MDY_PATTERN, 0), "/", 3)
    first, second, year = (F.get(parts, k) for k in range(3))
    month_first = second.try_cast("int") > 12
    month, day = F.when(month_first, first).otherwise(second), F.when(month_first, second).otherwise(first)
    # Text of another shape has no second and third part, which makes all of it NULL.
    parsed = F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")
    return F.date_format(parsed, "dd/MM/yyyy")


def with_calendar(df, text_col: str = "date_str", date_col: str = "obs_date"):
    """Add the parsed day and its calendar year, month and ISO-8601 week.

    The week is the ISO week number, not paired with the ISO year, so 1 January
    can be week 53 of the same calendar year.
    """
    d = F.col(date_col)
    return (
        df.withColumn(date_col, strict_mdy(text_col))
        .withColumn("year", F.year(d))
        .withColumn("month", F.month(d))
        .withColumn("week", F.weekofyear(d))
    )
