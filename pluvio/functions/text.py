"""Text helpers for the raw comma- and tab-separated feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a line trim: ASCII control characters and the space.
CONTROL_OR_SPACE_CHARS = "".join(chr(c) for c in range(0x21))
# White space in the Unicode sense, as a string strip would remove it.
_WHITESPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Words that mark a header line in the line-oriented jobs (matched anywhere).
HEADER_WORDS = ("location_id", "date", "temperature", "precipitation")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(text: Column | str) -> Column:
    """Drop leading and trailing spaces and control characters (CR, tab, ...).

    A character-set trim, not a regular expression: it is cheap enough to be
    repeated where the optimizer inlines it into pushed-down filters.
    """
    return F.btrim(_col(text), F.lit(CONTROL_OR_SPACE_CHARS))


def strip_whitespace(text: Column | str) -> Column:
    """Drop leading and trailing white space, Unicode spaces included."""
    return F.btrim(_col(text), F.lit(_WHITESPACE))


def is_header_like(text: Column | str) -> Column:
    """True when the line contains any of the header words."""
    t = _col(text)
    cond = None
    for word in HEADER_WORDS:
        c = t.contains(word)
        cond = c if cond is None else (cond | c)
    return cond


def split_fields(text: Column | str, sep: str = ",", drop_trailing_empty: bool = True) -> Column:
    """Split a line on a plain separator (quotes are ordinary characters).

    With ``drop_trailing_empty`` the empty fields at the end of the line are
    removed first, so ``a,b,,`` has two fields, as a Java string split gives.
    """
    t = _col(text)
    if drop_trailing_empty:
        t = F.rtrim(t, F.lit(sep))
    fields = F.split(t, _escape(sep), -1)
    # An empty line splits into one empty field; count it as none.
    return F.when(t == "", F.array().cast("array<string>")).otherwise(fields)


def _escape(sep: str) -> str:
    return "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep


def ordinal(n: Column | str) -> Column:
    """English ordinal of a positive integer: 1st, 2nd, 3rd, 4th, 11th, 12th, 13th, 21st."""
    v = _col(n)
    suffix = (
        F.when((v % 100).between(11, 13), F.lit("th"))
        .when(v % 10 == 1, F.lit("st"))
        .when(v % 10 == 2, F.lit("nd"))
        .when(v % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(v.cast("string"), suffix)


def number_or_zero(text: Column | str) -> Column:
    """Text to double; anything that is not a number, ``NaN`` included, counts as 0.0."""
    return F.when(is_number(text), F.trim(_col(text)).try_cast("double")).otherwise(F.lit(0.0))


def is_number(text: Column | str) -> Column:
    """True when the trimmed text reads as a number; ``NaN`` does not."""
    return F.coalesce(~F.isnan(F.trim(_col(text)).try_cast("double")) & F.trim(_col(text)).try_cast("double").isNotNull(), F.lit(False))
