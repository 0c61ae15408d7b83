"""Column expressions for raw export text.

Every export column arrives as text. These helpers normalise blanks, strip
white space the way the report defines it and read numbers without ever
raising, so they behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around keywords and numbers: the Unicode white space
# characters plus the four ASCII separators 0x1C-0x1F, as a plain character set
# so stripping needs no regular expression.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Most digits a hit time may have.
_MAX_EPOCH_DIGITS = 18


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """'' and NULL both mean "absent"; turn '' into NULL and keep all else."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def parse_epoch_seconds(c: str | Column) -> Column:
    """Hit time text -> bigint, or NULL when it is not a plain integer.

    The text is stripped first; NULL, '', '-', '1.5' and the like give NULL.
    A 13-digit millisecond value is kept as read.
    """
    s = strip_ws(c)
    # A cast alone would also skip control characters and take a plus sign.
    return F.when(s.rlike(rf"\A-?[0-9]{{1,{_MAX_EPOCH_DIGITS}}}\z"), s.try_cast("bigint"))


# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the range of Spark's DateType.
_FIRST_DAY, _LAST_DAY = -719162, 2932896


def utc_day(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone.

    NULL when the time is NULL or its date lies outside 0001-01-01..9999-12-31
    (for example a millisecond value read as seconds).
    """
    days = F.floor(col_of(seconds) / F.lit(86400))
    return F.when(
        days.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(days.cast("int"))
    )
