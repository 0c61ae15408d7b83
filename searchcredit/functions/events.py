"""Column expressions over the hit's event list and referrer flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.functions.text import col_of, strip_ws

# Event codes of the web-analytics export.
PURCHASE_CODE = "1"
PRODUCT_VIEW_CODE = "2"
CART_CODE = "12"
CHECKOUT_CODE = "11"


def is_purchase(event_list: str | Column) -> Column:
    """True when the whole stripped event list is digits whose value is 1.

    '1' and '01' are purchases; NULL, '', '1,200', '1.0', '11' are not.
    Never NULL.
    """
    # Zeros followed by a single '1' is the only digit string whose value is 1.
    return F.coalesce(F.ltrim(strip_ws(event_list), F.lit("0")) == F.lit(PURCHASE_CODE), F.lit(False))


def event_codes(event_list: str | Column) -> Column:
    """The event list split on ',' with white space removed from each code."""
    return F.transform(F.split(col_of(event_list), ","), lambda x: strip_ws(x))


def has_event_code(event_list: str | Column, code: str) -> Column:
    """True when one of the comma-separated codes equals ``code``; never NULL."""
    return F.coalesce(F.array_contains(event_codes(event_list), F.lit(code)), F.lit(False))


def event_list_readable(event_list: str | Column) -> Column:
    """NULL/'' or a comma-separated list of ASCII digit strings."""
    c = col_of(event_list)
    return c.isNull() | (c == "") | c.rlike(r"^[0-9]+(,[0-9]+)*\z")


def search_pattern(domains: list[str]) -> str:
    """Regex alternation of the registry's domains, with every '.' as any character.

    The match is unanchored and case-sensitive, so 'www.google.com.au' and
    'mail.google.com' count while 'WWW.GOOGLE.COM' does not.
    """
    import re

    parts = [re.escape(d).replace(r"\.", ".") for d in domains]
    return "|".join(parts) if parts else r"(?!)"


def is_search(referrer: str | Column, domains: list[str]) -> Column:
    """NULL for a blank referrer, else whether it contains a registry domain."""
    r = col_of(referrer)
    return F.when((r.isNotNull()) & (r != ""), r.rlike(search_pattern(domains)))
