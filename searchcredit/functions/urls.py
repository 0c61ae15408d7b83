"""Column expressions that take URLs apart without a UDF.

Spark's ``parse_url`` rejects URLs with raw spaces, pipes or stray '%', and
``str_to_map`` fails on repeated names, so host and query are cut out with
regular expressions and decoded pair by pair with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.functions.text import col_of, strip_ws

# Keyword reported when a search URL carries no usable keyword parameter.
MISSING_KEYWORD = "<error>"


def url_host(url: str | Column) -> Column:
    """Host of a URL: after the first '://' up to '/', '?' or '#'.

    User info (through the last '@') and a ':digits' port are dropped; case is
    kept. A URL without '://' gives ''. NULL stays NULL.
    """
    authority = F.regexp_extract(col_of(url), r"(?s)^.*?://([^/?#]*)", 1)
    without_user = F.regexp_replace(authority, r"^.*@", "")
    return F.regexp_replace(without_user, r":[0-9]+$", "")


def percent_decode(text: Column) -> Column:
    """Form-decode text: '+' is a space, %XX a byte, other '%' stays literal.

    Bytes are read as UTF-8; invalid sequences become U+FFFD.
    """
    escaped = F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def query_string(url: str | Column) -> Column:
    """Text after the first '?' and before the fragment; NULL when there is no '?'."""
    before_fragment = F.substring_index(col_of(url), "#", 1)
    return F.when(
        F.instr(before_fragment, "?") > 0,
        F.regexp_extract(before_fragment, r"(?s)^[^?]*\?(.*)$", 1),
    )


def query_pairs(url: str | Column) -> Column:
    """Decoded (name, value) pairs of the query, in order, empty values dropped.

    Pieces are split on '&' and at their first '='; a piece without '=' has an
    empty value. Names repeat, so the result is an array rather than a map.
    """
    return pairs_of_query(query_string(url))


def pairs_of_query(query: str | Column) -> Column:
    """``query_pairs`` for an already extracted query string (NULL: no pairs)."""
    q = col_of(query)
    pieces = F.split(F.coalesce(q, F.lit("")), "&")

    def to_pair(p: Column) -> Column:
        eq = F.instr(p, "=")
        name = F.when(eq > 0, F.substring(p, F.lit(1), eq - 1)).otherwise(p)
        value = F.when(eq > 0, F.substring(p, eq + 1, F.lit(1 << 30))).otherwise(F.lit(""))
        return F.struct(percent_decode(name).alias("name"), percent_decode(value).alias("value"))

    pairs = F.transform(pieces, to_pair)
    return F.when(q.isNotNull(), F.filter(pairs, lambda x: x["value"] != F.lit("")))


def raw_keyword(url: str | Column, param: str | Column) -> Column:
    """Decoded value of the last pair named exactly ``param`` (a column), or NULL."""
    p = col_of(param)
    matches = F.filter(query_pairs(url), lambda x: x["name"] == p)
    return F.try_element_at(matches, F.lit(-1))["value"]


def keyword_from_query(query: str | Column, param: str | Column) -> Column:
    """Decoded value of the last pair named exactly ``param`` in a query string, or NULL."""
    p = col_of(param)
    matches = F.filter(pairs_of_query(query), lambda x: x["name"] == p)
    return F.try_element_at(matches, F.lit(-1))["value"]


def normalise_keyword(raw: Column) -> Column:
    """Lower-case and strip a raw keyword; a missing keyword becomes '<error>'."""
    return F.coalesce(strip_ws(F.lower(raw)), F.lit(MISSING_KEYWORD))
