"""Column expressions over one product-list item.

An item is ``category;name;quantity;unit_price;codes``. Revenue is quantity
times unit price computed exactly in decimal; only the final report casts to
double, so sums never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.functions.text import col_of, strip_ws

# Exact revenue: 20 digits before the point and 18 after it.
REVENUE_TYPE = "decimal(38,18)"
_WHOLE_TYPE = "decimal(38,0)"
_PLACES = 18

_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def item_fields(item: str | Column) -> Column:
    return F.split(col_of(item), ";")


def number_text(text: Column) -> Column:
    """The stripped text of a plain decimal number, or NULL when it is none."""
    s = strip_ws(text)
    return F.when(s.rlike(_NUMBER_PATTERN), s)


def _exactly(value: Column, source: Column) -> Column:
    """Fail rather than round or drop a well-formed number that does not fit."""
    failure = F.raise_error(F.concat(F.lit(f"does not fit {REVENUE_TYPE} exactly: "), source))
    return F.when(source.isNull() | value.isNotNull(), value).otherwise(failure)


def exact_product(a: Column, b: Column) -> Column:
    """The exact product of two number texts, NULL when one is NULL.

    Both are multiplied as whole numbers and the decimal point is put back, since
    a decimal multiplication of this width would round.
    """

    def trimmed(s: Column) -> Column:
        return F.when(F.instr(s, ".") > 0, F.rtrim(s, F.lit("0"))).otherwise(s)

    def places(s: Column) -> Column:
        return F.when(F.instr(s, ".") > 0, F.length(s) - F.instr(s, ".")).otherwise(F.lit(0))

    a, b = trimmed(a), trimmed(b)
    whole = [F.replace(s, F.lit("."), F.lit("")).try_cast(_WHOLE_TYPE) for s in (a, b)]
    product, scale = F.try_multiply(*whole), places(a) + places(b)
    value = F.concat(product.cast("string"), F.lit("E-"), scale.cast("string")).try_cast(REVENUE_TYPE)
    return _exactly(F.when((scale <= _PLACES) | (product == 0), value), F.concat(a, F.lit(" x "), b))


def item_quantity(item: str | Column) -> Column:
    """Field 3 as an exact decimal, or NULL when unreadable."""
    return exact_product(number_text(F.get(item_fields(item), 2)), F.lit("1"))


def item_is_blank(item: str | Column) -> Column:
    c = col_of(item)
    return c.isNull() | (c == F.lit(""))


def item_is_malformed(item: str | Column) -> Column:
    """A non-blank item with under four fields or an unreadable quantity or price."""
    readable = [number_text(F.get(item_fields(item), i)).isNotNull() for i in (2, 3)]
    return F.when(item_is_blank(item), F.lit(False)).otherwise(~(readable[0] & readable[1]))


def item_revenue_or_zero(item: str | Column) -> Column:
    """Exact quantity x price; a blank or malformed item counts 0."""
    quantity, price = (number_text(F.get(item_fields(item), i)) for i in (2, 3))
    both = F.array(F.struct(quantity.alias("q"), price.alias("p")))
    return F.coalesce(F.transform(both, lambda x: exact_product(x.q, x.p))[0], F.lit(0).cast(REVENUE_TYPE))


# Accumulator type when summing item revenue inside one product list. One digit less than
# the widest decimal, since adding two of the widest rounds their last place.
LIST_TOTAL_TYPE = "decimal(37,18)"


def list_items(product_list: str | Column) -> Column:
    """Pieces of a product list split on every ','; a NULL or '' list is one NULL item."""
    c = col_of(product_list)
    return F.when(c.isNull() | (c == F.lit("")), F.array(F.lit(None).cast("string"))).otherwise(
        F.split(c, ",", -1)
    )


def list_revenue(product_list: str | Column) -> Column:
    """Exact revenue of a whole product list, malformed items counting 0."""
    return F.aggregate(
        list_items(product_list),
        F.lit(0).cast(LIST_TOTAL_TYPE),
        lambda acc, x: (acc + item_revenue_or_zero(x).cast(LIST_TOTAL_TYPE)).cast(LIST_TOTAL_TYPE),
    ).cast(REVENUE_TYPE)


def list_malformed_items(product_list: str | Column) -> Column:
    """Number of malformed items in a product list."""
    return F.size(F.filter(list_items(product_list), lambda x: item_is_malformed(x)))
