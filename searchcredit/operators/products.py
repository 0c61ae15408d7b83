"""Product lists: one row per item, and the exact revenue of each item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.products import REVENUE_TYPE, exact_product, item_fields, item_is_blank, number_text
from searchcredit.functions.text import blank_to_null


def explode_items(df: DataFrame, list_col: str = "product_list", *, out: str = "product") -> DataFrame:
    """One row per comma-separated piece of ``list_col`` with ``item_no`` from 1.

    Splits on every ',' with no quoting; empty pieces are kept as ''. A NULL
    or '' list gives one row with item_no 1 and a NULL product.
    """
    pieces = F.split(blank_to_null(list_col), ",", -1)
    exploded = df.select("*", F.posexplode_outer(pieces).alias("_pos", out))
    return exploded.withColumn("item_no", (F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("int")).drop(
        "_pos", list_col
    )


def with_item_revenue(df: DataFrame, item_col: str = "product", *, lenient: bool = True) -> DataFrame:
    """Add revenue (exact decimal) and is_malformed for an item column.

    A blank item is 0 and well-formed. A malformed item has NULL revenue, or 0
    when ``lenient``.
    """
    blank = item_is_blank(item_col)
    fields = item_fields(item_col)
    d = df.withColumns({"_q": number_text(F.get(fields, 2)), "_p": number_text(F.get(fields, 3))})
    bad = ~blank & (F.col("_q").isNull() | F.col("_p").isNull())
    product = exact_product(F.col("_q"), F.col("_p"))
    zero = F.lit(0).cast(REVENUE_TYPE)
    rev = F.when(blank, zero).otherwise(F.coalesce(product, zero) if lenient else product)
    return d.withColumn("is_malformed", bad).withColumn("revenue", rev).drop("_q", "_p")
