"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import written
from searchcredit.functions.events import is_purchase
from searchcredit.functions.products import item_fields, item_is_blank, item_is_malformed, list_items

#: The pairs of larger baskets are spread over tasks, in blocks of so many products by so many.
BLOCK = 50


def baskets(purchases: DataFrame) -> DataFrame:
    """hit_id and ``products``: the sorted distinct names of the readable items of each purchase with any."""
    readable = F.filter(list_items("product_list"), lambda item: ~item_is_blank(item) & ~item_is_malformed(item))
    names = F.filter(F.transform(readable, lambda item: F.get(item_fields(item), 1)), lambda name: name != "")
    bought = purchases.where(is_purchase("event_list")).select("hit_id", F.array_sort(F.array_distinct(names)).alias("products"))
    return bought.where(F.size("products") > 0)


def pair_counts(baskets: DataFrame, *, block: int = BLOCK) -> DataFrame:
    """(a, b, baskets) for every two products, a before b, that share a basket."""
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    small = baskets.where(F.size("products").between(2, block)).select(F.col("products").alias("left"), F.col("products").alias("right"))
    cut = baskets.where(F.size("products") > block).select("products", F.explode(starts).alias("i"))
    cut = cut.select("products", "i", F.explode(starts).alias("j")).where("i <= j")
    blocks = cut.select(F.slice("products", F.col("i"), block).alias("left"), F.slice("products", F.col("j"), block).alias("right"))
    pairs = small.unionByName(blocks.repartition("left", "right")).select(F.explode("left").alias("a"), "right")
    return pairs.select("a", F.explode("right").alias("b")).where("a < b").groupBy("a", "b").agg(F.count("*").alias("baskets"))


def bought_together(purchases: DataFrame) -> DataFrame:
    """Every ordered pair of products that share a basket: in how many, the share of the first
    one's baskets (``confidence``), and how much more often than by chance (``lift``)."""
    found = written(baskets(purchases), "baskets")
    total = found.count()
    sold = written(found.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("sold")), "products-sold")
    pairs = pair_counts(found)
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product").alias(side), F.col("sold").alias(f"sold_{side}")), side)

    def direction(one: str, other: str) -> F.Column:
        return F.struct(F.col(one).alias("product"), F.col(other).alias("other_product"), F.col(f"sold_{one}").alias("sold"), F.col(f"sold_{other}").alias("other_sold"))

    both = pairs.select("baskets", F.explode(F.array(direction("a", "b"), direction("b", "a"))).alias("p")).select("p.*", "baskets")
    lift = F.col("baskets") * F.lit(float(total)) / (F.col("sold") * F.col("other_sold"))
    return both.select("product", "other_product", "baskets", (F.col("baskets") / F.col("sold")).alias("confidence"), lift.alias("lift"))
