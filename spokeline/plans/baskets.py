"""Which products are bought together.

An order's basket is its set of products. A basket is dealt into blocks of bounded size, most have only
one. Pairs are listed within each block and between each two of a basket, so a basket with very many
products is spread over as many rows as it has pairs of blocks, and no pair is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.model import Tables
from spokeline.operators.lines import lines_of
from spokeline.operators.stored import store

BLOCK = 100  # products


def _pairs(left: Column, right: Column) -> Column:
    """All pairs of two arrays that share no product, the smaller id first."""
    return F.flatten(
        F.transform(left, lambda a: F.transform(right, lambda b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))))
    )


def _pairs_within(products: Column) -> Column:
    """All pairs of an array of different products in ascending order."""
    after = F.transform(
        products, lambda a, k: F.transform(F.slice(products, k + 2, F.size(products)), lambda b: F.struct(a.alias("a"), b.alias("b")))
    )
    return F.flatten(after)


def product_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(a, b, orders_together)`` for ``(order_id, product_id)`` rows without repeats."""
    sizes = baskets.groupBy("order_id").agg(F.expr(f"(count(*) + {block} - 1) div {block}").alias("blocks")).where("blocks > 1")
    dealt = baskets.join(store(sizes, "large-baskets").rows, "order_id", "left")
    dealt = dealt.withColumn("block", F.coalesce(F.expr("pmod(xxhash64(product_id), blocks)"), F.lit(0)))
    blocks = dealt.groupBy("order_id", "blocks", "block").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    blocks = store(blocks, "basket-blocks").rows
    large = blocks.where("blocks > 1").select("order_id", "block", "products")
    between = large.alias("x").join(large.alias("y"), F.expr("x.order_id = y.order_id and x.block < y.block"))
    pairs = blocks.select(F.explode(_pairs_within(F.col("products"))).alias("pair")).union(
        between.repartition("x.order_id", "x.block", "y.block").select(F.explode(_pairs(F.col("x.products"), F.col("y.products"))))
    )
    return pairs.groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("orders_together"))


def products_bought_together(t: Tables, block: int = BLOCK) -> DataFrame:
    """Every pair of products that share an order: in how many, and how much more often than chance (``lift``).

    Quantities do not matter. Products need not be in the catalogue; lines without a product or of
    unknown orders do not count.
    """
    lines = lines_of(t.store_orders.select("order_id"), t.order_items.select("order_id", "item_id", "product_id", "loaded_at"))
    baskets = store(lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct(), "baskets").rows
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n = baskets.select(F.count_distinct("order_id")).first()[0]
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        product_pairs(baskets, block)
        .join(orders.toDF("a", "orders_a"), "a")
        .join(orders.toDF("b", "orders_b"), "b")
        .select(
            F.col("a").alias("product_a"),
            F.col("b").alias("product_b"),
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * F.lit(float(n)) / expected).alias("lift"),
        )
    )
