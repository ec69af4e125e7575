"""Products that a customer has not bought yet, learned from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import to_double
from starmart.plans.products import order_product_counts, pairs_in_orders

SCORE = "decimal(28,12)"
#: A customer has a few hundred candidates, so this bounds what a task ranks at once, however many customers there are.
CUSTOMERS_PER_TASK = 5_000


def product_neighbours(fact: DataFrame, sellers: DataFrame, keep: int | None) -> DataFrame:
    """The ``keep`` products most often ordered along with each product, or all of them for None.

    Similarity is the cosine of the two products' orders: common orders divided by the
    geometric mean of their own numbers of orders.
    """
    together = (
        pairs_in_orders(order_product_counts(fact)).groupBy("ProductKey1", "ProductKey2").agg(F.count(F.lit(1)).alias("_both"))
    )
    sold = sellers.select(F.col("ProductKey").alias("_key"), "_orders")
    one = sold.select(F.col("_key").alias("ProductKey1"), F.col("_orders").alias("_n1"))
    two = sold.select(F.col("_key").alias("ProductKey2"), F.col("_orders").alias("_n2"))
    cosine = (F.col("_both") / F.sqrt(F.col("_n1") * F.col("_n2"))).cast(SCORE)
    scored = together.join(one, "ProductKey1").join(two, "ProductKey2").withColumn("_score", cosine)
    both_ways = scored.select(F.col("ProductKey1").alias("_bought"), F.col("ProductKey2").alias("ProductKey"), "_score").unionByName(
        scored.select(F.col("ProductKey2").alias("_bought"), F.col("ProductKey1").alias("ProductKey"), "_score")
    )
    if keep is None:
        return both_ways
    nearest = F.row_number().over(Window.partitionBy("_bought").orderBy(F.col("_score").desc(), "ProductKey"))
    return both_ways.withColumn("_near", nearest).where(F.col("_near") <= keep).drop("_near")


def product_recommendations(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, n: int = 10, neighbours: int | None = 30
) -> DataFrame:
    """The ``n`` best products per buying customer among those the customer never bought.

    A product scores the summed similarity to what the customer bought, of which each product counts
    for its ``neighbours`` nearest ones (None: for all, at more rows per purchase), plus a tiny share for
    its popularity, which settles ties. Best sellers fill up the list of a customer whose
    purchases suggest too little: of the first n + b best sellers, a customer with b products
    lacks n at least. So each list is full unless the catalogue itself runs out.

    Purchases are dealt by customer, a bounded number to a task, and meet the product tables there.
    Dealt by product, all buyers of a best seller and their candidates would be in one task.
    """
    tasks = -(-dim_customer.count() // CUSTOMERS_PER_TASK) or 1
    known = fact.join(F.broadcast(dim_product.select("ProductKey")), "ProductKey", "left_semi")
    bought = known.groupBy("CustomerKey", "ProductKey").agg(F.count_distinct("SalesOrderID").alias("_orders"))
    bought = bought.repartition(tasks, "CustomerKey").join(dim_customer.select("CustomerKey"), "CustomerKey", "left_semi")
    sellers = bought.groupBy("ProductKey").agg(F.sum("_orders").alias("_orders"))
    # One row per product of the catalogue, so a single ordered window is small.
    popular = sellers.select(
        "ProductKey",
        F.row_number().over(Window.orderBy(F.col("_orders").desc(), "ProductKey")).alias("_place"),
        (F.col("_orders") / F.max("_orders").over(Window.partitionBy()) / 1_000_000).cast(SCORE).alias("_popularity"),
    )

    suggested = (
        bought.select("CustomerKey", F.col("ProductKey").alias("_bought"))
        .join(F.broadcast(product_neighbours(known, sellers, neighbours)), "_bought")
        .select("CustomerKey", "ProductKey", "_score")
    )
    best_sellers = (
        bought.groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("_b"))
        .select("CustomerKey", F.explode(F.sequence(F.lit(1), (F.col("_b") + n).cast("int"))).alias("_place"))
        .join(F.broadcast(popular.select("_place", "ProductKey")), "_place")
        .select("CustomerKey", "ProductKey", F.lit(0).cast(SCORE).alias("_score"))
    )
    own = bought.select("CustomerKey", "ProductKey", F.lit(None).cast(SCORE).alias("_score"))
    # A product of the customer's own has a row without a score, which rules it out.
    candidates = suggested.unionByName(best_sellers).unionByName(own).groupBy("CustomerKey", "ProductKey")
    unseen = (
        candidates.agg(F.sum("_score").alias("_score"), F.count_if(F.col("_score").isNull()).alias("_own"))
        .where("_own = 0")
        .join(F.broadcast(popular.select("ProductKey", "_popularity")), "ProductKey")
    )
    scored = unseen.withColumn("_score", F.col("_score") + F.col("_popularity"))
    rank = F.row_number().over(Window.partitionBy("CustomerKey").orderBy(F.col("_score").desc(), "ProductKey"))
    best = scored.withColumn("Rank", rank).where(F.col("Rank") <= n)
    return best.join(F.broadcast(dim_product.select("ProductKey", "ProductName")), "ProductKey").select(
        "CustomerKey", "Rank", "ProductKey", "ProductName", to_double("_score").alias("Score")
    )
