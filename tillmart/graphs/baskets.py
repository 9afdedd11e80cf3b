"""Market basket analysis of products that are bought together."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_set,
    count,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    try_divide,
)

from tillmart.functions.orders import filter_completed
from tillmart.operators.cooccurrence import (
    frequent_itemsets,
    item_counts,
    prune_baskets,
    pair_weights,
    partner_counts,
)
from tillmart.operators.pagerank import pagerank
from tillmart.operators.skew import lookup_join
from tillmart.storage.scratch import materialize


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets with `items` encoded as integers, which are far cheaper to count in pairs than strings.

    `products` maps each `item` to its `product_id`. The encoding preserves the sort order of the ids.
    """

    rows: DataFrame
    products: DataFrame


def build_daily_baskets(orders: DataFrame) -> Baskets:
    """Build one basket of distinct products per customer and day from the completed orders.

    Products are deduplicated and integer-encoded, so even a million distinct ids make a row of only 8 MB.
    """
    sales = filter_completed(orders, "customer_id", "product_id", "order_date")
    sorted_product_ids = sales.select("product_id").distinct().orderBy("product_id")
    products = materialize(
        sorted_product_ids.withColumn("item", monotonically_increasing_id())
    )
    basket_rows = (
        lookup_join(sales, products, "product_id")
        .groupBy("customer_id", "order_date")
        .agg(sort_array(collect_set("item")).alias("items"))
        .select(struct("customer_id", "order_date").alias("basket"), "items")
    )
    return Baskets(materialize(basket_rows), products)


def compute_pair_associations(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with confidence (a -> b) and lift."""
    frequent_items = item_counts(baskets.rows).filter(col("baskets") >= min_baskets)
    product_counts = materialize(frequent_items.join(baskets.products, "item"))
    pairs = pair_weights(prune_baskets(baskets.rows, product_counts)).filter(
        col("weight") >= min_baskets
    )
    for side in "ab":
        renames = {
            "item": side,
            "baskets": f"baskets_{side}",
            "product_id": f"product_{side}",
        }
        pairs = pairs.join(product_counts.withColumnsRenamed(renames), side)
    confidence = col("weight") / col("baskets_a")
    return pairs.select(
        "product_a",
        "product_b",
        col("weight").cast("long").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * baskets.rows.agg(count("*")).scalar() / col("baskets_b")).alias(
            "lift"
        ),
    )


def compute_product_pagerank(baskets: Baskets, iterations: int = 20) -> DataFrame:
    """Return each product's PageRank and degree, with edges weighted by the number of shared baskets."""
    scores = partner_counts(baskets.rows).join(
        pagerank(baskets.rows, iterations), "item"
    )
    return scores.join(baskets.products, "item").select(
        "product_id", col("partners").alias("neighbours"), "score"
    )


def find_frequent_itemsets(
    baskets: Baskets,
    min_support: float = 0.0003,
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Return the itemsets of two to `max_size` products that meet both `min_support` and `min_baskets`."""
    total_baskets = baskets.rows.count()
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    itemsets = frequent_itemsets(baskets.rows, threshold, max_size).withColumn(
        "ids", array().cast("array<string>")
    )
    for position in range(max_size):
        with_product_id = lookup_join(
            itemsets.withColumn("item", get("items", position)),
            baskets.products,
            "item",
            "left",
        )
        itemsets = with_product_id.select(
            "items", "baskets", array_append("ids", col("product_id")).alias("ids")
        )
    return itemsets.select(
        array_join("ids", "|").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )
