"""Product recommendations using matrix factorisation (implicit-feedback ALS, Hu et al., 2008).

The score is the dot product of a buyer's and a product's latent factors. An extra factor adds
product popularity as a fallback for buyers with few purchases. All buyers are scored against the
whole catalogue in tiles of bounded size, regardless of the size of the dataset.
"""

from datetime import date
from functools import partial

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_repeat,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    lit,
    sequence,
    sort_array,
    when,
)

from tillmart.functions.orders import filter_completed
from tillmart.models.evaluation import compare_to_baseline
from tillmart.models.factorisation import factorise
from tillmart.operators import kernels
from tillmart.operators.dimensions import distinct_keys
from tillmart.operators.ordered import OrderedScan
from tillmart.operators.ranking import top_per_group
from tillmart.operators.skew import lookup_join
from tillmart.storage.scratch import materialize

TOP_K = 10
_ALS_PARAMS = {
    "implicitPrefs": True,
    "rank": 32,
    "alpha": 4.0,
    "regParam": 0.7,
    "maxIter": 5,
    "seed": 0,
}
_PURCHASES_PER_TASK = 2_000_000


def _with_row_index(df: DataFrame, order_by: list[str], index_col: str) -> DataFrame:
    indexed = OrderedScan([], order_by, position=index_col).over_large_groups(df)
    return materialize(indexed.withColumn(index_col, (col(index_col) - 1).cast("int")))


def _catalogue(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Assign each product a zero-based `item` index, ordered by `buyers` descending, then by id."""
    buyer_counts = (
        purchases.filter("is_owned")
        .groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
    )
    catalogue = materialize(
        distinct_keys(products, "product_id")
        .join(buyer_counts, "product_id", "left")
        .fillna(0)
    )
    return _with_row_index(
        catalogue.withColumn("descending", -col("buyers")),
        ["descending", "product_id"],
        "item",
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _unpurchased_best_sellers() -> Column:
    top_items = sequence(lit(0), F.size("items") + TOP_K - 1)
    return F.slice(array_except(top_items, "items"), 1, TOP_K)


class Recommender:
    """ALS recommender trained on completed purchases of catalogue products before `cutoff`."""

    def __init__(self, orders: DataFrame, products: DataFrame, cutoff: date):
        purchases = materialize(
            filter_completed(orders, "customer_id", "product_id", "order_date")
            .groupBy("customer_id", "product_id")
            .agg((F.min("order_date") < cutoff).alias("is_owned"))
        )
        self._catalogue = _catalogue(products, purchases)
        # Both arrays contain distinct catalogue products, so they are bounded by the catalogue size.
        buyers = materialize(
            lookup_join(purchases, self._catalogue, "product_id")
            .groupBy("customer_id")
            .agg(
                sort_array(collect_list(when(col("is_owned"), col("item")))).alias(
                    "items"
                ),
                collect_list(when(~col("is_owned"), col("item"))).alias("new_items"),
            )
            .filter(F.size("items") > 0)
        )
        self._buyers = _with_row_index(buyers, ["customer_id"], "user")

    def recommend(self, tile_size: int = 4096) -> DataFrame:
        """Return each buyer's top ten unpurchased products from the whole catalogue.

        A task scores up to `tile_size` buyers against as many products; tiling does not affect results.
        Scores lie between 0 and 1. Ties go to the product with more buyers, then to the smaller id.
        """
        num_buyers, num_purchases = self._buyers.agg(
            F.count("*"), F.sum(F.size("items"))
        ).first()
        if not num_buyers:
            return self._buyers.selectExpr(
                "customer_id", "0 AS place", "'' AS product_id", "0D AS score"
            )
        num_blocks = 4 + num_purchases // _PURCHASES_PER_TASK
        als = ALS(**_ALS_PARAMS, numUserBlocks=num_blocks, numItemBlocks=num_blocks)
        num_products = self._catalogue.count()
        user_vectors, item_vectors = factorise(
            self._buyers.drop("new_items"), num_products, als
        )

        tile_rows, tile_cols = (
            -(-size // tile_size) for size in (num_buyers, num_products)
        )
        latent_factors = coalesce("learned", array_repeat(lit(0.0), als.getRank()))
        users = user_vectors.select(
            "user",
            "customer_id",
            "items",
            array_append(latent_factors, 2 / (1 + F.size("items"))).alias("factors"),
        )
        items = self._catalogue.join(item_vectors, "item", "left").select(
            "item",
            array_append(latent_factors, col("buyers") / num_buyers).alias("factors"),
        )
        by_tile = (
            users.withColumns(
                {"row": col("user") % tile_rows, "column": _explode_range(tile_cols)}
            ).groupBy("row", "column"),
            items.withColumns(
                {"row": _explode_range(tile_rows), "column": col("item") % tile_cols}
            ).groupBy("row", "column"),
        )
        candidates = (
            by_tile[0]
            .cogroup(by_tile[1])
            .applyInArrow(
                partial(kernels.best_unowned, TOP_K),
                "customer_id string, item int, score double",
            )
        )
        top_items = materialize(
            top_per_group(candidates, ["customer_id"], [desc("score"), "item"], TOP_K)
        )
        score = (1 / (1 + exp(-col("score")))).alias("score")
        return lookup_join(top_items, self._catalogue, "item").select(
            "customer_id", "place", "product_id", score
        )

    def quality(self, recommendations: DataFrame) -> DataFrame:
        """Compute the hit rate among buyers who bought a product for the first time on or after the cutoff.

        The baseline recommends the most popular products that each buyer has not yet purchased.
        """
        recommended_items = (
            lookup_join(recommendations, self._catalogue, "product_id")
            .groupBy("customer_id")
            .agg(collect_list("item").alias("offered"))
        )
        holdout = self._buyers.filter(F.size("new_items") > 0).join(
            recommended_items, "customer_id", "left"
        )

        def hit_rate(items: Column) -> Column:
            return avg(when(arrays_overlap(items, "new_items"), 1.0).otherwise(0.0))

        return compare_to_baseline(
            holdout,
            hit_rate=(hit_rate(col("offered")), hit_rate(_unpurchased_best_sellers())),
        )
