"""Item co-occurrence counts and frequent itemset mining.

A baskets table has a `basket` key and an `items` column holding a sorted array of distinct items.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    from_json,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    to_json,
    xxhash64,
)

from tillmart.operators import kernels
from tillmart.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    materialize_for_stats,
)
from tillmart.storage.scratch import materialize

_WIDE_BASKET_THRESHOLD = 32


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each `item`."""
    return (
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("baskets"))
    )


def prune_baskets(
    baskets: DataFrame,
    allowed_items: DataFrame,
    wide_threshold: int = _WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Restrict wide baskets to the `item` values in `allowed_items`; small baskets are not worth the join.

    A pair is never more frequent than its items, so rare items can be pruned when mining frequent
    pairs. This avoids the quadratic cost of a basket with thousands of mistyped ids.
    """
    is_wide = size("items") >= wide_threshold
    entries = baskets.filter(is_wide).select("basket", explode("items").alias("item"))
    allowed_entries = lookup_join(entries, allowed_items, "item", "left_semi")
    pruned = allowed_entries.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return baskets.filter(~is_wide).unionByName(pruned)


def pair_weights(
    baskets: DataFrame, entries_per_chunk: int = kernels.ENTRIES_PER_CHUNK
) -> DataFrame:
    """For each item pair `a` < `b`, sum the `weight` of the baskets that contain both.

    Optional input columns are a positive `weight` and a `context` string to group the counts by.
    A basket of k items is never exploded into k*k rows: each task multiplies its partition of the
    basket matrix by its transpose and shuffles only the partial sums.
    """
    defaults = {"context": lit(""), "weight": lit(1.0)}
    with_defaults = baskets.withColumns(
        {name: value for name, value in defaults.items() if name not in baskets.columns}
    )
    item_type = baskets.schema["items"].dataType.elementType.simpleString()
    keys = ["context", "a", "b"] if "context" in baskets.columns else ["a", "b"]
    return (
        with_defaults.filter(size("items") > 1)
        .select("context", "items", col("weight").cast("double"))
        .mapInArrow(
            partial(kernels.gram_matrix, entries_per_chunk=entries_per_chunk),
            f"context string, a {item_type}, b {item_type}, weight double",
        )
        .groupBy(*keys)
        .agg(F.sum("weight").alias("weight"))
    )


def _find_equivalent_items(baskets: DataFrame) -> DataFrame:
    """Map each `item` to its `stand_in`, the smallest item in exactly the same baskets (compared by 128-bit digest)."""
    digest = array(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)))
    items = materialize(
        baskets.withColumn("item", explode("items"))
        .groupBy("item")
        .agg(digest.alias("digest"))
    )
    return lookup_join(
        items, items.groupBy("digest").agg(F.min("item").alias("stand_in")), "digest"
    ).drop("digest")


def tile_baskets(baskets: DataFrame, block: int) -> DataFrame:
    """Split wide baskets across tasks into tiles of at most 2 * `block` items, preserving the set of pairs."""

    def slice_block(index_col: str) -> Column:
        return F.slice("items", col(index_col) * block + 1, block)

    is_wide = size("items") > 2 * block
    last_block = floor((size("items") - 1) / block).cast("int")
    tiles = (
        baskets.filter(is_wide)
        .withColumn("low", explode(sequence(lit(0), last_block - 1)))
        .withColumn("high", explode(sequence(col("low") + 1, last_block)))
        .select(concat(slice_block("low"), slice_block("high")).alias("items"))
        .repartition(get_shuffle_partitions(baskets.sparkSession), "items")
    )
    return baskets.filter(~is_wide).select("items").union(tiles.distinct())


def partner_counts(baskets: DataFrame, block: int = 1024) -> DataFrame:
    """For each `item`, count its `partners`, the distinct items that share a basket with it.

    Items in exactly the same baskets are equivalent, so only one representative is paired. Thousands
    of mistyped ids that occur in the same few baskets then cost no more than one.
    """
    equivalent_items = materialize(_find_equivalent_items(baskets))
    representatives = materialize(
        equivalent_items.groupBy(col("stand_in").alias("item")).agg(
            count("*").alias("members")
        )
    )
    pairs = pair_weights(
        tile_baskets(materialize(prune_baskets(baskets, representatives)), block)
    )
    symmetric_pairs = pairs.select(
        stack(lit(2), "a", "b", "b", "a").alias("stand_in", "item")
    )
    cross_class = symmetric_pairs.join(representatives, "item").select(
        "stand_in", "members"
    )
    within_class = representatives.select(
        col("item").alias("stand_in"), col("members") - 1
    )
    counts = materialize(
        cross_class.union(within_class)
        .groupBy("stand_in")
        .agg(F.sum("members").alias("partners"))
    )
    return lookup_join(equivalent_items, counts, "stand_in").drop("stand_in")


def _project(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    """Append each item of a basket to its `prefix`, keeping the later items that are frequent extensions.

    The extensions of a prefix are frequent items, so the minimum support bounds their number.
    """
    extensions = frequent.groupBy(
        F.slice("items", 1, size("items") - 1).alias("prefix")
    ).agg(collect_list(element_at("items", -1)).alias("allowed"))
    prefix_candidates = F.slice("items", 1, size("items") - 2)
    extended = (
        projected.filter(size("items") > 2)
        .select("*", posexplode(prefix_candidates).alias("position", "next"))
        .select(
            array_append("prefix", col("next")).alias("prefix"),
            F.slice("items", col("position") + 2, size("items")).alias("items"),
        )
    )
    return materialize(
        lookup_join(extended, extensions, "prefix")
        .select("prefix", array_intersect("items", "allowed").alias("items"))
        .hint("rebalance")
    )


def frequent_itemsets(
    baskets: DataFrame, least_baskets: int, largest_set: int
) -> DataFrame:
    """Return each sorted itemset of size 2 to `largest_set` with support >= `least_baskets`, and its count.

    Uses tree projection (Agarwal, Aggarwal and Prasad, 2001). For each frequent prefix, baskets are
    projected onto the items that extend it to a frequent itemset; pairs in those projections give
    the itemsets two items longer. Unlike FP-growth, it stops at the maximum size, which matters
    because a few very wide baskets cause a combinatorial explosion of longer itemsets.
    """
    items_type = baskets.schema["items"].dataType
    frequent_items = materialize_for_stats(item_counts(baskets)).filter(
        col("baskets") >= least_baskets
    )
    projected = prune_baskets(baskets, frequent_items).select(
        array().cast(items_type).alias("prefix"), "items"
    )
    itemset = concat(from_json("context", items_type), array("a", "b"))
    levels = []
    for _ in range(2, largest_set + 1):
        if levels:
            projected = _project(projected, levels[-1])
        pairs = pair_weights(projected.withColumn("context", to_json("prefix")))
        frequent = pairs.filter(col("weight") >= least_baskets)
        levels.append(
            materialize(
                frequent.select(
                    itemset.alias("items"), col("weight").cast("long").alias("baskets")
                )
            )
        )
    return reduce(DataFrame.union, levels)
