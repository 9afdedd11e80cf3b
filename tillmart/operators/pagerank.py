"""Weighted PageRank on a co-occurrence graph, without materializing its edges."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
)

from tillmart.operators.skew import (
    is_broadcastable,
    lookup_join,
    get_shuffle_partitions,
)
from tillmart.storage.scratch import materialize

_ITERATIONS_PER_JOB = 5
_ENTRIES_PER_TASK = 50_000


@contextmanager
def _cached_by_group(entries: DataFrame) -> Iterator[DataFrame]:
    """Cache `entries` by group. Spark does not coalesce cached partitions, so their number scales with row count."""
    num_partitions = min(
        get_shuffle_partitions(entries.sparkSession),
        1 + entries.count() // _ENTRIES_PER_TASK,
    )
    cached = (
        entries.repartition(num_partitions, "group")
        .sortWithinPartitions("group")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def pagerank(
    groups: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `score` of each `item` in the sorted `items` arrays, weighting edges by shared group count.

    An item receives the sum of all contributions in a group, minus its own. Each iteration is thus
    linear in group size, whereas the number of edges is quadratic. Identical groups are processed
    once. An isolated node distributes its score uniformly and receives only the uniform base score,
    so its score is a scalar derived from the node counts.

    If the materialized node table is broadcastable, so are the scores, and no iteration shuffles the entries.
    """
    distinct_groups = groups.groupBy("items").agg(
        count("*").alias("weight"), (size("items") - 1).alias("others")
    )
    indexed_groups = materialize(
        distinct_groups.withColumn("group", monotonically_increasing_id())
    )
    entries = indexed_groups.select(
        "group", "weight", "others", explode("items").alias("item")
    )
    nodes = materialize(
        entries.groupBy("item").agg(
            F.sum(col("weight") * col("others")).alias("strength")
        )
    )
    num_nodes, num_isolated = nodes.agg(
        greatest(count("*"), lit(1)), count_if(col("strength") == 0)
    ).first()

    base_score = 1 / num_nodes
    contribution = col("score") / col("strength")
    scores = nodes.withColumn("score", lit(base_score))
    can_broadcast = is_broadcastable(nodes)
    with _cached_by_group(entries.filter(col("others") > 0)) as memberships:
        for remaining in reversed(range(iterations)):
            base_score = (1 - damping + damping * num_isolated * base_score) / num_nodes
            scores = (
                (
                    memberships.join(broadcast(scores), "item")
                    if can_broadcast
                    else lookup_join(memberships, scores, "item")
                )
                .withColumn(
                    "received",
                    col("weight")
                    * (
                        F.sum(contribution).over(Window.partitionBy("group"))
                        - contribution
                    ),
                )
                .groupBy("item", "strength")
                .agg((base_score + damping * F.sum("received")).alias("score"))
            )
            if remaining % _ITERATIONS_PER_JOB == 0:
                scores = materialize(scores)
    return (
        nodes.select("item")
        .join(scores.drop("strength"), "item", "left")
        .fillna({"score": base_score})
    )
