"""Mixing sources to target weights through a multivariate-hypergeometric splitting tree.

1. Each source gets a target size by its weight, up to a number of passes (epochs) over it.
2. In each epoch a seeded hash permutes the source's documents into disjoint blocks. The source's
   quota is the exact number of blocks that reach its target; the last one is trimmed to fit.
3. A binary tree over the output shards splits the quotas. Each node hands its left half a draw
   without replacement from its blocks, so shards are equally long, every quota is met, and each
   shard's make-up is distributed as after a global shuffle of all blocks, which never takes place.
4. Each shard takes its own range of every source's blocks, and shuffles their documents locally.

Only built-in functions are used, and all chance comes from hashes, so reruns and retried tasks
agree. The work on a source is spread over its blocks, however large it is. No task holds the list
of sources either: they are dealt into bands, and a node draws first among the bands, then within each.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillmart.llm.frames import let
from tillmart.operators.ordered import OrderedScan
from tillmart.operators.skew import lookup_join
from tillmart.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TREE_LEVELS_PER_JOB = 8


@dataclass(frozen=True)
class MixSettings:
    """The mix is `share` times as large as its input, and passes over no source more than `max_epochs` times.

    A block has about `block_documents`. There are `min_shards` shards, or as many more as keep each
    within `shard_blocks`. A band has at most about `band_sources`.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_documents: int = 64
    shard_blocks: int = 512
    min_shards: int = 256
    band_sources: int = 1024
    seed: int = 0


def word_count(text: Column) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """The `doc_id`, `source` and `size` in words of every row, stored so that texts are read once."""
    return materialize(
        documents.select("doc_id", "source", word_count(col("text")).alias("size"))
    )


def assign_cyclic_weights(rows: DataFrame, period: int = 3) -> DataFrame:
    """The `weight` 1, 2, ... `period`, repeating, for each `source` in code point order, null last."""
    sources = rows.select("source").distinct().withColumn("unnamed", isnull("source"))
    placed = OrderedScan([], ["unnamed", "source"], position="place").over_large_groups(
        sources
    )
    return placed.select("source", ((col("place") - 1) % period + 1).alias("weight"))


def _source_join_key() -> Column:
    """The source as a join key under which null equals null."""
    return struct("source").alias("origin")


def _block_id(epoch: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), epoch, "key"), col("blocks"))


def _solve_size_per_weight(sources: DataFrame, share: float) -> float:
    """What a unit of `weight` gets once everything above a source's `ceiling` has gone to the others.

    Each pass is a step of Newton's method, so a few are enough for any number of sources. Weights are
    added as decimals, which gives the same sum in any order.
    """
    level = 0.0
    while True:
        is_full = col("ceiling") <= level * col("weight")
        size_left = F.sum("source_size") * share - F.sum(
            when(is_full, col("ceiling")).otherwise(0)
        )
        weight_left = F.sum(when(~is_full, col("weight").cast("decimal(38,20)"))).cast(
            "double"
        )
        raised = sources.agg(try_divide(size_left, weight_left)).first()[0]
        if raised is None or raised <= level:
            return level
        level = raised


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Each source's `target`, as its number of `whole_epochs` and the size of the `rest`."""
    totals = sizes.groupBy(_source_join_key()).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    given = weights.groupBy(_source_join_key()).agg(F.max("weight").alias("weight"))
    weighed = totals.join(given, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    ceiling = when(
        col("weight") > 0, col("source_size") * settings.max_epochs
    ).otherwise(0)
    sources = materialize(weighed.withColumn("ceiling", ceiling))
    level = _solve_size_per_weight(sources, settings.share)
    targets = sources.withColumn("target", least(level * col("weight"), "ceiling"))

    whole_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    return targets.select(
        "origin",
        "source_size",
        "target",
        ceil(col("documents") / settings.block_documents).alias("blocks"),
        whole_epochs.alias("whole_epochs"),
        (col("target") - whole_epochs * col("source_size")).alias("rest"),
    )


def _select_nearest_fill(documents: Column, room: Column) -> Column:
    """The keys of documents that fill `room`: largest first what fits, then the smallest left if that comes nearer."""

    def state(room: Column, keys: Column, spare: Column) -> Column:
        return struct(room.alias("room"), keys.alias("keys"), spare.alias("spare"))

    def consider(fill: Column, document: Column) -> Column:
        taken = state(
            fill["room"] - document["size"],
            array_append(fill["keys"], document["key"]),
            fill["spare"],
        )
        return when(document["size"] <= fill["room"], taken).otherwise(
            state(fill["room"], fill["keys"], document)
        )

    def top_up(fill: Column) -> Column:
        comes_nearer = fill["spare"]["size"] < 2 * fill["room"]
        return when(
            comes_nearer, array_append(fill["keys"], fill["spare"]["key"])
        ).otherwise(fill["keys"])

    empty = state(
        room, array().cast("array<long>"), lit(None).cast("struct<size:long,key:long>")
    )
    return aggregate(sort_array(documents, asc=False), empty, consider, top_up)


def _plan_partial_blocks(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """For each source whose target ends inside an epoch, the block where it does and the keys taken from that."""
    keyed = sizes.select(_source_join_key(), xxhash64("doc_id").alias("key"), "size")
    documents = lookup_join(keyed, targets.filter(col("rest") > 0), "origin")
    documents = documents.withColumn("last_block", _block_id(col("whole_epochs"), seed))
    blocks = documents.groupBy("origin", "rest", "last_block").agg(
        zeroifnull(F.sum("size")).alias("size")
    )
    running = OrderedScan(
        ["origin"], ["last_block"], running={"through": "size"}
    ).over_large_groups(blocks)
    room = col("rest") - (col("through") - col("size"))
    ends = running.filter((room > 0) & (room <= col("size"))).select(
        "origin", "last_block", room.alias("room")
    )
    return (
        documents.join(materialize(ends), ["origin", "last_block"])
        .groupBy("origin", "last_block", "room", "key")
        .agg(F.sum("size").alias("size"))
        .groupBy("origin", "last_block", "room")
        .agg(collect_list(struct("size", "key")).alias("documents"))
        .select(
            "origin",
            "last_block",
            _select_nearest_fill(col("documents"), col("room")).alias("last_keys"),
        )
    )


def hypergeometric(
    population: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """How many `marked` items are among `draws` taken from `population` without replacement.

    One pass over the possible counts carries the probability forward by its ratio and keeps a weighted
    reservoir of one. Counts over nine deviations from the mean are too improbable to show in a double.
    """
    share = marked / population
    mean = draws * share
    reach = 9 * sqrt(mean * (1 - share) * (1 - draws / population)) + 9
    low = greatest(floor(mean - reach), draws - (population - marked), lit(0))
    high = least(ceil(mean + reach), marked, draws)

    def state(weight: Column, total: Column, chosen: Column) -> Column:
        return struct(
            weight.alias("weight"), total.alias("total"), chosen.alias("chosen")
        )

    def offer(so_far: Column, count: Column) -> Column:
        weight = so_far["weight"]
        total = so_far["total"] + so_far["weight"]
        uniform = shiftrightunsigned(xxhash64(seed, count), 11) / float(1 << 53)
        ratio = (
            (marked - count)
            / (count + 1)
            * (draws - count)
            / (population - marked - draws + count + 1)
        )
        return state(
            weight * ratio,
            total,
            when(uniform * total < weight, count).otherwise(so_far["chosen"]),
        )

    return aggregate(sequence(low, high), state(lit(1.0), lit(0.0), low), offer)[
        "chosen"
    ]


def _sample_left_counts(
    ranges: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """A multivariate hypergeometric draw: one source after the other, each from what the earlier ones left."""

    def state(population: Column, draws: Column, counts: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), counts.alias("counts")
        )

    def draw(urn: Column, source: Column) -> Column:
        others = urn["population"] - source["count"]
        return let(
            hypergeometric(
                urn["population"], source["count"], urn["draws"], xxhash64(seed, others)
            ),
            lambda count: state(
                others, urn["draws"] - count, array_append(urn["counts"], count)
            ),
        )

    return aggregate(
        ranges, state(population, draws, array().cast("array<long>")), draw
    )["counts"]


def _split_node(seed: int) -> Column:
    """The halves of a `node` that hands `draws` of its `ranges` of blocks to the left. Node n has 2n and 2n + 1."""
    node, ranges = col("node"), col("ranges")

    def child(number: Column, ranges: Column) -> Column:
        return struct(
            number.alias("node"),
            F.filter(ranges, lambda source: source["count"] > 0).alias("ranges"),
        )

    def head(source: Column, count: Column) -> Column:
        return source.withField("count", count)

    def tail(source: Column, count: Column) -> Column:
        return source.withField("first", source["first"] + count).withField(
            "count", source["count"] - count
        )

    def halves(counts: Column) -> Column:
        left = zip_with(ranges, counts, head)
        right = zip_with(ranges, counts, tail)
        return array(child(2 * node, left), child(2 * node + 1, right))

    population = aggregate(
        ranges, lit(0).cast("long"), lambda total, source: total + source["count"]
    )
    return let(
        _sample_left_counts(
            ranges, population, col("draws"), xxhash64(lit(seed), "tree", node)
        ),
        halves,
    )


def _distribute_quotas(
    quotas: DataFrame,
    depth: int,
    with_draws: Callable[[DataFrame, int], DataFrame],
    seed: int,
) -> DataFrame:
    """Split each `origin`'s `quota` down its `tree`, into the `first` block and the `count` at each leaf `node`.

    `with_draws` adds to the nodes at a height above the leaves how many blocks each hands to the left.
    """
    zero = lit(0).cast("long")
    children = _split_node(seed)
    whole_range = struct("origin", zero.alias("first"), col("quota").alias("count"))
    roots = quotas.groupBy("tree").agg(
        sort_array(collect_list(whole_range)).alias("ranges")
    )
    nodes = roots.withColumn("node", zero + 1)
    for level in range(depth):
        if level and level % _TREE_LEVELS_PER_JOB == 0:
            nodes = materialize(nodes).repartition(
                1 << _TREE_LEVELS_PER_JOB, "tree", "node"
            )
        nodes = (
            with_draws(nodes, depth - level)
            .select("tree", inline(children))
            .filter(size("ranges") > 0)
        )
    return nodes.select("tree", "node", inline("ranges"))


def _split_bands(banded: DataFrame, total: int, shards: int, seed: int) -> DataFrame:
    """The `draws` at each `node` of each band's `tree`, from one tree that deals all bands into equal shards."""
    depth = (shards - 1).bit_length()

    def blocks_before(leaf: Column) -> Column:
        shard = least(leaf - (1 << depth), lit(shards))
        return shard * (total // shards) + least(shard, lit(total % shards))

    def with_even_draws(nodes: DataFrame, height: int) -> DataFrame:
        first_leaf = shiftleft("node", height)
        return nodes.withColumn(
            "draws",
            blocks_before(first_leaf + (1 << height) // 2) - blocks_before(first_leaf),
        )

    bands = banded.groupBy(col("tree").alias("origin")).agg(
        F.sum("quota").alias("quota")
    )
    leaves = _distribute_quotas(
        bands.withColumn("tree", lit(-1)), depth, with_even_draws, seed
    )
    way_up = array(*(shiftright("node", height) for height in range(depth + 1)))
    return (
        leaves.select("origin", "count", explode(way_up).alias("child"))
        .filter(col("child") % 2 == 0)
        .groupBy(col("origin").alias("tree"), shiftright("child", 1).alias("node"))
        .agg(F.sum("count").alias("draws"))
    )


def split_quotas(quotas: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """For each `origin` with a `quota` of blocks, the `shard` of each `draw` from 0 to before the quota."""
    wanted = quotas.filter(col("quota") > 0)
    total, sources = wanted.agg(zeroifnull(F.sum("quota")), F.count("*")).first()
    shards = max(settings.min_shards, -(-total // settings.shard_blocks))
    banded = wanted.withColumn(
        "tree", pmod(xxhash64("origin"), sources // settings.band_sources + 1)
    )
    splits = materialize(_split_bands(banded, total, shards, settings.seed))
    depth = (shards - 1).bit_length()

    def with_band_draws(nodes: DataFrame, _height: int) -> DataFrame:
        return nodes.join(splits, ["tree", "node"], "left").fillna({"draws": 0})

    leaves = _distribute_quotas(banded, depth, with_band_draws, settings.seed)
    draws = sequence("first", col("first") + col("count") - 1)
    return leaves.select(
        "origin",
        explode(draws).alias("draw"),
        (col("node") - (1 << depth)).alias("shard"),
    )


@dataclass(frozen=True)
class MixPlan:
    """Which blocks of each source the mix takes, and the shard that each goes to."""

    quotas: DataFrame
    shards: DataFrame
    seed: int

    def draw(self, documents: DataFrame) -> DataFrame:
        """The mix: a row for each time a document is taken, in the order of `shard` and `position`.

        `documents` are those that were planned for. All their columns are kept in the struct `document`,
        so none can clash with `shard`, `position` or `epoch`.
        """
        keyed = documents.select(
            _source_join_key(),
            xxhash64("doc_id").alias("key"),
            struct("*").alias("document"),
        )
        epoch = col("epoch")
        block = col("block")
        last_block = col("last_block")
        in_last_block = (block == last_block) & array_contains("last_keys", col("key"))
        position = xxhash64("key", epoch, lit(self.seed)).alias("position")
        return (
            lookup_join(keyed, self.quotas, "origin")
            .withColumn("epoch", explode(sequence(lit(0), "whole_epochs")))
            .withColumn("block", _block_id(epoch, self.seed))
            .filter(
                (epoch < col("whole_epochs")) | (block < last_block) | in_last_block
            )
            .select(
                "origin",
                (epoch * col("blocks") + block).alias("draw"),
                position,
                "epoch",
                "document",
            )
            .join(self.shards, ["origin", "draw"])
            .select("shard", "position", "epoch", "document")
            .repartition("shard")
            .sortWithinPartitions("shard", "position")
        )

    def usage(self, sizes: DataFrame) -> DataFrame:
        """One row per row of `sizes`, with its source's size and target, and the size `taken` in the mix."""
        identity = struct("doc_id", "source").alias("document")
        drawn = self.draw(sizes.select("doc_id", "source"))
        copies = drawn.groupBy("document").agg(
            size(collect_set("epoch")).alias("copies")
        )
        rows = lookup_join(
            sizes.select(identity, _source_join_key(), "size"),
            copies,
            "document",
            "left",
        ).fillna({"copies": 0})
        taken = (col("size") * col("copies")).alias("taken")
        return lookup_join(
            rows, self.quotas, "origin", skewed_like=sizes.select(_source_join_key())
        ).select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            taken,
            "document.source",
            "copies",
        )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan the mix of stored `sizes` (`doc_id`, `source`, `size`) to `weights` (`source`, `weight`).

    Documents are taken whole, so a source misses its target by at most half of one document. Null is
    a source like any other. A source without a positive weight or without words gives nothing, and of
    several weights the largest counts. Empty documents are drawn like others and weigh nothing. Rows
    of a source that share an id, or have none, each count and are drawn together. Other columns are ignored.
    No rows give an empty mix.
    """
    targets = _compute_source_targets(sizes, weights, settings)
    ends = _plan_partial_blocks(sizes, targets, settings.seed)
    quota = col("whole_epochs") * col("blocks") + zeroifnull(col("last_block") + 1)
    quotas = materialize(
        targets.join(ends, "origin", "left").withColumn("quota", quota)
    )
    return MixPlan(quotas, materialize(split_quotas(quotas, settings)), settings.seed)
