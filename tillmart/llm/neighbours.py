"""Find near-duplicate embeddings with NN-descent (Dong et al., 2011), an approximate nearest neighbour search.

1. Identical vectors are deduplicated into one node. Random projections sort the nodes into leaves, and
   pairwise comparison within each leaf initialises every node's neighbour list.
2. Each pass runs a local join, comparing every node's sampled neighbours and reverse neighbours with
   each other. A list keeps its most similar candidates, and its capacity doubles whenever links fill it.
3. Once the lists converge, the link counts and components of a sample of probe nodes are audited against
   an exact scan. The search continues with new projections while recall is too low or any probe links to
   a node in another component.
4. The entries at or above the cosine similarity threshold are the links (the edges of the graph).

A large group of near duplicates would saturate lists of any size and have too many links to store.
List size is therefore capped, and an exact step compensates. Every link found is added to a spanning
forest. Within a component, the nodes with saturated lists form a dense cluster and the remaining nodes
form its border cluster. Members within half the threshold angle of a dense cluster's centroid all link to
each other, so they need no comparison. The rest are compared in tiles across many tasks, keeping only
counts. Each dense cluster is also compared with every other dense or border cluster in range, and any
links found merge their components.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_max,
    array_min,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    pi,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillmart.llm.frames import bounded_sample, let
from tillmart.llm.grouping import (
    UnionFind,
    find_duplicate_groups,
    find_group_starts,
    rebatch_by_group,
)
from tillmart.operators.skew import lookup_join, get_shuffle_partitions
from tillmart.storage.scratch import materialize

_log = logging.getLogger(__name__)

_NEIGHBOUR_SCHEMA = "node long, neighbour long, cosine double, copies long"
_COSINE_BATCH_SIZE = 1 << 18
_NUM_HYPERPLANES = 48
_LEAVES_PER_TASK = 128
# Upper bound on the floating-point rounding error of a cosine.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NNDescentSettings:
    """NN-descent parameters. Two vectors are linked if their cosine similarity is at least `threshold`.

    The search starts from `projections` orderings split into leaves of `leaf_size`. A neighbour list grows
    from `list_size` to `max_list_size`, each pass samples `sample_size` of its entries, and a tile compares
    about `tile_size` by `tile_size` vectors. The graph has converged when a pass adds at most a
    `settled_growth` fraction of the links in unsaturated lists. The audit samples `probes` nodes; those with
    enough true links to saturate a list and the rest must each reach `min_recall`. After `max_passes` the
    search stops with a warning.
    """

    threshold: float = 0.98
    projections: int = 8
    leaf_size: int = 128
    list_size: int = 8
    max_list_size: int = 64
    sample_size: int = 3
    tile_size: int = 512
    settled_growth: float = 0.01
    probes: int = 1024
    min_recall: float = 0.99
    max_passes: int = 20


@dataclass(frozen=True)
class SimilarityGraph:
    """The search result and its audited `recall`.

    `links` holds the list entries that meet the threshold: `node`, `neighbour`, `cosine` and the neighbour's `copies`.
    `outcomes` holds every `node`, its `component` (smallest node id), and the number of copies `linked` to it.
    """

    links: DataFrame
    outcomes: DataFrame
    recall: float


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors in double precision, zero-padding them to the largest dimension."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_group_cosines(
    batch: pa.RecordBatch, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and pairwise cosines for chunks of equal-sized groups. Pairs with the same `side` are masked."""
    unit = _normalise_vectors(batch["vector"])
    sizes = np.diff(starts, append=len(batch))
    sides = batch["side"].to_numpy()
    for size in np.unique(sizes[sizes > 1]).tolist():
        indices = starts[sizes == size, None] + np.arange(size)
        chunk_size = max(1, _COSINE_BATCH_SIZE // size**2)
        for groups in np.split(indices, range(chunk_size, len(indices), chunk_size)):
            cosines = unit[groups] @ unit[groups].mT
            cosines[sides[groups][:, :, None] == sides[groups][:, None, :]] = -np.inf
            yield groups, cosines


def _generate_candidates(
    batch: pa.RecordBatch, starts: np.ndarray, settings: NNDescentSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each row's candidates within its group: the top `sample_size`, plus as many links as a list can hold.

    The last batch holds the spanning forest of all links, as entries with a null cosine.
    """
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    forest = UnionFind()
    names = ["node", "neighbour", "cosine", "copies"]
    for groups, cosines in _compute_group_cosines(batch, starts):
        group, row, column = np.nonzero(np.triu(cosines >= settings.threshold))
        forest.add(nodes[groups[group, row]], nodes[groups[group, column]])
        top_cosines = np.sort(cosines)[:, :, -settings.max_list_size :]
        kth_cosine = top_cosines[:, :, -settings.sample_size :][:, :, :1]
        cutoffs = np.maximum(
            np.clip(kth_cosine, -2, settings.threshold), top_cosines[:, :, :1]
        )
        group, row, column = np.nonzero(cosines >= cutoffs)
        src = groups[group, row]
        dst = groups[group, column]
        yield pa.record_batch(
            [nodes[src], nodes[dst], cosines[group, row, column], copies[dst]], names
        )
    edges = forest.to_batch()
    yield pa.record_batch(
        [
            *edges.columns,
            pa.nulls(len(edges), pa.float64()),
            pa.nulls(len(edges), pa.int64()),
        ],
        names,
    )


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], settings: NNDescentSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = find_group_starts(batch, ["projection", "space"])
        offsets = np.arange(len(batch)) - np.repeat(
            starts, np.diff(starts, append=len(batch))
        )
        yield from _generate_candidates(
            batch, np.flatnonzero(offsets % settings.leaf_size == 0), settings
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], settings: NNDescentSettings
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["host", "tile"]):
        yield from _generate_candidates(
            batch, find_group_starts(batch, ["host", "tile"]), settings
        )


def _count_links_in_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["host", "tile"]):
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        for groups, cosines in _compute_group_cosines(
            batch, find_group_starts(batch, ["host", "tile"])
        ):
            link_counts[groups] = np.vecdot(
                cosines >= threshold, copies[groups][:, None, :]
            )
        yield pa.record_batch({"node": batch["node"], "copies": link_counts})


def _link_in_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the number of `copies` each `node` links to on the opposite side, then the root pairs those links connect."""
    forest = UnionFind()
    names = ["node", "neighbour", "copies"]
    for batch in rebatch_by_group(batches, ["host", "tile"]):
        roots = batch["root"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        for groups, cosines in _compute_group_cosines(
            batch, find_group_starts(batch, ["host", "tile"])
        ):
            is_link = cosines >= threshold
            group_roots = roots[groups]
            link_counts[groups] = np.vecdot(is_link, copies[groups][:, None, :])
            group, row, column = np.nonzero(
                is_link & (group_roots[:, :, None] < group_roots[:, None, :])
            )
            forest.add(group_roots[group, row], group_roots[group, column])
        yield pa.record_batch(
            [batch["node"], pa.nulls(len(batch), pa.int64()), link_counts], names
        ).filter(link_counts > 0)
    edges = forest.to_batch()
    yield pa.record_batch([*edges.columns, pa.nulls(len(edges), pa.int64())], names)


def _find_candidate_ball_pairs(
    batches: Iterator[pa.RecordBatch], angle: float
) -> Iterator[pa.RecordBatch]:
    """Yield, in both directions, pairs of bounding balls whose centres are within the sum of their radii plus `angle`."""
    for batch in rebatch_by_group(batches, ["host", "tile"]):
        ball_ids = batch["node"].to_numpy()
        radii = batch["radius"].to_numpy()
        for groups, cosines in _compute_group_cosines(
            batch, find_group_starts(batch, ["host", "tile"])
        ):
            max_angle = np.minimum(
                radii[groups][:, :, None] + radii[groups][:, None, :] + angle, np.pi
            )
            group, row, column = np.nonzero(
                np.triu(cosines + _ROUNDING_TOLERANCE >= np.cos(max_angle))
            )
            a = ball_ids[groups[group, row]]
            b = ball_ids[groups[group, column]]
            yield pa.record_batch({"host": np.append(a, b), "other": np.append(b, a)})


def _projected_offers(
    nodes: DataFrame, seed: int, settings: NNDescentSettings
) -> DataFrame:
    """Generate candidate neighbours by comparing nodes that sort close together by random hyperplane (LSH) hash."""

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        unit = _normalise_vectors(vectors)
        planes = np.random.default_rng(seed).standard_normal(
            (unit.shape[1], settings.projections, _NUM_HYPERPLANES)
        )
        packed = [
            (unit @ planes[:, i] > 0) @ (1 << np.arange(_NUM_HYPERPLANES))
            for i in range(settings.projections)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(unit) + 1) * len(packed), np.column_stack(packed).ravel()
        )

    sort_keys = ["projection", "space", "code", "node"]
    num_leaves = nodes.count() * settings.projections // settings.leaf_size
    num_tasks = min(
        num_leaves // _LEAVES_PER_TASK + 1, get_shuffle_partitions(nodes.sparkSession)
    )
    hashed = nodes.select(
        "*", posexplode(hash_vectors("vector")).alias("projection", "code")
    )
    ordered = (
        hashed.repartitionByRange(num_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("side", col("node"))
    )
    return ordered.mapInArrow(
        partial(_compare_leaves, settings=settings), _NEIGHBOUR_SCHEMA
    )


def _in_tiles(
    guests: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Tile the vectors of materialized `guests` (`host`, `node`, `core`) so each pair sharing a host is compared once.

    Core nodes only need comparing with non-core (outer) nodes, not with each other. Outer and core nodes
    are hashed into separate blocks, and each pair of blocks with at least one outer block forms a tile.
    """
    is_core, outer_blocks, core_blocks, other = map(
        col, ["core", "rim_bands", "core_bands", "other"]
    )
    block_counts = guests.groupBy("host").agg(
        ceil(count_if(~is_core) / settings.tile_size).alias("rim_bands"),
        ceil(count_if(is_core) / settings.tile_size).alias("core_bands"),
    )
    split_hosts = materialize(
        block_counts.filter((outer_blocks > 1) | (core_blocks > 0))
    )
    members = (
        lookup_join(guests, split_hosts, "host", "left")
        .fillna({"rim_bands": 1, "core_bands": 0})
        .filter(outer_blocks > 0)
    )
    node_hash = xxhash64("node")
    num_blocks = outer_blocks + core_blocks
    block = when(is_core, outer_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    tiles = (
        lookup_join(members, nodes.drop("space"), "node", skewed_like=guests)
        .withColumn(
            "other",
            explode(
                sequence(lit(0), when(is_core, outer_blocks).otherwise(num_blocks) - 1)
            ),
        )
        .withColumn("tile", least(block, other) * num_blocks + greatest(block, other))
        .withColumn("side", when(block == other, col("node")).otherwise(block))
        .drop("core", "rim_bands", "core_bands", "other")
    )
    return tiles.repartition("host", "tile").sortWithinPartitions(
        "host", "tile", "node"
    )


def _join_neighbours_of_neighbours(
    nodes: DataFrame, neighbours: DataFrame, iteration: int, settings: NNDescentSettings
) -> DataFrame:
    """Run the NN-descent local join: compare nodes that share a neighbour, their `host`.

    All nodes sample in the same random order, so those with similar lists are grouped under the same hosts.
    Nodes with a saturated list that link to the host are marked `core`: they already share a component,
    where their links are counted.
    """
    is_link = col("cosine") >= settings.threshold
    sample_order = xxhash64("neighbour", lit(iteration))
    node_window = Window.partitionBy("node")
    sampling_columns = {
        "drawn": row_number().over(node_window.orderBy(sample_order)),
        "core": is_link
        & (count_if(is_link).over(node_window) >= settings.max_list_size),
    }
    sample = (
        neighbours.dropna(subset="cosine")
        .withColumns(sampling_columns)
        .filter(col("drawn") <= settings.sample_size)
    )
    both_directions = stack(
        lit(2), "node", "neighbour", lit(False), "neighbour", "node", "core"
    )
    edges = sample.select(both_directions.alias("host", "node", "core"))
    members = materialize(
        edges.groupBy("host", "node").agg(bool_or("core").alias("core"))
    )
    return _in_tiles(members, nodes, settings).mapInArrow(
        partial(_compare_tiles, settings=settings), _NEIGHBOUR_SCHEMA
    )


def _select_top_neighbours(
    candidates: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Keep each node's top candidates and all spanning forest edges. A list's capacity doubles while links fill it."""
    rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "neighbour")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_links = count_if(col("cosine") >= settings.threshold).over(node_window)
    capacity = settings.list_size * F.pow(
        2, greatest(ceil(log2((num_links + 1) / settings.list_size)), lit(0))
    )
    keep = (
        row_number().over(rank_window) <= least(capacity, lit(settings.max_list_size))
    ) | col("cosine").isNull()
    deduplicated = (
        candidates.repartition("node")
        .groupBy("node", "neighbour", "copies")
        .agg(F.max("cosine").alias("cosine"))
    )
    return materialize(
        deduplicated.withColumn("stays", keep).filter("stays").drop("stays")
    )


def _find_exact_links(nodes: DataFrame, probes: pa.Table, threshold: float) -> pa.Table:
    """Compare the probes with every node by brute force.

    Return one row per probe that has links: its row index (`probe`), the number of linked nodes
    (`partners`), their total `copies`, and how many of them are in a different component (`apart`).
    """
    columns = [probes[name].to_numpy() for name in ["node", "space", "component"]]
    probes_bc = nodes.sparkSession.sparkContext.broadcast(
        (*columns, _normalise_vectors(probes["vector"].combine_chunks()))
    )
    names = ["probe", "partners", "copies", "apart"]

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, spaces, components, vectors = probes_bc.value
        totals = np.zeros((3, len(ids)), np.int64)
        step = max(1, _COSINE_BATCH_SIZE // len(ids))
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            unit = _normalise_vectors(chunk["vector"])
            dim = min(unit.shape[1], vectors.shape[1])
            probe, row = np.nonzero(vectors[:, :dim] @ unit[:, :dim].T >= threshold)
            is_link = (spaces[probe] == chunk["space"].to_numpy()[row]) & (
                ids[probe] != chunk["node"].to_numpy()[row]
            )
            probe, row = probe[is_link], row[is_link]
            is_split = components[probe] != chunk["component"].to_numpy()[row]
            for total, increments in zip(
                totals, [1, chunk["copies"].to_numpy()[row], is_split.astype(np.int64)]
            ):
                np.add.at(total, probe, increments)
        yield pa.record_batch([np.arange(len(ids)), *totals], names).filter(
            totals[0] > 0
        )

    counts = nodes.mapInArrow(count_links, ", ".join(f"{name} long" for name in names))
    return counts.groupBy("probe").sum(*names[1:]).toDF(*names).toArrow()


def _audit_recall(
    nodes: DataFrame, outcomes: DataFrame, settings: NNDescentSettings
) -> tuple[float, int]:
    """Return the estimated recall of `outcomes` and the number of probes linked to a node in another component.

    Recall is the mean fraction of each probe's true links that were found, or 1 if no probe has any. Probes
    with enough links to saturate a list are averaged separately from the rest and the lower mean is
    returned, so neither group masks poor recall in the other.
    """
    probes = (
        bounded_sample(nodes, settings.probes, "node").join(outcomes, "node").toArrow()
    )
    if not len(probes):
        return 1.0, 0
    exact_counts = _find_exact_links(
        nodes.join(outcomes, "node"), probes, settings.threshold
    )
    probe, degrees, copies, split_counts = (
        column.to_numpy() for column in exact_counts
    )
    recalls = np.minimum(probes["linked"].to_numpy()[probe] / copies, 1)
    is_saturated = degrees >= settings.max_list_size
    means = [
        float(recalls[mask].mean())
        for mask in (is_saturated, ~is_saturated)
        if mask.any()
    ]
    return min(means, default=1.0), int(np.count_nonzero(split_counts))


def _count_listed_links(
    neighbours: DataFrame, settings: NNDescentSettings
) -> tuple[int, int]:
    """Return the number of links in all neighbour lists and the number in saturated lists."""
    degrees = (
        neighbours.filter(col("cosine") >= settings.threshold).groupBy("node").count()
    )
    degree = col("count")
    total, saturated = degrees.agg(
        F.sum(degree), F.sum(when(degree >= settings.max_list_size, degree))
    ).first()
    return total or 0, saturated or 0


def _iter_converged_lists(
    nodes: DataFrame, settings: NNDescentSettings
) -> Iterator[DataFrame]:
    """Yield the neighbour lists each time they converge, and after the last pass. Resuming adds new projections."""
    neighbours = _select_top_neighbours(_projected_offers(nodes, 0, settings), settings)
    (total, saturated), converged = _count_listed_links(neighbours, settings), False
    for iteration in range(1, settings.max_passes + 1):
        if converged:
            yield neighbours
        candidates = neighbours.unionByName(
            _join_neighbours_of_neighbours(nodes, neighbours, iteration, settings)
        )
        if converged:
            candidates = candidates.unionByName(
                _projected_offers(nodes, iteration, settings)
            )
        neighbours = _select_top_neighbours(candidates, settings)
        prev_total = total
        prev_saturated = saturated
        total, saturated = _count_listed_links(neighbours, settings)
        converged = total - prev_total <= settings.settled_growth * (
            total - prev_saturated
        )
        _log.info("pass %d: %d links in lists", iteration, total)
    yield neighbours


def find_links(
    nodes: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> SimilarityGraph:
    """Link materialized `nodes` (`node`, `space`, `vector`, `copies`) that share a space and have similar vectors."""
    for neighbours in _iter_converged_lists(nodes, settings):
        outcomes = _outcomes(nodes, neighbours, settings)
        recall, num_split_probes = _audit_recall(nodes, outcomes, settings)
        summary = f"an audited recall of {recall:.4f} and {num_split_probes} probes with a partner in another group"
        _log.info("the lists give %s", summary)
        if recall >= settings.min_recall and not num_split_probes:
            break
    else:
        _log.warning("stopped after %d passes with %s", settings.max_passes, summary)
    return SimilarityGraph(
        neighbours.filter(col("cosine") >= settings.threshold), outcomes, recall
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _unit_vector(vector: Column) -> Column:
    """L2-normalise a vector in double precision without overflow. A zero vector yields an array of nulls."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: transform(
                values, lambda x: try_divide(x.cast("double"), denominator)
            ),
        )

    max_abs = greatest(array_max(vector), -array_min(vector))
    return let(
        divide(vector, max_abs),
        lambda scaled: divide(scaled, sqrt(_dot(scaled, scaled))),
    )


def _get_dense_component_members(
    nodes: DataFrame, full: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the nodes of components containing a `full` list, with unit vector (`direction`) and cluster id (`host`)."""
    root = coalesce("root", "node")
    dense_roots = materialize(
        full.join(roots, "node", "left").select(root.alias("root")).distinct()
    )
    with_roots = nodes.join(roots, "node", "left").withColumn("root", root)
    members = lookup_join(with_roots, dense_roots, "root", skewed_like=roots)
    flagged = members.join(full.withColumn("full", lit(True)), "node", "left").fillna(
        {"full": False}
    )
    cluster_columns = {
        "host": xxhash64("root", "full"),
        "direction": _unit_vector(col("vector")),
    }
    return materialize(flagged.withColumns(cluster_columns).drop("vector"))


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each `host`'s `centre`: the mean direction of its members, or the first basis vector if they sum to zero."""
    coordinates = members.select("host", posexplode("direction").alias("axis", "x"))
    axis_sums = coordinates.groupBy("host", "axis").agg(F.sum("x").alias("x"))
    vector_sums = axis_sums.groupBy("host").agg(
        sort_array(collect_list(struct("axis", "x")))["x"].alias("total")
    )
    centroid = transform(
        _unit_vector(col("total")),
        lambda x, axis: coalesce(x, (axis == 0).cast("double")),
    )
    return materialize(vector_sums.select("host", centroid.alias("centre")))


def _count_intra_cluster_links(
    members: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return partial counts (`node`, `copies`) of all links among materialized `members` with the same `host`.

    Members whose cosine to the centroid (`closeness`) puts them within half the threshold angle form the
    core. By the triangle inequality, any two core members are linked.
    """
    flagged = members.withColumn(
        "core",
        col("closeness") >= ((1 + settings.threshold) / 2) ** 0.5 + _ROUNDING_TOLERANCE,
    )
    core_nodes = flagged.filter("core")
    totals = core_nodes.groupBy("host").agg(F.sum("copies").alias("total"))
    core_counts = lookup_join(core_nodes, totals, "host").select(
        "node", (col("total") - col("copies")).alias("copies")
    )
    tiles = _in_tiles(flagged.select("host", "node", "core"), nodes, settings)
    count_links = partial(_count_links_in_tiles, threshold=settings.threshold)
    return core_counts.union(tiles.mapInArrow(count_links, "node long, copies long"))


def _find_inter_cluster_candidates(
    members: DataFrame, balls: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Pair each dense cluster with every other cluster in range, and return the members on each `side` that may link.

    Each pair gets its own `host` key. `balls` holds the bounding ball (`centre`, `radius`) of every dense
    and border cluster. By the triangle inequality, a node can link to a member of a ball only if it lies
    within the radius plus the threshold angle of the ball's centre.
    """
    angle = float(np.arccos(np.clip(settings.threshold - _ROUNDING_TOLERANCE, -1, 1)))
    host, other = col("host"), col("other")
    clusters = balls.select(
        col("space").alias("host"), host.alias("node"), (~col("full")).alias("core")
    )
    tiles = _in_tiles(
        clusters,
        balls.select(host.alias("node"), col("centre").alias("vector"), "radius"),
        settings,
    )
    pairs = materialize(
        tiles.mapInArrow(
            partial(_find_candidate_ball_pairs, angle=angle), "host long, other long"
        )
    )
    targets = materialize(
        lookup_join(
            pairs, balls.select(host.alias("other"), "centre", "radius"), "other"
        )
    )
    max_angle = least(col("radius") + angle, pi())
    in_range = _dot(col("direction"), col("centre")) + _ROUNDING_TOLERANCE >= cos(
        max_angle
    )
    pair_key = xxhash64(least(host, other), greatest(host, other))
    side = (host > other).cast("int")
    candidates = lookup_join(members, targets, "host").filter(in_range)
    return materialize(
        candidates.select(pair_key.alias("host"), side.alias("side"), "node", "root")
    )


def _build_bipartite_tiles(
    guests: DataFrame, nodes: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Tile the vectors of materialized `guests` so each pair on opposite sides (0 and 1) of a `host` is compared once."""
    is_left = col("side") == 0
    row_blocks = col("rows")
    col_blocks = col("columns")
    other = col("other")
    block_counts = guests.groupBy("host").agg(
        ceil(count_if(is_left) / settings.tile_size).alias("rows"),
        ceil(count_if(~is_left) / settings.tile_size).alias("columns"),
    )
    members = lookup_join(
        guests,
        materialize(block_counts.filter((row_blocks > 0) & (col_blocks > 0))),
        "host",
    )
    block = pmod(xxhash64("node"), when(is_left, row_blocks).otherwise(col_blocks))
    tiles = (
        lookup_join(members, nodes.drop("space"), "node", skewed_like=guests)
        .withColumn(
            "other",
            explode(
                sequence(lit(0), when(is_left, col_blocks).otherwise(row_blocks) - 1)
            ),
        )
        .withColumn(
            "tile",
            when(is_left, block * col_blocks + other).otherwise(
                other * col_blocks + block
            ),
        )
        .drop("rows", "columns", "other")
    )
    return tiles.repartition("host", "tile").sortWithinPartitions(
        "host", "tile", "node"
    )


def _resolve_saturated_lists(
    nodes: DataFrame, full: DataFrame, roots: DataFrame, settings: NNDescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Return partial counts (`node`, `copies`) of all dense-to-dense and dense-to-border links, and the updated roots."""
    members = _get_dense_component_members(nodes, full, roots)
    centroids = _compute_centroids(members)
    centroid_cosine = _dot(col("direction"), col("centre"))
    with_centroids = lookup_join(members, centroids, "host").withColumn(
        "closeness", centroid_cosine
    )
    scored = materialize(with_centroids.drop("direction", "centre"))
    radius = acos(greatest(F.min("closeness") - _ROUNDING_TOLERANCE, lit(-1.0))).alias(
        "radius"
    )
    balls = materialize(
        scored.groupBy("host", "space", "full").agg(radius).join(centroids, "host")
    )

    tiles = _build_bipartite_tiles(
        _find_inter_cluster_candidates(members, balls, settings), nodes, settings
    )
    link_tiles = partial(_link_in_tiles, threshold=settings.threshold)
    inter_cluster = materialize(
        tiles.mapInArrow(link_tiles, "node long, neighbour long, copies long")
    )
    root_edges = inter_cluster.dropna(subset="neighbour").select("node", "neighbour")
    if not root_edges.isEmpty():
        roots = find_duplicate_groups(
            roots.select("node", "root").union(root_edges).toDF("a", "b")
        )
    intra_cluster = _count_intra_cluster_links(scored.filter("full"), nodes, settings)
    return (
        intra_cluster.union(
            inter_cluster.dropna(subset="copies").select("node", "copies")
        ),
        roots,
    )


def _outcomes(
    nodes: DataFrame, neighbours: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return every `node` with its `component` and the number of vectors `linked` to it, excluding its own copies.

    A saturated list may be missing links, so the lists are only used to count links between two unsaturated nodes.
    """
    forest = neighbours.filter(col("cosine").isNull()).select(
        col("node").alias("a"), col("neighbour").alias("b")
    )
    links = neighbours.filter(col("cosine") >= settings.threshold)
    roots = find_duplicate_groups(forest)
    saturated = materialize(
        links.groupBy("node")
        .count()
        .filter(col("count") >= settings.max_list_size)
        .select("node")
    )
    link_counts = links.select("node", "copies")
    if not saturated.isEmpty():
        unsaturated = lookup_join(
            links.join(saturated, "node", "left_anti"),
            saturated.toDF("neighbour"),
            "neighbour",
            "left_anti",
        )
        exact_counts, roots = _resolve_saturated_lists(
            nodes, saturated, roots, settings
        )
        link_counts = exact_counts.union(unsaturated.select("node", "copies"))
    degrees = link_counts.groupBy("node").agg(F.sum("copies").alias("linked"))
    joined = (
        nodes.select("node").join(degrees, "node", "left").join(roots, "node", "left")
    )
    component = coalesce("root", "node").alias("component")
    return materialize(
        joined.select("node", component, zeroifnull("linked").alias("linked"))
    )


def group_near_duplicate_embeddings(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Group near-duplicate `embeddings` (`vec_id`, `embedding`, `label`), returning one row per `vec_id`.

    `n_links` counts the other vectors directly linked to it, `component_id` is the smallest id in its
    connected component, and `kept` marks the vector with that id. `audited_recall` is the same in every row.

    Vectors are compared only if they have the same dimension and the same non-null label. A vector that is
    null, empty or all zeros, or contains a null or non-finite value, has no links. Rows with the same id are
    deduplicated, keeping the maximum by label and embedding. Rows with a null id collapse into one row that
    has no links, has a null `component_id` and is kept. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    points = embeddings.select(
        col("vec_id").cast("long"), struct("label", "embedding").alias("point")
    )
    vectors = points.groupBy("vec_id").agg(F.max("point").alias("point"))
    label = col("point.label")
    embedding = col("point.embedding")
    is_finite_nonzero = forall(embedding, lambda x: F.abs(x) < np.inf) & exists(
        embedding, lambda x: x != 0
    )
    is_valid = col("vec_id").isNotNull() & label.isNotNull() & is_finite_nonzero
    # Use a 128-bit digest of label and vector as the join key, so ids join to their nodes without shuffling either.
    digest = when(is_valid, array(xxhash64("point"), xxhash64(lit(1), "point")))
    vectors = materialize(vectors.withColumn("digest", digest))
    by_point = vectors.dropna(subset="digest").groupBy("digest", "point")
    nodes = materialize(
        by_point.agg(F.min("vec_id").alias("node"), count("*").alias("copies")).select(
            "digest",
            "node",
            "copies",
            xxhash64(label, F.size(embedding)).alias("space"),
            embedding.alias("vector"),
        )
    )

    graph = find_links(nodes.drop("digest"), settings)
    outcomes = nodes.select("digest", "node", "copies").join(graph.outcomes, "node")
    component = coalesce("component", "vec_id")
    return lookup_join(
        vectors.select("vec_id", "digest"), outcomes, "digest", "left"
    ).select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("linked")).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
        lit(graph.recall).alias("audited_recall"),
    )
