"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pivot distance tables.

A pivot table holds each fingerprint's Hamming distances to fixed reference fingerprints (pivots).
By the triangle inequality, the largest difference in pivot distances is a lower bound on the distance
between two fingerprints. Pairs are pruned on that bound before their exact Hamming distance is computed.

Pivot distances only match approximately, so they cannot be a shuffle key. Fingerprints are first bucketed
into cells of bounded size such that every close pair shares a cell, and each cell gets its own table.
Identical fingerprints are deduplicated before the search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmart.llm.grouping import UnionFind, find_duplicate_groups, rebatch_by_group
from tillmart.llm.texts import SPACE, TextBlock, find_true_runs, text_blocks
from tillmart.operators.skew import lookup_join
from tillmart.storage.scratch import materialize

SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Texts match within a Hamming distance of `max_distance`. `pivots` and `cell_size` only affect performance."""

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 16
    cell_size: int = 2048

    def __post_init__(self) -> None:
        if self.cell_size < 2**self.max_distance:
            raise ValueError(
                "cell_size must be at least 2 ** max_distance, or a crowded cell could not be split"
            )


def _shingle_hashes(
    block: TextBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and XXH64 hash. A text with fewer than `shingle_words` words is one shingle."""
    byte_mask = block.is_visible()
    starts, ends = find_true_runs(byte_mask)
    text_indices = block.owners(starts)
    normalized = np.where(byte_mask, block.data, SPACE)
    byte_mask[ends] = True
    joined = normalized[byte_mask].tobytes()
    offsets = np.cumulative_sum(ends - starts + 1, include_initial=True)

    text_ends = np.cumsum(block.per_text(text_indices))[text_indices]
    shingle_starts = np.flatnonzero(
        (np.arange(len(text_indices)) + shingle_words <= text_ends)
        | (np.diff(text_indices, prepend=-1) != 0)
    )
    shingle_ends = np.minimum(shingle_starts + shingle_words, text_ends[shingle_starts])
    shingles = [
        joined[start:end]
        for start, end in zip(
            offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist()
        )
    ]
    return text_indices[shingle_starts], np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
        np.uint64,
        len(shingle_starts),
    )


def _compute_fingerprints(block: TextBlock, shingle_words: int) -> np.ndarray:
    text_indices, hashes = _shingle_hashes(block, shingle_words)
    shingle_counts = block.per_text(text_indices)
    nonempty_indices = np.flatnonzero(shingle_counts)
    offsets = (np.cumsum(shingle_counts) - shingle_counts)[nonempty_indices]
    fingerprints = np.zeros(len(block), np.uint64)
    for bit in range(64):
        is_set = (
            2 * np.add.reduceat((hashes >> bit) & 1, offsets)
            > shingle_counts[nonempty_indices]
        )
        fingerprints[nonempty_indices[is_set]] |= 1 << bit
    return fingerprints.view(np.int64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the shingle hashes. ASCII is lowercased first."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        blocks = text_blocks(pc.ascii_lower(texts))
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(block, shingle_words) for block in blocks]
            )
        )

    return simhash(text)


def _band_masks(varying_mask: Column, num_bands: int) -> Column:
    """Distribute the set bits of `varying_mask` round-robin across `num_bands` masks.

    Two fingerprints that differ in fewer than `num_bands` of these bits match under at least one mask.
    """
    zero = lit(0).cast("long")
    bits = transform(
        sequence(lit(0), lit(63)), lambda i: call_function("shiftleft", zero + 1, i)
    )
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(varying_mask) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, i: i % num_bands == band)
        return aggregate(band_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(num_bands - 1)), build_mask).alias("masks")


def _split_cells(cells: DataFrame) -> DataFrame:
    """Assign each fingerprint in a `cell` to one subcell per mask in `masks`, keyed by its masked bits."""
    exploded_df = cells.select("cell", "fingerprint", explode("masks").alias("mask"))
    cell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded_df.select(cell.alias("cell"), "fingerprint")


def _build_bounded_cells(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return `cell` and `fingerprint` rows, splitting cells repeatedly until none exceeds `cell_size` rows."""
    num_bands = settings.max_distance + 1
    all_bits = np.left_shift(1, np.arange(64))
    masks = array(*(lit(all_bits[band::num_bands].sum()) for band in range(num_bands)))
    cells = _split_cells(fingerprints.withColumns({"cell": lit(0), "masks": masks}))
    bounded_dfs = []
    while True:
        varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cell_stats_df = cells.groupBy("cell").agg(
            F.count("*").alias("size"), varying_mask.alias("varying")
        )
        oversized_df = cell_stats_df.filter(col("size") > settings.cell_size)
        split_masks_df = materialize(
            oversized_df.select("cell", _band_masks(col("varying"), num_bands))
        )
        if split_masks_df.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, cells)
        bounded_dfs.append(lookup_join(cells, split_masks_df, "cell", "left_anti"))
        cells = materialize(_split_cells(lookup_join(cells, split_masks_df, "cell")))


def find_candidate_pairs(
    cells: np.ndarray, pivot_distances: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same cell whose `pivot_distances` all differ by at most `radius`.

    Rows are sorted by distance to the first pivot, so each is compared only with subsequent rows within `radius`.
    """
    order = np.lexsort((pivot_distances[:, 0], cells))
    cells = cells[order]
    pivot_distances = pivot_distances[order]
    rows = np.arange(len(order))
    for step in count(1):
        rows = rows[rows + step < len(order)]
        rows = rows[
            (cells[rows + step] == cells[rows])
            & (pivot_distances[rows + step, 0] - pivot_distances[rows, 0] <= radius)
        ]
        if not len(rows):
            return
        candidates = rows[
            np.abs(pivot_distances[rows + step] - pivot_distances[rows]).max(axis=1)
            <= radius
        ]
        yield order[candidates], order[candidates + step]


def _link_cells(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(0).integers(
        1 << 64, size=settings.pivots, dtype=np.uint64
    )
    for batch in rebatch_by_group(batches, ["cell"]):
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        union_find = UnionFind()
        pivot_distances = np.bitwise_count(bits[:, None] ^ pivots).view(np.int8)
        for left, right in find_candidate_pairs(
            batch["cell"].to_numpy(), pivot_distances, settings.max_distance
        ):
            is_match = (
                np.bitwise_count(bits[left] ^ bits[right]) <= settings.max_distance
            )
            union_find.add(fingerprints[left[is_match]], fingerprints[right[is_match]])
        yield union_find.to_batch()


def group_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add `first`, the smallest member of each row's connected component.

    `df` should already be materialized and have `member` and `fingerprint` columns.
    """
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    cells = (
        _build_bounded_cells(distinct_df.select("fingerprint"), settings)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges_df = materialize(
        cells.mapInArrow(partial(_link_cells, settings=settings), "a long, b long")
    )
    roots_df = find_duplicate_groups(edges_df).withColumnRenamed("node", "fingerprint")
    root = coalesce("root", "fingerprint")
    components_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn("root", root)
    )
    min_members_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(
        df,
        lookup_join(components_df.drop("first"), min_members_df, "root").drop("root"),
        "fingerprint",
    )


def _group_documents(
    documents: DataFrame, member_key: Column, settings: SimHashSettings
) -> DataFrame:
    fingerprint_col = fingerprint(col("text"), settings.shingle_words)
    fingerprints_df = materialize(
        documents.select(
            member_key.alias("member"), fingerprint_col.alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints_df, settings)


def simhash_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, the hex `fingerprint` and `component_id` (the component's smallest ID) for each input row.

    Texts are processed in full. Null or blank text has fingerprint zero and is matched like any other.
    Duplicate rows get identical results. Rows with a null ID are matched too, but `component_id` is null
    only if every ID in the component is null. Other columns are ignored. Empty input produces empty output.
    """
    return _group_documents(documents, col("doc_id"), settings).select(
        col("member").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each `simhash_groups` component, preserving all columns.

    Rows with duplicate or null IDs are distinguished by their text. Rows with the same ID and text are deduplicated.
    """
    member_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    member_counts_df = (
        _group_documents(documents, member_key, settings)
        .groupBy("member", "first")
        .count()
    )
    is_canonical = col("member") == col("first")
    duplicate_keys_df = materialize(
        member_counts_df.filter(~is_canonical | (col("count") > 1)).select(
            "member", is_canonical.alias("stays")
        )
    )
    keyed_df = documents.select(member_key.alias("member"), struct("*").alias("row"))
    unique_df = lookup_join(keyed_df, duplicate_keys_df, "member", "left_anti")
    canonical_copies_df = lookup_join(
        keyed_df, materialize(duplicate_keys_df.filter("stays")), "member", "left_semi"
    )
    return unique_df.union(canonical_copies_df.dropDuplicates(["member"])).select(
        "row.*"
    )
