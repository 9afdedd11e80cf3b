"""Pack pieces into fixed-capacity sequences using hierarchical best-fit decreasing bin packing.

Each partition packs its own pieces, longest first, placing each in the fullest bin that can hold it.
Nearly full bins are finalized as sequences, and their pieces are never shuffled. Underfull bins are
merged in a tree reduction using only their id and fill: each node packs its children's bins as items
with the same algorithm.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    make_valid_utf8,
    shiftright,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructField, StructType

from tillmart.llm.tokens import PIECE_FIELDS, PieceCutter
from tillmart.storage.scratch import materialize

# A bin id holds the partition id in its high bits and a per-partition counter in this many low bits.
_BIN_BITS = 36
_PLACEMENT_SCHEMA = "sequence_id long, offset long, fill long, open boolean"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class PackingSettings:
    """Bin packing parameters. A bin is closed if it is filled to at least the `nearly_full` fraction of `capacity`.

    A task packs `window_bytes` of pieces at a time. Each node of the merge tree has `fan_in` children, and
    each child passes up its `carried_bins` emptiest bins and closes the rest, which bounds the work per node.
    This costs little packing efficiency: best fit leaves at most one bin half empty, and every merge needs
    such a bin.
    """

    capacity: int = 1024
    nearly_full: float = 0.99
    window_bytes: int = 64 << 20
    fan_in: int = 32
    carried_bins: int = 256


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it, using best-fit decreasing. Ties keep their input order."""
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"lengths must be from 0 to the capacity of {capacity}")
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        # Bit r of `residual_mask` is set while some bin has a residual capacity of exactly r.
        if fit_mask := residual_mask >> size:
            residual = size + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual = capacity
            best_bin = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = best_bin, capacity - residual
        bins_by_residual[residual - size].append(best_bin)
        residual_mask |= 1 << (residual - size)
    return bins, offsets


def _assign_bins(
    sizes: np.ndarray, ids: np.ndarray, settings: PackingSettings
) -> dict[str, np.ndarray]:
    """Return each item's bin id (the id of the bin's first item), its offset, and the bin's fill and open flag."""
    bins, offsets = best_fit_decreasing(sizes, settings.capacity)
    fills = np.bincount(bins, sizes).astype(np.int64)
    is_open = fills < settings.nearly_full * settings.capacity
    is_open[np.argsort(fills, kind="stable")[settings.carried_bins :]] = False
    bin_ids = ids[np.unique(bins, return_index=True)[1]]
    return {
        "sequence_id": bin_ids[bins],
        "offset": offsets,
        "fill": fills[bins],
        "open": is_open[bins],
    }


def _iter_windows(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= window_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_bin_level(
    bins: DataFrame, partitions_per_node: int, settings: PackingSettings
) -> DataFrame:
    """Pack the open sequences under each tree node as items, updating the placement of the original bins they contain."""

    def merge(table: pa.Table) -> pa.Table:
        ids, first_idx, inverse = np.unique(
            table["sequence_id"].to_numpy(), return_index=True, return_inverse=True
        )
        placements = {
            k: v[inverse]
            for k, v in _assign_bins(
                table["fill"].to_numpy()[first_idx], ids, settings
            ).items()
        }
        return pa.table(
            {
                "bin": table["bin"],
                **placements,
                "offset": placements["offset"] + table["offset"].to_numpy(),
            }
        )

    node_id = floor(shiftright("sequence_id", _BIN_BITS) / partitions_per_node)
    return materialize(
        bins.withColumn("node", node_id)
        .groupBy("node")
        .applyInArrow(merge, f"bin long, {_PLACEMENT_SCHEMA}")
    )


def _merge_bins(bins: DataFrame, settings: PackingSettings) -> DataFrame:
    """Merge open bins across partitions, returning each `bin`'s final `sequence_id` and its `offset` in that sequence."""
    last_partition = (bins.agg(F.max("bin")).first()[0] or 0) >> _BIN_BITS
    closed_bins, partitions_per_node = [], 1
    while not closed_bins or partitions_per_node <= last_partition:
        partitions_per_node *= settings.fan_in
        merged = _merge_bin_level(bins, partitions_per_node, settings)
        closed_bins.append(merged.filter(~col("open")))
        bins = merged.filter("open")
    return reduce(DataFrame.unionByName, closed_bins, bins)


def _pack_partitions(
    df: DataFrame,
    to_pieces: BatchFunction,
    piece_schema: StructType,
    settings: PackingSettings,
) -> DataFrame:
    """Convert each partition to pieces of `piece_schema` with `to_pieces`, and pack them in the same worker and pass."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _BIN_BITS
        for window in _iter_windows(to_pieces(batches), settings.window_bytes):
            placements = _assign_bins(
                window["length"].fill_null(0).to_numpy(),
                next_id + np.arange(len(window)),
                settings,
            )
            next_id += len(window)
            yield from pa.table(
                {"piece": window.to_struct_array(), **placements}
            ).to_batches()

    schema = StructType(
        [StructField("piece", piece_schema), *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    packed = materialize(df.mapInArrow(pack_partition, schema))
    pending = packed.filter("open").withColumn("bin", col("sequence_id"))
    open_bins = (
        pending.select("bin", "sequence_id", "fill")
        .distinct()
        .withColumn("offset", lit(0))
    )
    bin_mapping = _merge_bins(open_bins, settings).select(
        "bin", "sequence_id", col("offset").alias("shift")
    )
    remapped = (
        pending.drop("sequence_id")
        .join(bin_mapping, "bin")
        .withColumn("offset", col("offset") + col("shift"))
    )
    columns = ["piece.*", "sequence_id", "offset"]
    return packed.filter(~col("open")).select(columns).union(remapped.select(columns))


def pack(pieces: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset`. Each sequence is contiguous from 0.

    Existing columns with either name are replaced, and all others are preserved. A null length counts
    as 0, and a length above the capacity raises an error. Duplicate rows are packed separately. The
    result is deterministic for the same input partitions. Empty input returns an empty DataFrame.
    """
    df = pieces.drop("sequence_id", "offset")
    unwrap = partial(
        map, lambda batch: pa.RecordBatch.from_struct_array(batch["piece"])
    )
    return _pack_partitions(
        df.select(struct("*").alias("piece")), unwrap, df.schema, settings
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each `text` in full, split it into pieces with `PieceCutter`, and pack them as `pack` does.

    A null or empty text produces one piece containing `end_id`. Every row produces its own pieces,
    including duplicates and rows with a null `doc_id`. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    cutter = PieceCutter(
        documents.sparkSession, tokenizer_file, settings.capacity, end_id
    )
    return _pack_partitions(
        texts,
        cutter,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(PIECE_FIELDS)]),
        settings,
    )


def with_checksums(packed: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so a loader can verify them. `ids` is the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per sequence, with its `length`, concatenated `ids` and `pieces`."""
    part = struct("offset", "length", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sort_array(collect_list(part)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
