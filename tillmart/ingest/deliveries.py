"""Audit delivered files for missing headers, missing data and duplicate content."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    lit,
    min_by,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from tillmart.operators.ordered import OrderedScan
from tillmart.operators.skew import lookup_join, materialize_for_stats
from tillmart.schemas import ORDERS_SCHEMA, RAW_TABLE_SCHEMAS
from tillmart.sources.archive import read_archive
from tillmart.sources.delimited import is_blank, is_header
from tillmart.storage.scratch import materialize

_FILE_KEY_COLUMNS = ["folder", "file_name"]
_CHECKSUM_BITS = 24


def _describe_files(lines: DataFrame) -> DataFrame:
    """Compute per-file statistics in a single pass without shuffling the line text.

    `checksum` ignores the order of the data lines, so it only identifies candidate duplicates.
    """
    non_blank_flag = (~is_blank(col("line_text"))).cast("long")
    checksum = (
        shiftrightunsigned(xxhash64("line_text"), 64 - _CHECKSUM_BITS) * non_blank_flag
    )

    def sum_excluding_first_line(metric: Column) -> Column:
        return F.sum(metric) - min_by(metric, "line_no")

    return lines.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.min("landed_at").alias("landed_at"),
        F.min("line_no").alias("first_line"),
        min_by("is_header", "line_no").alias("header_ok"),
        sum_excluding_first_line(non_blank_flag).alias("data_lines"),
        sum_excluding_first_line(checksum).alias("checksum"),
    )


def _compute_file_digests(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute an order-sensitive 240-bit digest of each given file's data lines, in parallel.

    Lines are renumbered because blank lines shift the stored line numbers of otherwise identical files.
    """
    data_lines = lookup_join(
        lines, files.select(*_FILE_KEY_COLUMNS, "first_line"), _FILE_KEY_COLUMNS
    ).filter((col("line_no") > col("first_line")) & ~is_blank(col("line_text")))
    numbered = OrderedScan(
        _FILE_KEY_COLUMNS, ["line_no"], position="position"
    ).over_many_groups(data_lines)
    hashed = numbered.withColumn(
        "hash", sha2(concat_ws(":", "position", "line_text"), 256)
    )
    hash_chunks = [
        conv(substring("hash", 1 + 15 * i, 15), 16, 10).cast("long") for i in range(4)
    ]
    return hashed.groupBy(*_FILE_KEY_COLUMNS, "landed_at").agg(
        array(*map(bit_xor, hash_chunks)).alias("digest")
    )


def audit_files(archives_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return one audit row per file in the given archives, which are keyed by table name.

    `copy_of` names the earliest file in the same folder with the same data lines in the same order.
    Only files whose line count and checksum match another file's are read a second time.
    """
    lines = reduce(
        DataFrame.unionByName,
        (
            archive.withColumns(
                {
                    "folder": lit(name),
                    "is_header": is_header(col("line_text"), RAW_TABLE_SCHEMAS[name]),
                }
            )
            for name, archive in archives_by_table.items()
        ),
    )
    files = materialize(_describe_files(lines))
    match_keys = ["folder", "data_lines", "checksum"]
    candidates = (
        files.filter(col("data_lines") > 0)
        .groupBy(*match_keys)
        .count()
        .filter(col("count") > 1)
    )
    digests = materialize(
        _compute_file_digests(
            lines,
            materialize_for_stats(
                lookup_join(files, candidates, match_keys, "left_semi")
            ),
        )
    )

    earliest_file = min_by("file_name", struct("landed_at", "file_name"))
    originals = digests.groupBy("folder", "digest").agg(earliest_file.alias("copy_of"))
    duplicates = lookup_join(digests, originals, ["folder", "digest"]).filter(
        col("file_name") != col("copy_of")
    )
    audited = files.join(
        duplicates.select(*_FILE_KEY_COLUMNS, "copy_of"), _FILE_KEY_COLUMNS, "left"
    )
    return audited.select(
        *_FILE_KEY_COLUMNS, "landed_at", "header_ok", "data_lines", "copy_of"
    )


def get_resent_orders(order_lines: DataFrame) -> DataFrame:
    """Return the typed rows of order files that duplicate an earlier file."""
    duplicates = audit_files({"orders": order_lines}).filter(col("copy_of").isNotNull())
    lines = lookup_join(
        order_lines,
        materialize(duplicates.select("file_name")),
        "file_name",
        "left_semi",
    )
    return read_archive(lines, ORDERS_SCHEMA)
