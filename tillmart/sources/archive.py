"""Archive delivered CSV files as a table with one row per line, and restore them."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tillmart.concurrency import map_concurrently
from tillmart.operators.skew import get_shuffle_partitions, materialize_for_stats
from tillmart.schemas import FILE_LINES_SCHEMA, RAW_TABLE_SCHEMAS
from tillmart.sources.delimited import build_header_line, is_blank, parse_lines
from tillmart.sources.tables import ShopTables
from tillmart.storage.files import get_fs_and_path, join_path, qualify_path
from tillmart.storage.scratch import materialize

LINES_PER_CHUNK = 500_000
# File systems limit names to 255 bytes; this lower limit leaves room for a suffix.
_MAX_FILE_NAME_LENGTH = 225


def landed_before(cutoff: datetime) -> Column:
    """Return a predicate for lines whose file landed before `cutoff`, which should be timezone-aware."""
    return col("landed_at") < lit(cutoff)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line under `folder` with its 1-based line number, relative file path and file modification time.

    Large files are read in splits by multiple tasks. Each task numbers its own lines, and a table of
    per-split offsets converts those positions to line numbers within the file.
    """
    raw_lines = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            col("_metadata.file_modification_time").alias("landed_at"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    relative_path = substr(
        _percent_decode(col("file_path")), lit(len(qualify_path(spark, folder)) + 2)
    )
    offsets = (
        raw_lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            *split_keys,
            relative_path.alias("file_name"),
            (cumulative_lines - col("last")).alias("shift"),
        )
    )
    numbered = raw_lines.join(materialize_for_stats(offsets), split_keys).withColumn(
        "line_no", col("position") + col("shift")
    )
    return numbered.select(*FILE_LINES_SCHEMA.names)


def mark_first_lines(lines: DataFrame) -> DataFrame:
    """Flag each file's first line with `is_first`. The join key includes the line number to avoid skew on large files."""
    first_lines = materialize_for_stats(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    flagged_lines = lines.join(
        first_lines.withColumn("is_first", lit(True)), ["file_name", "line_no"], "left"
    )
    return flagged_lines.fillna(False, ["is_first"])


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Keep only data lines, dropping each file's first line and any blank lines."""
    flagged_lines = mark_first_lines(lines)
    return flagged_lines.filter(~col("is_first") & ~is_blank(col("line_text"))).drop(
        "is_first"
    )


def read_archive(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse archived lines into typed rows with their file's `landed_at`, without restoring the files."""
    parsed = parse_lines(
        filter_data_lines(lines).withColumnRenamed("line_text", "line"), schema
    )
    return parsed.select(*schema.names, "landed_at")


def restore_files(
    lines: DataFrame,
    folder: str,
    schema: StructType,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Add the archived files to `folder`, each as `delivery=<chunk>-<file name>.<random>.txt`.

    Each output file is written by a single task, so large files are split into chunks. Readers skip the
    first line of every file, so a header is prepended to each chunk after the first.
    """
    staging_dir = join_path(folder, f"_restoring-{uuid.uuid4().hex}")
    chunked_lines = lines.withColumn("piece", floor(col("line_no") / lines_per_piece))
    chunk_headers = (
        chunked_lines.groupBy("file_name", "piece")
        .agg(F.min("line_no").alias("start"))
        .withColumn("file_start", F.min("start").over(Window.partitionBy("file_name")))
        .filter(col("start") != col("file_start"))
        .select("file_name", "piece", lit(build_header_line(schema)).alias("line_text"))
    )
    (
        chunked_lines.unionByName(chunk_headers, allowMissingColumns=True)
        .select(
            concat_ws("-", "piece", "file_name").alias("delivery"),
            "line_no",
            "line_text",
        )
        .repartition(get_shuffle_partitions(lines.sparkSession), "delivery")
        .sortWithinPartitions("delivery", "line_no")
        .drop("line_no")
        .write.partitionBy("delivery")
        .text(staging_dir)
    )
    _move_staged_files(lines.sparkSession, staging_dir)


def _move_staged_files(spark: SparkSession, staging_dir: str) -> None:
    """Move staged files from their partition directories to the parent of `staging_dir`, then delete `staging_dir`.

    With one subdirectory per file, every later listing would run a task per file and collect its result.
    """
    fs, staging_path = get_fs_and_path(spark, staging_dir)
    target_dir = staging_path.getParent()
    hadoop_path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for partition in (status.getPath() for status in fs.listStatus(staging_path)):
        name = partition.getName()
        if not name.startswith("delivery="):
            continue
        within_name_limit = len(name.encode()) <= _MAX_FILE_NAME_LENGTH
        if not within_name_limit:
            fs.mkdirs(hadoop_path_cls(target_dir, name))
        for file_status in fs.listStatus(partition):
            target = hadoop_path_cls(
                target_dir,
                f"{name}{'.' if within_name_limit else '/'}{uuid.uuid4().hex[:12]}.txt",
            )
            if not fs.rename(file_status.getPath(), target):
                raise OSError(f"could not put {target} in place")
    fs.delete(staging_path, True)


def restore_folders(
    tables: ShopTables, raw_location: str, predicate: Column | None = None
) -> None:
    """Restore the order, customer and product files, optionally filtered by `predicate`."""

    def restore_table(table: str) -> None:
        lines = tables.file_lines(table)
        restore_files(
            lines if predicate is None else lines.filter(predicate),
            join_path(raw_location, table),
            RAW_TABLE_SCHEMAS[table],
        )

    map_concurrently(tables.spark, restore_table, RAW_TABLE_SCHEMAS)


def _percent_decode(encoded_path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def source_file_name() -> Column:
    """Derive the original `file_name` from `file_path`, for both restored and directly delivered files."""
    path = col("file_path")
    # A restored name is escaped twice, as a partition value and as part of a URL.
    restored_name = _percent_decode(
        regexp_extract(path, r"/delivery=-?\d+-([^/]*)(/[^/]+|\.\w{12}\.txt)$", 1)
    )
    encoded_name = when(path.contains("/delivery="), restored_name).otherwise(
        substring_index(path, "/", -1)
    )
    return _percent_decode(encoded_name).alias("file_name")
