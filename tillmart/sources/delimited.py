"""Parsing for the shop's CSV dialect, shared by folders, catalog tables, streams and archived lines.

The first line of every file is always skipped, as are lines containing only spaces.
Lines are split on every comma. Missing fields, empty fields and \\N are null, extra fields are
dropped, and a malformed number or date becomes null without affecting the rest of the row.

All readers load lines as text and cast them with the same expressions. Spark's CSV parser would
accept `5d` as a price and fail on a line with too many fields.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lower, trim
from pyspark.sql.types import StructField, StructType

from tillmart.schemas import RAW_NAMESPACE, RAW_TABLE_SCHEMAS
from tillmart.storage import catalog
from tillmart.storage.files import join_path, configure_listing_parallelism

NULL_MARKER = "\\N"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "double": r" *[+-]?(\d++\.?\d*|\.\d+) *",
    "date": r"\d{4}-\d\d-\d\d",
}

_LINE_SCHEMA = StructType().add("line", "string")
_TEXT_OPTIONS = {"recursiveFileLookup": "true"}
# Lines never contain a carriage return, so these options make the CSV source skip headers without splitting fields.
_CSV_OPTIONS = _TEXT_OPTIONS | {"header": "true", "sep": "\r\r", "quote": "\r"}

# Only the CSV source detects the start of a file, but it skips lines made up of spaces and control characters,
# even when looking for the header. A second scan, which does no parsing and shuffles one row per split,
# recovers those lines, as well as the data line consumed as the header when the first line is blank.
_DATA_LINES_SQL = r"""
SELECT _metadata.file_path, line FROM {csv}
UNION ALL
SELECT file_path, line FROM (
    SELECT file_path, file_block_start, MIN(position) AS first_position,
           COLLECT_LIST((position, line)) FILTER (WHERE NOT is_visible AND TRIM(line) <> '') AS passed_over,
           MIN((position, line)) FILTER (WHERE is_visible AND file_block_start = 0) AS taken_as_header
    FROM (
        SELECT _metadata.file_path, _metadata.file_block_start, MONOTONICALLY_INCREASING_ID() AS position,
               line, line RLIKE r'[^\x00-\x20]' AS is_visible
        FROM {text}
    )
    GROUP BY file_path, file_block_start
) LATERAL VIEW INLINE(ARRAY_APPEND(passed_over, taken_as_header)) AS position, line
WHERE line IS NOT NULL AND (file_block_start > 0 OR position > first_position)
"""

_QUOTED_FIELDS_SQL = r"""TRANSFORM(
    REGEXP_EXTRACT_ALL(line || ',', '("(?:[^"]++|"")*+"(?=,)|[^,]*),'),
    field -> IF(field LIKE '"%"', REPLACE(SUBSTR(field, 2, LENGTH(field) - 2), '""', '"'), field)
)"""


def _build_split_expr(schema: StructType, quoted: bool = False) -> str:
    """Build the SQL that splits `line`. Using a generator evaluates it once per line, regardless of downstream filters."""
    split_expr = (
        _QUOTED_FIELDS_SQL if quoted else f"SPLIT(line, ',', {len(schema) + 1})"
    )
    return f"EXPLODE(ARRAY({split_expr})) AS fields"


def _build_cast_expr(position: int, field: StructField) -> str:
    raw_expr = f"GET(fields, {position})"
    sql_type = field.dataType.simpleString()
    if sql_type == "string":
        return f"IF({raw_expr} IN ('', r'{NULL_MARKER}'), NULL, {raw_expr}) AS {field.name}"
    return rf"IF({raw_expr} RLIKE r'^{_TYPE_PATTERNS[sql_type]}\z', TRY_CAST({raw_expr} AS {sql_type}), NULL) AS {field.name}"


def _build_column_exprs(schema: StructType) -> list[str]:
    return [_build_cast_expr(position, field) for position, field in enumerate(schema)]


def parse_lines(
    lines: DataFrame, schema: StructType, quoted: bool = False
) -> DataFrame:
    """Parse each `line`, adding typed columns and a raw `fields` array that retains any data beyond the schema.

    Quotes are treated as literal characters unless `quoted` is set. In that case a field may be enclosed
    in double quotes, inside which commas are literal and a quote is escaped by doubling it.
    """
    return lines.selectExpr("*", _build_split_expr(schema, quoted)).selectExpr(
        "*", *_build_column_exprs(schema)
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, quoted: bool = False
) -> DataFrame:
    """Read the given files, or all files under the given folders, with `file_path` as the first column."""
    configure_listing_parallelism(spark)
    sources = {
        file_format: spark.read.load(
            list(paths), file_format, _LINE_SCHEMA, **options
        ).select("line", "_metadata")
        for file_format, options in (("csv", _CSV_OPTIONS), ("text", _TEXT_OPTIONS))
    }
    return parse_lines(spark.sql(_DATA_LINES_SQL, **sources), schema, quoted).select(
        "file_path", *schema.names
    )


def read_folder(
    spark: SparkSession, folder: str, schema: StructType, quoted: bool = False
) -> DataFrame:
    """Read all files under `folder` into typed rows."""
    return read_files(spark, [folder], schema, quoted).drop("file_path")


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the path of each file under `folder` once, regardless of file age. See `read_batch_files`."""
    configure_listing_parallelism(spark)
    reader = spark.readStream.format("binaryFile").options(
        **_TEXT_OPTIONS, maxFileAge="36500d"
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        .schema(schema)
        .load(folder)
        .select("path")
    )


def read_batch_files(batch: DataFrame, schema: StructType) -> DataFrame:
    """Read the files listed in one micro-batch of `read_folder_stream`, using `read_files`."""
    escaped_paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", row.path) for row in batch.collect()
    ]
    return read_files(batch.sparkSession, escaped_paths, schema)


def register_raw_table(
    spark: SparkSession, table: str, raw_location: str, namespace: str = RAW_NAMESPACE
) -> str:
    """Register `<namespace>.<table>` over the CSV folder `<raw_location>/<table>` and return its qualified name.

    It is a typed view over two external tables of raw lines, `<table>_csv` and `<table>_text`.
    """
    configure_listing_parallelism(spark)
    name = f"{namespace}.{table}"
    schema = RAW_TABLE_SCHEMAS[table]
    for file_format, options in (("csv", _CSV_OPTIONS), ("text", _TEXT_OPTIONS)):
        catalog.register_external_table(
            spark,
            f"{name}_{file_format}",
            join_path(raw_location, table),
            _LINE_SCHEMA,
            file_format,
            options,
        )
    lines_sql = _DATA_LINES_SQL.format(csv=f"{name}_csv", text=f"{name}_text")
    fields_sql = f"SELECT {_build_split_expr(schema)} FROM ({lines_sql})"
    catalog.register_view(
        spark,
        name,
        f"SELECT {', '.join(_build_column_exprs(schema))} FROM ({fields_sql})",
    )
    return name


def build_header_line(schema: StructType) -> str:
    """Return the expected CSV header for `schema`."""
    return ",".join(schema.names)


def is_header(line: Column, schema: StructType) -> Column:
    """Check whether a line matches the expected header, ignoring case and a leading byte order mark."""
    return lower(line).isin(
        build_header_line(schema), BYTE_ORDER_MARK + build_header_line(schema)
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""
