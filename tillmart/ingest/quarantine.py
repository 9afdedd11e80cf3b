"""Quarantine order lines that the permissive reader would silently corrupt or drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when

from tillmart.schemas import ORDERS_SCHEMA
from tillmart.sources.archive import mark_first_lines
from tillmart.sources.delimited import NULL_MARKER, is_blank, is_header, parse_lines
from tillmart.storage.generations import Generations

_REJECTION_REASON_BY_FIELD = {
    "quantity": "bad_quantity",
    "unit_price": "bad_price",
    "order_date": "bad_date",
}


def _rejection_reason() -> Column:
    reason = (
        when(col("is_first"), "lost_as_header")
        .when(col("is_header"), "repeated_header")
        .when(size("fields") != len(ORDERS_SCHEMA), "field_count")
    )
    for name, reason_code in _REJECTION_REASON_BY_FIELD.items():
        raw_value = get("fields", ORDERS_SCHEMA.names.index(name))
        reason = reason.when(
            col(name).isNull() & ~raw_value.isin("", NULL_MARKER), reason_code
        )
    return reason


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns, with a `reason` if invalid. Skips blank lines and leading headers."""
    text = col("line_text")
    marked = mark_first_lines(lines).withColumns(
        {"line": text, "is_header": is_header(text, ORDERS_SCHEMA)}
    )
    parsed = parse_lines(
        marked.filter(~is_blank(text) & ~(col("is_first") & col("is_header"))),
        ORDERS_SCHEMA,
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line_text",
        *ORDERS_SCHEMA.names,
        _rejection_reason().alias("reason"),
    )


def quarantine_lines(lines: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed orders and invalid lines verbatim, and return both DataFrames.

    They are the `outcome=sound` and `outcome=quarantine` partitions of one generation, written in a
    single pass and commit, so each classified line ends up in exactly one of them.
    """
    is_valid = col("reason").isNull()
    routed = classify_lines(lines).select(
        when(is_valid, "sound").otherwise("quarantine").alias("outcome"),
        "file_name",
        "line_no",
        when(~is_valid, col("line_text")).alias("line_text"),
        "reason",
        *(when(is_valid, col(name)).alias(name) for name in ORDERS_SCHEMA.names),
    )
    stored = Generations(lines.sparkSession, location).write(
        routed, partition_by=["outcome"]
    )
    return (
        stored.filter(col("outcome") == "sound").select(*ORDERS_SCHEMA.names),
        stored.filter(col("outcome") == "quarantine").select(
            "file_name", "line_no", "line_text", "reason"
        ),
    )
