"""Execute an assistant's SQL requests, returning a result preview and row count, or an error response."""

from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import timedelta

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64
from pyspark.sql.types import NumericType

from tillmart.adhoc.guard import ReadOnlySql
from tillmart.concurrency import map_concurrently

MAX_RESULT_ROWS = 100

_RESPONSE_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "outcome": pa.string(),
        "row_count": pa.int64(),
        "column_names": pa.string(),
        "rows_json": pa.string(),
        "truncated": pa.bool_(),
        "error_message": pa.string(),
    }
)


@dataclass(frozen=True)
class QueryResponse:
    """Response to a SQL request. Outcome 'ok' sets every field except `error_message`; 'error' sets only that field."""

    outcome: str
    row_count: int | None = None
    column_names: str | None = None
    rows_json: str | None = None
    truncated: bool | None = None
    error_message: str | None = None


def _count_with_full_evaluation(df: DataFrame) -> int:
    """Count rows while evaluating every column; a plain count would prune columns and miss failing casts."""
    hashable_columns = [
        (
            col(field.name)
            if isinstance(field.dataType, NumericType)
            else col(field.name).cast("string")
        )
        for field in df.schema
    ]
    return df.agg(count("*"), F.max(xxhash64(*hashable_columns))).first()[0]


def _collect_response(df: DataFrame, max_rows: int) -> QueryResponse:
    column_names = df.columns
    positional_df = df.toDF(*(f"c{position}" for position in range(len(column_names))))
    record = struct(
        *(
            col(column).alias(name)
            for column, name in zip(positional_df.columns, column_names)
        )
    )
    preview_rows = positional_df.select(
        to_json(record, {"ignoreNullFields": "false"})
    ).take(max_rows + 1)
    truncated = len(preview_rows) > max_rows
    return QueryResponse(
        outcome="ok",
        row_count=(
            _count_with_full_evaluation(positional_df)
            if truncated
            else len(preview_rows)
        ),
        column_names=",".join(column_names),
        rows_json="[" + ",".join(row[0] for row in preview_rows[:max_rows]) + "]",
        truncated=truncated,
    )


def _format_error(error: Exception) -> str:
    """Return the error message without the JVM stack trace."""
    message = (
        str(error.java_exception.getMessage())
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("JVM stacktrace:")[0].strip() or type(error).__name__


def execute_request(
    sql: ReadOnlySql,
    sql_text: str,
    max_rows: int = MAX_RESULT_ROWS,
    time_limit: timedelta | None = None,
) -> QueryResponse:
    """Run one request to completion and return at most `max_rows` rows. Errors are returned, not raised."""
    try:
        with nullcontext() if time_limit is None else sql.time_limit(time_limit):
            return _collect_response(sql.query(sql_text), max_rows)
    except Exception as error:
        return QueryResponse("error", error_message=_format_error(error))


def execute_requests(
    requests: DataFrame,
    max_rows: int = MAX_RESULT_ROWS,
    time_limit: timedelta | None = None,
) -> DataFrame:
    """Execute the (`request_id`, `sql_text`) requests concurrently, each as its own Spark job."""
    spark = requests.sparkSession
    sql = ReadOnlySql(spark)

    def handle_request(request: Row) -> dict:
        return {
            "request_id": request.request_id,
            **asdict(execute_request(sql, request.sql_text, max_rows, time_limit)),
        }

    responses = map_concurrently(spark, handle_request, requests.toLocalIterator())
    return spark.createDataFrame(pa.Table.from_pylist(responses, _RESPONSE_SCHEMA))
