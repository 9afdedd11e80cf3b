"""Test helpers for building small shop datasets and comparing Spark results against DuckDB."""

import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmart import schemas
from tillmart.operators.skew import HOT_KEY_ROWS_SETTING

TABLES = {
    "raw_orders": schemas.ORDERS_SCHEMA,
    "raw_customers": schemas.CUSTOMERS_SCHEMA,
    "raw_products": schemas.PRODUCTS_SCHEMA,
    "order_updates": schemas.ORDER_UPDATES_SCHEMA,
    "customer_updates": schemas.CUSTOMER_UPDATES_SCHEMA,
    "order_file_lines": schemas.FILE_LINES_SCHEMA,
    "customer_file_lines": schemas.FILE_LINES_SCHEMA,
    "product_file_lines": schemas.FILE_LINES_SCHEMA,
    "sql_requests": schemas.SQL_REQUESTS_SCHEMA,
    "depot_orders": schemas.DEPOT_ORDERS_SCHEMA,
    "depot_stock": schemas.DEPOT_STOCK_SCHEMA,
}

# Simulate large data: disable automatic broadcast joins and partition coalescing, and lower the hot-key
# threshold. The time zone is far from UTC to check that no result depends on it.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    HOT_KEY_ROWS_SETTING: "25",
}

FEED_START = datetime(2025, 7, 1, tzinfo=timezone.utc)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def order(
    order_id="o1",
    customer="c1",
    product="p1",
    quantity=1,
    price=1.0,
    day=date(2024, 1, 5),
    status="completed",
):
    return (order_id, customer, product, quantity, price, day, status)


def customer(customer_id="c1", region="North", email=None):
    return (customer_id, None, email, region, date(2023, 1, 1))


def product(product_id="p1", name="Mouse", price=1.0, category="Electronics"):
    return (product_id, name, price, category)


def update(update_id, offset_hours, row, delay_hours=0):
    """Build a change feed row for a change made `offset_hours` hours after `FEED_START`."""
    changed_at = FEED_START + timedelta(hours=offset_hours)
    return (update_id, changed_at, changed_at + timedelta(hours=delay_hours), *row)


def file_lines(name, lines, landed_at=FEED_START, first_number=1):
    return [
        (name, line_number, text, landed_at)
        for line_number, text in enumerate(lines, first_number)
    ]


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker for every job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def write_csv(raw_location, table, name, *lines):
    """Write a CSV file with a header and the given lines to the table's raw directory."""
    table_dir = Path(raw_location) / table
    table_dir.mkdir(parents=True, exist_ok=True)
    (table_dir / name).write_text(
        "\n".join([",".join(schemas.RAW_TABLE_SCHEMAS[table].names), *lines]),
        encoding="utf-8",
    )
    return str(table_dir)


def write_shop(folder, **rows_by_table):
    """Write each table as up to three Parquet files. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        rows = rows_by_table.get(name, [])
        table_path = Path(folder) / f"{name}.parquet"
        table_path.mkdir(parents=True)
        num_parts = 3 if len(rows) >= 3 else 1
        for part in range(num_parts):
            pq.write_table(
                _to_arrow_table(rows[part::num_parts], schema),
                table_path / f"part-{part}.parquet",
            )
    return str(folder)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        table_path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(name)
    return connection


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as tuples, sorted deterministically by value."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    indices_floats_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    return sorted(
        rows,
        key=lambda row: [(row[i] is not None, row[i]) for i in indices_floats_last],
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7)
    return left == right


def _normalise_schema(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def assert_matches_sql(result_df, query, data_dir):
    """Assert that column names, types and rows match a DuckDB query over the same data directory."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert _normalise_schema(actual) == _normalise_schema(
        expected
    ), f"{_normalise_schema(actual)} != {_normalise_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action):
    """Run `action` and return Spark's metrics for each stage it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def get_max_stage_tasks(spark, action):
    """Run `action` with Spark's default file listing settings and return the highest task count of any stage."""
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    spark.conf.unset(f"{conf_prefix}.parallelism")
    with session_settings(
        spark,
        {f"{conf_prefix}.threshold": "32", "spark.sql.files.minPartitionNum": "2"},
    ):
        return max(stage.numTasks() for stage in collect_stage_metrics(spark, action))


def get_parallel_listing_file_count(spark):
    """Return a file count that triggers a parallel listing job and exceeds Spark's core count."""
    return 33 + spark.sparkContext.defaultParallelism


def snapshot_files(folder):
    """Return the contents of every file under `folder`, for checking that a job did not modify them."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def fail_once_after(monkeypatch, target, method_name, calls=1):
    """Simulate a process crash by patching a method to raise once, right after call number `calls` completes."""
    original = getattr(target, method_name)
    counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise InterruptedError("stopped by the test")
        return result

    monkeypatch.setattr(target, method_name, failing_wrapper)
