"""Ad-hoc SQL executes only read-only queries. The malicious statements are synthetic test inputs."""

import json
from datetime import timedelta

import pytest

from tests.support import (
    connect_duckdb,
    customer,
    snapshot_files,
    create_df,
    order,
    collect_sorted_rows,
    write_shop,
)
from tillmart.adhoc.answers import execute_request, execute_requests
from tillmart.adhoc.guard import NotReadOnlyError, ReadOnlySql
from tillmart.adhoc.guide import format_guide
from tillmart.adhoc.jobs import adhoc_sql_requests, assistant_table_guide
from tillmart.plans.expected_sql import (
    MONTHLY_TREND,
    REVENUE_BY_PRODUCT,
    REVENUE_BY_REGION,
)
from tillmart.schemas import SQL_REQUESTS_SCHEMA

QUERIES = [
    "select status, count(*) AS n from sales_raw.orders group by status;",
    "/* first; */ SELECT order_id, order_date FROM sales_raw.orders -- last",
    "WITH m AS (SELECT * FROM sales_processed.monthly_trend) SELECT month FROM m WHERE month IS NULL",
    "SELECT name FROM sales_raw.customers WHERE name = '; DROP TABLE sales_raw.customers --'",
    "(SELECT region FROM sales_raw.customers) EXCEPT (SELECT region FROM sales_processed.revenue_by_region)",
    "SELECT '{braces} ${and} :markers?' AS text",
    "-- one\n/* two /* nested */ */ /* three */ SELECT 1 AS one FROM sales_raw.orders LIMIT 100",
]
REJECTED_QUERIES = [
    "",
    "-- nothing but a comment",
    "Which region sold most?",
    "DROP TABLE sales_processed.monthly_trend",
    "SELECT 1; DROP TABLE sales_processed.monthly_trend",
    "SELECT 1) q; DROP TABLE sales_processed.monthly_trend; --",
    "INSERT OVERWRITE sales_processed.monthly_trend SELECT 'x', 1, 1",
    "WITH m AS (SELECT 'x', 1, 1) INSERT INTO sales_processed.monthly_trend SELECT * FROM m",
    "FROM sales_raw.orders INSERT INTO sales_processed.monthly_trend SELECT 'x', 1, 1",
    "EXECUTE IMMEDIATE 'DROP TABLE sales_processed.monthly_trend'",
    "BEGIN DROP TABLE sales_processed.monthly_trend; END",
    "CREATE TABLE sales_processed.copy AS SELECT 1",
    "CACHE TABLE sales_raw.orders",
    "SET spark.sql.ansi.enabled = false",
    "SHOW TABLES",
    "RESET",
    "TABLE sales_raw.orders",
    "/**/" * 500 + "DROP TABLE sales_raw.orders /* /* */ SELECT */",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.name')",
    "SELECT (SELECT try_reflect('java.lang.System', 'getProperty', status) FROM sales_raw.orders LIMIT 1)",
    "SELECT TRANSFORM(status) USING 'cat' FROM sales_raw.orders",
    "SELECT * FROM payroll.salaries",
    "SELECT 1 WHERE EXISTS (SELECT * FROM IDENTIFIER('payroll' || '.salaries'))",
]
FAILING_QUERIES = [
    "SELECT * FROM sales_raw.refunds",
    "SELECT * FROM text.`/etc/hostname`",
    "SELECT CAST(order_id AS INT) FROM sales_raw.orders",
    "SELECT CAST(IF(id < 5000, '1', 'late') AS INT) FROM range(0, 6000, 1, 1)",
]


@pytest.fixture(scope="module")
def processed(tmp_path_factory):
    return tmp_path_factory.mktemp("processed")


@pytest.fixture(scope="module")
def guide(spark, awkward_dir, processed):
    """Publish the edge-case dataset alongside a view that analysts must not access, and return the table guide."""
    spark.sql("CREATE NAMESPACE IF NOT EXISTS payroll")
    spark.sql("CREATE OR REPLACE VIEW payroll.salaries AS SELECT 1 AS amount")
    return assistant_table_guide(spark, awkward_dir, str(processed))


@pytest.fixture(scope="module")
def sql(spark, guide):
    return ReadOnlySql(spark)


def connect_duckdb_with_published_tables(data_dir):
    connection = connect_duckdb(data_dir)
    marts = {
        "revenue_by_region": REVENUE_BY_REGION,
        "revenue_by_product": REVENUE_BY_PRODUCT,
    }
    table_queries = {
        f"sales_raw.{name}": f"FROM main.raw_{name}"
        for name in ("orders", "customers", "products")
    } | {
        f"{namespace}.{name}": query
        for namespace in ("sales_processed", "sales_published")
        for name, query in (marts | {"monthly_trend": MONTHLY_TREND}).items()
    }
    for name, query in table_queries.items():
        connection.execute(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
        connection.execute(f"CREATE TABLE {name} AS {query}")
    return connection


def assert_response_matches(response, expected):
    assert (response.outcome, response.error_message) == ("ok", None)
    assert (response.row_count, response.column_names) == (
        expected.num_rows,
        ",".join(expected.column_names),
    )
    assert response.truncated == (expected.num_rows > 100)
    assert [list(row) for row in json.loads(response.rows_json)] == [
        expected.column_names
    ] * min(expected.num_rows, 100)


@pytest.mark.parametrize("text", REJECTED_QUERIES, ids=lambda text: text[:40])
def test_rejects_all_but_read_only_queries_on_sales_tables(sql, text):
    with pytest.raises(NotReadOnlyError):
        sql.query(text)


def test_every_request_gets_a_response_without_modifying_tables(
    spark, sql, awkward_dir, processed
):
    def snapshot_state():
        return (
            snapshot_files(processed),
            snapshot_files(awkward_dir),
            spark.sql("SHOW TABLES IN sales_processed").collect(),
        )

    initial_state = snapshot_state()
    queries = [*REJECTED_QUERIES, *FAILING_QUERIES, *QUERIES]
    responses = sorted(
        execute_requests(
            create_df(spark, enumerate(queries), SQL_REQUESTS_SCHEMA)
        ).collect()
    )
    connection = connect_duckdb_with_published_tables(awkward_dir)
    for query, response in zip(queries, responses, strict=True):
        if query in QUERIES:
            assert_response_matches(response, connection.sql(query).to_arrow_table())
        else:
            assert (
                response[1:6] == ("error", None, None, None, None)
                and response.error_message
            ), query
    assert snapshot_state() == initial_state


def test_response_preserves_row_order_nulls_and_duplicate_column_names(sql):
    response = execute_request(
        sql,
        "SELECT id, NULL AS `a.b`, DATE '2024-01-05' AS day, id FROM range(3) ORDER BY 1 DESC",
        2,
    )
    assert (response.row_count, response.column_names, response.truncated) == (
        3,
        "id,a.b,day,id",
        True,
    )
    assert json.loads(response.rows_json) == [
        {"id": row_id, "a.b": None, "day": "2024-01-05"} for row_id in (2, 1)
    ]


def test_query_is_cancelled_on_timeout_and_next_query_succeeds(sql):
    slow_query = "SELECT max(xxhash64(id)) FROM range(0, 1000000000000000, 1, 1)"
    assert (
        "cancelled"
        in execute_request(
            sql, slow_query, time_limit=timedelta(seconds=0.5)
        ).error_message
    )
    assert execute_request(sql, "SELECT 1").outcome == "ok"


def test_accepts_backtick_quoted_table_paths_when_enabled(spark, guide):
    sql = ReadOnlySql(spark, ["sales_raw"])
    query = "SELECT o.status FROM `my-shop.sales_raw.orders` AS o LIMIT 1"
    assert execute_request(sql, query).outcome == "error"
    sql.accept_paths_under("my-shop")
    assert execute_request(sql, query).row_count == 1


def test_guide_matches_table_statistics_and_excludes_pii(guide, awkward_dir):
    connection = connect_duckdb_with_published_tables(awkward_dir)
    profiles = guide.collect()
    assert len(profiles) == 28
    for profile in profiles:
        values = [
            value
            for (value,) in connection.sql(
                f"SELECT {profile.column_name} FROM {profile.table_name}"
            ).fetchall()
        ]
        non_null_values = [value for value in values if value is not None]
        assert (profile.row_count, profile.null_count) == (
            len(values),
            len(values) - len(non_null_values),
        )
        if profile.data_type != "string" or profile.column_name == "month":
            assert (profile.lowest, profile.highest) == (
                str(min(non_null_values)),
                str(max(non_null_values)),
            )
        if profile.column_name in ("status", "region", "product_name", "category"):
            common_values = json.loads(profile.common_values)
            assert set(common_values) <= set(non_null_values) and len(
                common_values
            ) + profile.unlisted_values == len(set(non_null_values))
            if profile.table_name.startswith("sales_raw"):
                expected_values = [
                    value
                    for value in sorted(set(non_null_values))
                    if non_null_values.count(value) >= len(values) / 100
                ]
                assert common_values == sorted(
                    expected_values, key=non_null_values.count, reverse=True
                )
    guide_text = format_guide(guide)
    assert (
        'mostly ["completed"' in guide_text
        and "@" not in guide_text
        and "Ada" not in guide_text
    )


def test_stored_request_responses_match_duckdb(spark, sample_dir):
    connection = connect_duckdb_with_published_tables(sample_dir)
    queries_by_id = dict(connection.sql("FROM sql_requests").fetchall())
    responses = adhoc_sql_requests(spark, sample_dir).collect()
    assert sorted(response.request_id for response in responses) == sorted(
        queries_by_id
    )
    successful_offsets = {
        response.request_id - min(queries_by_id)
        for response in responses
        if response.outcome == "ok"
    }
    assert (
        successful_offsets == {1, 2, 3, 4, 5, 10, 14, 16, 20, 23, 24, 25, 27}
        and len(responses) == 28
    )
    for response in responses:
        if response.outcome == "ok":
            assert_response_matches(
                response,
                connection.sql(queries_by_id[response.request_id]).to_arrow_table(),
            )


def test_mart_common_values_are_weighted_by_order_count(spark, tmp_path):
    # The synthetic email address is in the region column, as if a comma in the name had shifted the fields.
    order_counts = {"North": 30, "South": 50, "sam@shop.example": 40, "Nort": 1}
    orders = [
        order(customer=region)
        for region, count in order_counts.items()
        for _ in range(count)
    ]
    data_dir = write_shop(
        tmp_path,
        raw_orders=orders,
        raw_customers=[customer(region, region) for region in order_counts],
    )
    region_profiles_df = assistant_table_guide(spark, data_dir).filter(
        "column_name = 'region'"
    )
    assert collect_sorted_rows(
        region_profiles_df.select("table_name", "common_values", "unlisted_values")
    ) == [
        ("sales_published.revenue_by_region", '["South","North"]', 2),
        ("sales_raw.customers", '["Nort","North","South"]', 1),
    ]
