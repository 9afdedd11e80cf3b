"""Check that each estimate is within its error bound of the exact result, on three datasets."""

import math

import pytest

from tests.support import (
    connect_duckdb,
    order,
    collect_sorted_rows,
    session_settings,
    write_shop,
)
from tillmart.estimates import jobs
from tillmart.estimates.sampling import draw_sample
from tillmart.quality.expected_sql import COLUMN_PROFILES
from tillmart.sources.tables import ShopTables
from tillmart.sql_fragments import MONTH, PURCHASES, COMPLETED_ORDERS


def index_by_key(rows, num_key_cols):
    return {tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in rows}


def query_exact_results(data_dir, query, num_key_cols):
    return index_by_key(connect_duckdb(data_dir).sql(query).fetchall(), num_key_cols)


def assert_distinct_counts_are_close(estimated, expected):
    assert estimated.keys() == expected.keys()
    for key, (*counts, distinct_count) in expected.items():
        assert estimated[key] == (
            *counts,
            pytest.approx(distinct_count, rel=0.05, abs=min(distinct_count, 2)),
        ), key


def test_approx_active_customers_and_cube_totals_are_within_tolerance(spark, data_dir):
    query = f"""
        SELECT product_id, {MONTH} AS month, count(*) AS n, count(DISTINCT customer_id) FROM {PURCHASES}
        WHERE product_id IS NOT NULL GROUP BY CUBE (product_id, month) HAVING n > 0
    """
    estimated = index_by_key(jobs.approx_active_customers(spark, data_dir).collect(), 2)
    assert_distinct_counts_are_close(estimated, query_exact_results(data_dir, query, 2))


def test_approx_distinct_counts_per_column_are_within_tolerance(spark, data_dir):
    query = f"SELECT table_name, column_name, row_count, null_count, distinct_count FROM ({COLUMN_PROFILES})"
    estimated = index_by_key(jobs.approx_profile_tables(spark, data_dir).collect(), 2)
    assert_distinct_counts_are_close(estimated, query_exact_results(data_dir, query, 2))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""
        SELECT {MONTH}, list_sort(list(quantity * unit_price)) FROM {COMPLETED_ORDERS}
        WHERE quantity * unit_price IS NOT NULL GROUP BY ALL
    """
    exact_by_month = query_exact_results(data_dir, query, 1)
    estimated = index_by_key(
        jobs.approx_order_value_quantiles(spark, data_dir).collect(), 1
    )
    assert estimated.keys() == exact_by_month.keys()
    for month, (values,) in exact_by_month.items():
        row_count, *quantiles = estimated[month]
        assert row_count == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            lower_index = math.floor((probability - 0.001) * row_count) - 1
            upper_index = math.ceil((probability + 0.001) * row_count)
            assert (
                values[max(lower_index, 0)]
                <= quantile
                <= values[min(upper_index, row_count - 1)]
            )


def test_finds_all_heavy_hitters_with_exact_counts(spark, data_dir):
    query = """
        SELECT name, value, count(*) AS n, (SELECT count(*) FROM raw_orders) AS total
        FROM (UNPIVOT raw_orders ON customer_id, product_id) GROUP BY name, value HAVING 200 * n >= total
    """
    assert index_by_key(
        jobs.approx_heavy_keys(spark, data_dir).collect(), 2
    ) == query_exact_results(data_dir, query, 2)


def test_sampled_revenue_is_within_four_standard_errors(spark, data_dir):
    query = f"""
        SELECT {MONTH}, count(*), sum(value), sqrt(9 * sum(value * value))
        FROM (SELECT *, coalesce(quantity * unit_price, 0) AS value FROM {COMPLETED_ORDERS}) GROUP BY ALL
    """
    exact_by_month = query_exact_results(data_dir, query, 1)
    estimated = {
        (row.month,): row
        for row in jobs.sampled_revenue_estimate(spark, data_dir).collect()
    }
    assert {key: row.completed_rows for key, row in estimated.items()} == {
        key: row[0] for key, row in exact_by_month.items()
    }
    out_of_bounds = [
        abs(estimated[key].estimated_revenue - total) > 4 * std_error
        for key, (_, total, std_error) in exact_by_month.items()
    ]
    assert sum(out_of_bounds) <= len(exact_by_month) / 10


def test_sampling_is_deterministic_and_draws_duplicate_rows_independently(
    spark, tmp_path
):
    tables = ShopTables(
        spark,
        write_shop(tmp_path, raw_orders=[order(f"o{n % 4}") for n in range(8000)]),
    )
    sample_counts = collect_sorted_rows(
        draw_sample(tables.orders, 0.1, seed=1).groupBy("order_id", "weight").count()
    )
    assert [
        (weight, 150 < row_count < 250) for _, weight, row_count in sample_counts
    ] == [(10.0, True)] * 4
    assert (
        collect_sorted_rows(
            draw_sample(tables.orders, 0.1, seed=2)
            .groupBy("order_id", "weight")
            .count()
        )
        != sample_counts
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert (
            collect_sorted_rows(
                draw_sample(tables.orders, 0.1, seed=1)
                .groupBy("order_id", "weight")
                .count()
            )
            == sample_counts
        )
