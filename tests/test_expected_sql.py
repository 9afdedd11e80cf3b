"""Compare every job that has an exact result with its DuckDB reference query, on three datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_executed_plan,
    session_settings,
)
from tillmart.adhoc import expected_sql as adhoc_sql
from tillmart.adhoc import jobs as adhoc
from tillmart.changes import expected_sql as changes_sql
from tillmart.changes import jobs as changes
from tillmart.graphs import expected_sql as graphs_sql
from tillmart.graphs import jobs as graphs
from tillmart.ingest import expected_sql as ingest_sql
from tillmart.ingest import jobs as ingest
from tillmart.models import expected_sql as models_sql
from tillmart.models import jobs as models
from tillmart.plans import expected_sql as plans_sql
from tillmart.plans import jobs as plans
from tillmart.quality import expected_sql as quality_sql
from tillmart.quality import jobs as quality
from tillmart.reports import expected_sql as reports_sql
from tillmart.reports import jobs as reports
from tillmart.streaming import expected_sql as streaming_sql
from tillmart.streaming import jobs as streaming

EXPECTED_SQL_BY_JOB = {
    plans.revenue_by_region: plans_sql.REVENUE_BY_REGION,
    plans.revenue_by_product: plans_sql.REVENUE_BY_PRODUCT,
    plans.monthly_trend: plans_sql.MONTHLY_TREND,
    plans.mart_atomic_replace: plans_sql.STACKED_MARTS,
    plans.refresh_marts: plans_sql.MARTS_FROM_FILES,
    plans.refresh_marts_sql_script: plans_sql.MARTS_FROM_FILES,
    plans.refresh_marts_from_new_files: plans_sql.MARTS_FROM_FILES,
    plans.daily_run: plans_sql.PUBLISHED_MART_SUMMARY,
    plans.daily_run_restart: plans_sql.SUMMARY_BEFORE_AND_AFTER_RETRY,
    plans.publish_tables: plans_sql.PUBLISHED_COLUMNS,
    plans.order_facts_by_month: plans_sql.ORDER_FACTS,
    adhoc.adhoc_sql_query: adhoc_sql.LARGE_ORDERS,
    adhoc.assistant_published_marts: adhoc_sql.MARTS_BY_STAGE,
    ingest.ingest_orders_csv: ingest_sql.TYPED_ORDERS,
    ingest.ingest_customers_csv: ingest_sql.TYPED_CUSTOMERS,
    ingest.ingest_products_csv: ingest_sql.TYPED_PRODUCTS,
    ingest.ingest_customers_quoted: ingest_sql.TYPED_CUSTOMERS_QUOTED,
    ingest.ingest_quarantine: ingest_sql.INVALID_ORDER_LINES,
    ingest.file_delivery_audit: ingest_sql.FILE_AUDIT,
    ingest.resent_file_revenue: ingest_sql.REVENUE_OF_RESENT_FILES,
    ingest.late_arrival_report: ingest_sql.ARRIVAL_DELAYS,
    ingest.mart_restatement: ingest_sql.RESTATED_MONTHS,
    reports.sales_totals: reports_sql.SALES_TOTALS,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.region_share: reports_sql.REGION_SHARES,
    reports.top_products_per_region: reports_sql.TOP_PRODUCTS_PER_REGION,
    reports.revenue_cube: reports_sql.REVENUE_CUBE,
    reports.order_value_percentiles: reports_sql.ORDER_VALUE_PERCENTILES,
    reports.revenue_mom: reports_sql.MONTH_OVER_MONTH,
    reports.region_ytd_yoy: reports_sql.REGION_YEAR_TO_DATE,
    reports.daily_revenue_rolling: reports_sql.ROLLING_PRODUCT_REVENUE,
    reports.daily_revenue_anomalies: reports_sql.UNUSUAL_DAYS,
    reports.revenue_change_drivers: reports_sql.LARGEST_MOVERS,
    reports.price_volume_bridge: reports_sql.PRICE_AND_VOLUME_EFFECTS,
    reports.status_breakdown: reports_sql.STATUS_BREAKDOWN,
    reports.order_detail: reports_sql.ORDER_DETAIL,
    reports.cancellation_rates: reports_sql.CANCELLATION_RATES,
    reports.pending_backlog_aging: reports_sql.BACKLOG_BY_AGE,
    reports.customer_summary: reports_sql.ACCOUNT_SUMMARIES,
    reports.customer_pareto: reports_sql.REVENUE_CONCENTRATION,
    reports.customer_rfm: reports_sql.RFM_SCORES,
    reports.customer_running_spend: reports_sql.RUNNING_SPEND,
    reports.signup_cohort_retention: reports_sql.COHORT_RETENTION,
    reports.new_vs_returning: reports_sql.BUYER_TYPES,
    reports.repurchase_gaps: reports_sql.PURCHASE_GAPS,
    reports.signup_conversion: reports_sql.SIGNUP_CONVERSION,
    reports.rolling_active_buyers: reports_sql.ACTIVE_BUYERS,
    reports.second_purchase_curve: reports_sql.SECOND_PURCHASE_CURVES,
    reports.product_demand_classes: reports_sql.DEMAND_CLASSIFICATION,
    reports.product_price_history: reports_sql.PRICE_HISTORY,
    reports.product_sales_gaps: reports_sql.SALES_GAPS,
    reports.stockout_lost_revenue: reports_sql.STOCKOUTS,
    quality.profile_tables: quality_sql.COLUMN_PROFILES,
    quality.column_value_domains: quality_sql.VALUE_DOMAINS,
    quality.check_order_id_unique: quality_sql.REPEATED_ORDER_IDS,
    quality.check_customer_id_unique: quality_sql.REPEATED_CUSTOMER_IDS,
    quality.check_product_id_unique: quality_sql.REPEATED_PRODUCT_IDS,
    quality.check_orphan_customer: quality_sql.ORDERS_WITHOUT_CUSTOMER,
    quality.check_orphan_product: quality_sql.ORDERS_WITHOUT_PRODUCT,
    quality.check_domains: quality_sql.VALUES_OUTSIDE_DOMAINS,
    quality.check_month_format: quality_sql.MALFORMED_MONTHS,
    quality.check_date_range: quality_sql.ORDERS_OUTSIDE_YEAR,
    quality.check_reconcile: quality_sql.MART_RECONCILIATION,
    quality.price_variance: quality_sql.OFF_LIST_PRICES,
    quality.order_outliers: quality_sql.OUTLYING_ORDERS,
    quality.check_double_submissions: quality_sql.DOUBLE_SUBMISSIONS,
    quality.validated_orders: quality_sql.ORDER_VERDICTS,
    quality.mart_fault_impact: quality_sql.REVENUE_WITH_AND_WITHOUT_FAULTS,
    quality.id_repair_candidates: quality_sql.ID_REPAIRS,
    quality.order_mix_drift: quality_sql.MONTHLY_DRIFT,
    changes.orders_upsert: changes_sql.MERGED_ORDERS,
    changes.incremental_marts: changes_sql.MARTS_OF_MERGED_ORDERS,
    changes.customer_history: changes_sql.REGION_HISTORY,
    changes.customer_data_retention: changes_sql.ACCOUNTS_AFTER_ERASURE,
    changes.revenue_by_region_as_of: changes_sql.REVENUE_BY_REGION_AT_ORDER_TIME,
    changes.customer_region_moves: changes_sql.REGION_CHANGES,
    changes.order_status_transitions: changes_sql.STATUS_TRANSITIONS,
    changes.feed_delivery_lag: changes_sql.DELIVERY_LAGS,
    streaming.stream_ingest_orders: streaming_sql.TYPED_ORDERS_BY_FILE,
    streaming.stream_revenue_by_region: plans_sql.REVENUE_BY_REGION,
    streaming.stream_monthly_trend: streaming_sql.MONTHLY_TREND_OF_FEED,
    streaming.stream_hourly_activity: streaming_sql.HOURLY_ACTIVITY,
    streaming.stream_settlement_watch: streaming_sql.SETTLEMENT_OUTCOMES,
    streaming.stream_top_products: streaming_sql.PRODUCT_LEADERBOARD,
    graphs.product_pairs: graphs_sql.PRODUCT_PAIRS,
    graphs.product_centrality: graphs_sql.PRODUCT_PAGERANK,
    graphs.frequent_product_sets: graphs_sql.FREQUENT_PRODUCT_SETS,
    graphs.customer_identity_clusters: graphs_sql.ACCOUNT_CLUSTERS,
    models.price_elasticity: models_sql.PRICE_ELASTICITIES,
}

# These jobs replace raw tables or marts under shared catalog names, so they must run serially.
PUBLISHING_JOBS = {
    *(
        job
        for job in EXPECTED_SQL_BY_JOB
        if job.__module__ in (plans.__name__, adhoc.__name__)
    ),
    ingest.ingest_orders_csv,
    ingest.ingest_customers_csv,
    ingest.ingest_products_csv,
    changes.incremental_marts,
}


def assert_scalable_plan(df):
    """Assert that a result or intermediate table's plan has no cross join, nested loop join or row-wise Python UDF."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(df)
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons for one dataset concurrently, since a single small job leaves most cores idle."""
    dataset_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [case["job"] for case in cases if case["comparisons"] == request.param]

    def check_job(job):
        result_df = job(spark, dataset_dir)
        assert_matches_sql(result_df, EXPECTED_SQL_BY_JOB[job], dataset_dir)
        assert_scalable_plan(result_df)

    def init_writer_with_plan_check(writer, df, original_init=DataFrameWriter.__init__):
        assert_scalable_plan(df)
        original_init(writer, df)

    simulate_large_data = request.param == "awkward"
    with session_settings(
        spark, LARGE_DATA_CONF if simulate_large_data else {}
    ), pytest.MonkeyPatch.context() as patch:
        if simulate_large_data:
            patch.setattr(DataFrameWriter, "__init__", init_writer_with_plan_check)
        serial_pool = ThreadPoolExecutor(1)
        parallel_pool = ThreadPoolExecutor(3)
        yield {
            job: (serial_pool if job in PUBLISHING_JOBS else parallel_pool).submit(
                check_job, job
            )
            for job in jobs
        }
        for pool in (serial_pool, parallel_pool):
            pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_expected_sql(comparisons, job):
    comparisons[job].result()
