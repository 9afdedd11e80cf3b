"""Entry points for report jobs that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.marts import PRODUCT_MART, REGION_MART
from tillmart.reports import (
    cube,
    customers,
    orders,
    products,
    retention,
    revenue,
    stock,
    trends,
)
from tillmart.sources.tables import ShopTables
from tillmart.storage.scratch import new_scratch_path
from tillmart.storage.tables import replace_processed_table

START_DATE = date(2024, 1, 1)
END_DATE = date(2025, 6, 30)
REPORT_DATE = date(2025, 7, 1)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs across all completed orders."""
    return revenue.compute_sales_kpis(ShopTables(spark, data_dir).orders)


def top_products(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top products by completed revenue."""
    tables = ShopTables(spark, data_dir)
    return revenue.get_top_products(
        PRODUCT_MART.build(tables.orders, products=tables.products), places
    )


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's revenue rank and share of completed revenue and orders."""
    tables = ShopTables(spark, data_dir)
    return revenue.compute_region_shares(
        REGION_MART.build(tables.orders, customers=tables.customers)
    )


def top_products_per_region(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top products by revenue for each region and month."""
    tables = ShopTables(spark, data_dir)
    return revenue.get_top_products_per_region(tables.orders, tables.customers, places)


def revenue_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the revenue cube table with all subtotals by region, category and month."""
    tables = ShopTables(spark, data_dir)
    subtotals = cube.revenue_subtotals(tables.orders, tables.customers, tables.products)
    return replace_processed_table(
        subtotals, "revenue_cube", output_dir or new_scratch_path(spark)
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles per region."""
    tables = ShopTables(spark, data_dir)
    return revenue.compute_order_value_percentiles(tables.orders, tables.customers)


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in completed revenue."""
    return trends.compute_month_over_month_revenue(ShopTables(spark, data_dir).orders)


def region_ytd_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and year-over-year growth per region."""
    tables = ShopTables(spark, data_dir)
    return trends.compute_year_to_date_revenue(tables.orders, tables.customers)


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per product with trailing 7-day and 28-day totals."""
    return trends.compute_rolling_product_revenue(ShopTables(spark, data_dir).orders)


def daily_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = START_DATE,
    last_day: date = END_DATE,
) -> DataFrame:
    """Detect anomalies in each region's daily revenue relative to its day-of-week baseline."""
    tables = ShopTables(spark, data_dir)
    return trends.detect_revenue_anomalies(
        tables.orders, tables.customers, first_day, last_day
    )


def revenue_change_drivers(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the region and category segments with the largest absolute revenue change each month."""
    tables = ShopTables(spark, data_dir)
    return trends.get_top_movers(
        tables.orders, tables.customers, tables.products, places
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's monthly revenue change into volume and price effects."""
    return trends.compute_price_volume_effects(ShopTables(spark, data_dir).orders)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts, units and value by order status."""
    return orders.summarize_by_status(ShopTables(spark, data_dir).orders)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with customer and product attributes."""
    tables = ShopTables(spark, data_dir)
    return orders.join_dimensions(tables.orders, tables.customers, tables.products)


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate and cancelled order value by region and product category."""
    tables = ShopTables(spark, data_dir)
    return orders.compute_cancellation_rates(
        tables.orders, tables.customers, tables.products
    )


def pending_backlog_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarize the age and value of pending orders per region."""
    tables = ShopTables(spark, data_dir)
    return orders.compute_backlog_aging(tables.orders, tables.customers, report_date)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and completed revenue per customer, including customers with no orders."""
    tables = ShopTables(spark, data_dir)
    return customers.account_summaries(tables.customers, tables.orders)


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by revenue and add their cumulative revenue share and Pareto tier."""
    return customers.revenue_concentration(ShopTables(spark, data_dir).orders)


def customer_rfm(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(ShopTables(spark, data_dir).orders, report_date)


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's completed orders by date and compute cumulative spend."""
    return customers.running_spend(ShopTables(spark, data_dir).orders)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that purchases in each month since signup."""
    tables = ShopTables(spark, data_dir)
    return retention.compute_cohort_retention(tables.customers, tables.orders)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly buyers and revenue by new, retained and reactivated customers."""
    return retention.classify_monthly_buyers(ShopTables(spark, data_dir).orders)


def repurchase_gaps(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute purchase intervals per customer and flag customers who are overdue for a purchase."""
    return retention.compute_purchase_intervals(
        ShopTables(spark, data_dir).orders, report_date
    )


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and time from signup to first completed order."""
    tables = ShopTables(spark, data_dir)
    return retention.compute_signup_conversion(tables.customers, tables.orders)


def rolling_active_buyers(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute exact distinct buyer counts per day and over trailing 7-day and 28-day windows."""
    return retention.count_active_buyers(
        ShopTables(spark, data_dir).orders, first_day, last_day
    )


def second_purchase_curve(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate time to second purchase, accounting for right-censoring at the report date."""
    return retention.compute_second_purchase_curves(
        ShopTables(spark, data_dir).orders, report_date
    )


def product_demand_classes(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Classify products by revenue tier and weekly demand variability."""
    return products.classify_demand(
        ShopTables(spark, data_dir).orders, first_day, last_day
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's constant-price periods, showing promotions and price changes."""
    return products.build_price_history(ShopTables(spark, data_dir).orders)


def product_sales_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    least_expected: float = 7.0,
) -> DataFrame:
    """Find suspected stockouts: sales gaps in which at least `least_expected` orders were expected."""
    return products.find_sales_gaps(
        ShopTables(spark, data_dir).orders, first_day, last_day, least_expected
    )


def stockout_lost_revenue(
    spark: SparkSession, data_dir: str, usual_days: int = 28
) -> DataFrame:
    """Find stockouts in the depot's inventory snapshots and estimate the lost revenue for each."""
    tables = ShopTables(spark, data_dir)
    return stock.find_stockouts(tables.depot_stock, tables.depot_orders, usual_days)
