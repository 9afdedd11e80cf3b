"""Customer purchase summaries, rankings and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    lit,
    when,
    zeroifnull,
)

from tillmart.functions import money
from tillmart.functions.orders import (
    filter_completed,
    is_completed,
    order_cents,
    order_value,
)
from tillmart.operators.dimensions import deduplicate_by_key
from tillmart.operators.ordered import OrderedScan
from tillmart.operators.ranking import with_lower_counts, pareto_tiers
from tillmart.storage.scratch import materialize


def account_summaries(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate order counts and completed revenue per account, including accounts with no orders."""
    accounts = deduplicate_by_key(customers, "customer_id", "name", "region")
    order_metrics = orders.groupBy("customer_id").agg(
        count("order_id").alias("total_orders"),
        count(when(is_completed(), col("order_id"))).alias("completed_orders"),
        money.to_dollars(money.total(when(is_completed(), order_cents()))).alias(
            "completed_revenue"
        ),
        F.max("order_date").alias("last_order_date"),
    )
    zero_filled_cols = {
        name: zeroifnull(name)
        for name in ("total_orders", "completed_orders", "completed_revenue")
    }
    return accounts.join(order_metrics, "customer_id", "left").withColumns(
        zero_filled_cols
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank buyers by descending revenue and add their cumulative revenue share and Pareto tier."""
    buyers = (
        filter_completed(orders, "customer_id")
        .groupBy("customer_id")
        .agg(money.whole_cents(money.total(order_cents())).alias("cents"))
        .filter(col("cents") > 0)
    )
    ranked = pareto_tiers(buyers, "customer_id", "cents")
    return ranked.select(
        "customer_id",
        money.to_dollars("cents").alias("revenue"),
        "place",
        "cumulative_share",
        "tier",
    )


def compute_rfm_metrics(orders: DataFrame, report_date: date) -> DataFrame:
    """Compute each buyer's recency in days, order row count and revenue before the report date."""
    return (
        filter_completed(orders, "customer_id")
        .filter(col("order_date") < report_date)
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_date), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_rows"),
            money.to_dollars(money.total_or_zero(order_cents())).alias("revenue"),
        )
    )


def rfm_scores(orders: DataFrame, report_date: date) -> DataFrame:
    """Score buyers from 1 (worst) to 5 (best) by quintile on each RFM metric; ties get the same score."""
    buyers = materialize(compute_rfm_metrics(orders, report_date))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_rows"),
        "m_score": col("revenue"),
    }
    buyer_count = buyers.agg(count("*")).scalar()

    def to_quintile(lower_count_col: str) -> Column:
        return (
            (1 + call_function("div", 5 * col(lower_count_col), buyer_count))
            .cast("int")
            .alias(lower_count_col)
        )

    return with_lower_counts(buyers, metrics).select(
        *buyers.columns, *map(to_quintile, metrics)
    )


def running_spend(orders: DataFrame) -> DataFrame:
    """Number each customer's completed orders by date and add cumulative spend, including the current order."""
    whole_cents, fractional_parts = money.split(zeroifnull(order_cents()))
    sales = filter_completed(orders, "customer_id", "order_date").select(
        "customer_id",
        "order_date",
        "order_id",
        zeroifnull(order_value()).alias("order_value"),
        whole_cents.alias("whole"),
        fractional_parts.alias("parts"),
    )
    scan = OrderedScan(
        group=["customer_id"],
        order=["order_date", "order_id", "order_value"],
        position="order_number",
        running={"whole_so_far": "whole", "parts_so_far": "parts"},
    )
    cumulative_spend = money.to_dollars(money.combine("whole_so_far", "parts_so_far"))
    return scan.over_many_groups(sales).select(
        "customer_id",
        "order_number",
        "order_id",
        "order_date",
        "order_value",
        cumulative_spend.alias("running_spend"),
    )
