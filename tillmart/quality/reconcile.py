"""Reconciliation of the three marts against each other and against marts built from valid data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from tillmart.functions import money
from tillmart.operators.dimensions import count_dimension_rows, deduplicate_by_key
from tillmart.plans.marts import (
    MONTH_MART,
    PRODUCT_MART,
    REGION_MART,
    build_all_marts,
    order_contributions,
    union_marts,
    compute_subtotals,
)
from tillmart.quality.validation import ACCEPTED, with_verdicts
from tillmart.storage.scratch import materialize

_MART_LABELS = {REGION_MART: "region", PRODUCT_MART: "product", MONTH_MART: "month"}


def reconcile(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with each mart's total and a breakdown of its difference from the month mart.

    The month mart has no joins, so it includes all completed revenue. The other two drop orders
    whose join key matches no dimension row, and overcount those whose key matches several.
    """
    dimensions = {"customers": customers, "products": products}
    subtotals = materialize(compute_subtotals(order_contributions(orders)))
    metric_dfs = []
    for mart, label in _MART_LABELS.items():
        per_grain = mart.pick(subtotals)
        mart_rows = mart.rows(mart.totals(per_grain, dimensions))
        metric_dfs.append(
            mart_rows.select(lit(f"{label}_total"), money.to_cents("total_revenue"))
        )
        if mart.dimension:
            joined = per_grain.join(
                count_dimension_rows(dimensions[mart.dimension], mart.grain),
                mart.grain,
                "left",
            )
            match_count = zeroifnull("listings")
            metric = when(match_count == 0, f"{label}_lost").otherwise(
                f"{label}_doubled"
            )
            metric_dfs.append(
                joined.filter(match_count != 1).select(
                    metric, F.abs(match_count - 1) * col("cents")
                )
            )

    metric_rows = reduce(DataFrame.union, metric_dfs).toDF("account", "cents")
    metric_totals = metric_rows.groupBy("account").agg(
        money.total("cents").alias("cents")
    )

    def get_total(metric_name: str) -> Column:
        return coalesce(
            F.max(when(col("account") == metric_name, col("cents"))), lit(0.0)
        )

    metrics = {
        f"{label}_total": get_total(f"{label}_total") for label in _MART_LABELS.values()
    }
    metrics |= {
        f"{label}_gap": metrics[f"{label}_total"] - metrics["month_total"]
        for label in ("region", "product")
    }
    metrics |= {
        name: get_total(name)
        for name in ("region_lost", "region_doubled", "product_lost", "product_doubled")
    }
    return metric_totals.agg(
        *(money.to_dollars(cents).alias(name) for name, cents in metrics.items())
    )


def measure_invalid_data_impact(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare reported revenue with revenue from valid data only, for each region, product id and month.

    Valid data is the deduplicated accepted orders, with customers and products deduplicated by id.
    """
    accepted = with_verdicts(orders, customers, products).filter(
        col("verdict") == ACCEPTED
    )
    deduped_customers = deduplicate_by_key(customers, "customer_id", "region")
    deduped_products = deduplicate_by_key(
        products, "product_id", "product_name", "category"
    )
    cents = money.to_cents("total_revenue")
    reported = union_marts(build_all_marts(orders, customers, products)).withColumn(
        "reported", cents
    )
    valid = union_marts(
        build_all_marts(accepted, deduped_customers, deduped_products)
    ).withColumn("sound", cents)
    reported_cents = money.total_or_zero("reported")
    valid_cents = money.total_or_zero("sound")
    return (
        reported.unionByName(valid, allowMissingColumns=True)
        .groupBy("mart", "group_key")
        .agg(
            money.to_dollars(reported_cents).alias("reported_revenue"),
            money.to_dollars(valid_cents).alias("sound_revenue"),
            money.to_dollars(reported_cents - valid_cents).alias("overstatement"),
        )
    )
