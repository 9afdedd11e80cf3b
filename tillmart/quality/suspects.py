"""Anomaly detection for orders that pass validation and count fully in the marts, but are likely errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from tillmart.functions import money
from tillmart.functions.orders import filter_completed, has_order_id, order_cents
from tillmart.operators.duplicates import split_unique_rows
from tillmart.operators.ranking import exact_percentiles
from tillmart.operators.skew import lookup_join
from tillmart.storage.scratch import materialize

_PURCHASE_KEY = ("customer_id", "product_id", "order_date", "quantity", "unit_price")


def find_outliers(
    orders: DataFrame, price_factor: float, quantity_factor: float
) -> DataFrame:
    """Return orders with an unusually high quantity, or an unusually high or low price, for their product.

    The baseline is the exact median of the product's positive values, which is robust to outliers.
    `reason` is the first of 'quantity_high', 'price_high' and 'price_low' that applies.
    """
    positive_values = (
        orders.filter(col("product_id").isNotNull())
        .unpivot("product_id", ["quantity", "unit_price"], "measure", "value")
        .filter(col("value") > 0)
        .withColumn("weight", lit(1))
    )

    def get_median(measure: str) -> Column:
        return F.max(when(col("measure") == measure, col("p50")))

    product_medians = materialize(
        exact_percentiles(positive_values, ["product_id", "measure"], percents=[50])
        .groupBy("product_id")
        .agg(
            get_median("quantity").alias("usual_quantity"),
            get_median("unit_price").alias("usual_price"),
        )
    )
    reason = (
        when(col("quantity") > col("usual_quantity") * quantity_factor, "quantity_high")
        .when(col("unit_price") > col("usual_price") * price_factor, "price_high")
        .when(col("unit_price") * price_factor < col("usual_price"), "price_low")
    )
    return (
        lookup_join(orders, product_medians, "product_id")
        .select(
            *orders.columns, "usual_quantity", "usual_price", reason.alias("reason")
        )
        .filter(col("reason").isNotNull())
    )


def find_double_submissions(orders: DataFrame) -> DataFrame:
    """Return purchases completed under multiple order ids, such as when a form is submitted twice.

    A purchase is keyed by customer, product, date, quantity and price, all non-null. `excess_revenue`
    is the revenue from every order id beyond the first.
    """
    completed = filter_completed(orders, *_PURCHASE_KEY).filter(has_order_id())
    _, duplicate_candidates = split_unique_rows(
        completed.withColumn("purchase", struct(*_PURCHASE_KEY)), "purchase"
    )
    return (
        duplicate_candidates.groupBy(*_PURCHASE_KEY)
        .agg(count_distinct("order_id").alias("order_ids"))
        .filter(col("order_ids") > 1)
        .withColumn(
            "excess_revenue", money.to_dollars((col("order_ids") - 1) * order_cents())
        )
    )
