"""The order fact table, which serves order-level queries without reparsing the raw files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillmart.functions.dates import month_label
from tillmart.functions.orders import is_completed, order_value
from tillmart.storage.tables import replace_processed_table


def replace_order_facts(orders: DataFrame, processed_location: str) -> DataFrame:
    """Write every order with its month and value, partitioned by month, and return the table.

    Rebalancing by month gives well-sized files: Spark coalesces small partitions and splits large ones.
    """
    facts = (
        orders.withColumn("month", month_label("order_date"))
        .hint("rebalance", "month")
        .withColumn("is_completed", coalesce(is_completed(), lit(False)))
        .withColumn("order_value", order_value())
        .withColumn("rounded_value", F.round("order_value", 2))
    )
    return replace_processed_table(
        facts, "order_facts", processed_location, partition_by=["month"]
    )
