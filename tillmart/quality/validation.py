"""Order validation: deduplicate orders, accept the valid ones and quarantine the rest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillmart.functions.orders import has_order_id
from tillmart.operators.dimensions import distinct_keys
from tillmart.operators.duplicates import row_versions
from tillmart.operators.skew import lookup_join
from tillmart.schemas import ORDERS_SCHEMA, STATUSES
from tillmart.storage.tables import replace_processed_table

ACCEPTED = "accepted"


def with_verdicts(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return distinct order rows with a `copies` count and a `verdict`: the first failed rule, or 'accepted'."""
    flagged = row_versions(orders, "order_id")
    for dimension, key in ((customers, "customer_id"), (products, "product_id")):
        dimension_keys = distinct_keys(dimension, key).withColumn(
            f"known_{key}", lit(True)
        )
        flagged = lookup_join(flagged, dimension_keys, key, "left", skewed_like=orders)
    has_missing_value = (
        col("quantity").isNull()
        | col("unit_price").isNull()
        | col("order_date").isNull()
    )
    verdict = (
        when(~has_order_id(), "missing_id")
        .when(col("has_conflict"), "conflicting_id")
        .when(col("known_customer_id").isNull(), "unknown_customer")
        .when(col("known_product_id").isNull(), "unknown_product")
        .when(col("status").isNull() | ~col("status").isin(*STATUSES), "bad_status")
        .when(has_missing_value, "missing_value")
        .otherwise(ACCEPTED)
    )
    return flagged.select(*ORDERS_SCHEMA.names, "copies", verdict.alias("verdict"))


@dataclass(frozen=True)
class ValidationResult:
    """Stored validation output, partitioned by verdict so that each can be read independently."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(col("verdict") == ACCEPTED).select(*ORDERS_SCHEMA.names)

    @property
    def quarantine(self) -> DataFrame:
        return self.rows.filter(col("verdict") != ACCEPTED)

    def counts(self) -> dict[str, int]:
        """Return the row count for each verdict present (at most seven)."""
        return dict(self.rows.groupBy("verdict").count().collect())


def validate(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    processed_location: str,
) -> ValidationResult:
    """Validate orders and overwrite `validated_orders` with the accepted and quarantined rows in one commit."""
    validated = with_verdicts(orders, customers, products)
    return ValidationResult(
        replace_processed_table(
            validated, "validated_orders", processed_location, partition_by=["verdict"]
        )
    )
