"""Ad-hoc SQL jobs. Each first registers the tables of a data directory in the catalog."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmart.adhoc.answers import execute_requests
from tillmart.adhoc.assistant import connect, read_marts
from tillmart.adhoc.guard import ReadOnlySql
from tillmart.adhoc.guide import build_table_guide
from tillmart.plans.drill import FIRST_RUN_AT, run_restart_drill
from tillmart.plans.marts import union_marts
from tillmart.plans.publish import publish_marts, publish_raw_tables
from tillmart.plans.refresh import replace_marts
from tillmart.sources.tables import ShopTables
from tillmart.storage.scratch import materialize, new_scratch_path

UNUSUALLY_LARGE_ORDERS = """
SELECT sale.order_id, sale.customer_id, buyer.region,
       sale.quantity * sale.unit_price AS order_value, mart.avg_order_value
FROM sales_raw.orders AS sale
JOIN sales_raw.customers AS buyer ON buyer.customer_id = sale.customer_id
JOIN sales_processed.revenue_by_region AS mart ON mart.region = buyer.region
WHERE sale.status = 'completed' AND sale.quantity * sale.unit_price > 10 * mart.avg_order_value
  -- Implied by the line above, but applied in the scan, so that few orders reach the joins.
  AND sale.quantity * sale.unit_price > (SELECT 10 * MIN(avg_order_value) FROM sales_processed.revenue_by_region)
"""


def _publish(tables: ShopTables, output_dir: str | None) -> None:
    replace_marts(
        tables.orders,
        tables.customers,
        tables.products,
        output_dir or new_scratch_path(tables.spark),
    )
    publish_raw_tables(tables)


def adhoc_sql_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute an assistant's SQL requests, returning rows and a row count, or an error message, for each."""
    tables = ShopTables(spark, data_dir)
    _publish(tables, output_dir)
    return execute_requests(tables.sql_requests)


def adhoc_sql_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = UNUSUALLY_LARGE_ORDERS,
) -> DataFrame:
    """Return the full result of one read-only query, by default a search for unusually large orders."""
    _publish(ShopTables(spark, data_dir), output_dir)
    return ReadOnlySql(spark).query(statement)


def assistant_table_guide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    least_share: float = 0.01,
) -> DataFrame:
    """Profile every queryable column to build a data dictionary for an assistant that writes SQL."""
    processed_location = output_dir or new_scratch_path(spark)
    _publish(ShopTables(spark, data_dir), processed_location)
    publish_marts(spark, processed_location, run_stamp=f"{date.today():%Y%m%d}")
    return build_table_guide(spark, least_share)


def assistant_published_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Return the mart rows visible to a new assistant session after a daily run, an interrupted run and its retry."""
    processed_location = output_dir or new_scratch_path(spark)

    def snapshot_marts(stage: str) -> DataFrame:
        marts = union_marts(
            read_marts(connect(spark, processed_location=processed_location))
        )
        return materialize(marts.select(lit(stage).alias("stage"), "*"))

    return reduce(
        DataFrame.union,
        map(
            snapshot_marts,
            run_restart_drill(
                ShopTables(spark, data_dir), processed_location, first_run_at
            ),
        ),
    )
