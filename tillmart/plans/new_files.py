"""An incremental refresh that parses only the order files that have landed since the previous run.

Order files are append-only, so their subtotals per customer, product and month can be persisted.
Customers and products are rejoined to the subtotals on every run, so the marts match a full refresh
even with late-arriving customers or region changes. Changes to or deletions of files that were
already processed are not detected; in that case, rebuild in a new location.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.marts import (
    GRAINS,
    Mart,
    sum_by_keys,
    build_from_subtotals,
    order_contributions,
    compute_subtotals,
)
from tillmart.plans.refresh import MartListener, declare_raw_tables, write_marts
from tillmart.schemas import ORDERS_SCHEMA
from tillmart.sources.delimited import read_batch_files, read_folder_stream
from tillmart.storage.files import join_path
from tillmart.storage.generations import Generations
from tillmart.storage.tables import PARQUET
from tillmart.streaming.base import StreamingTable


class OrderSubtotals(StreamingTable):
    """Unrounded subtotals of all orders ingested from a stream."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = compute_subtotals(
            order_contributions(spark.createDataFrame([], ORDERS_SCHEMA))
        ).schema
        self._table = Generations(spark, self._folder("subtotals"), schema, keep=2)

    def read(self) -> DataFrame:
        return self._table.latest_or_empty()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_subtotals = compute_subtotals(
            order_contributions(read_batch_files(batch, ORDERS_SCHEMA))
        )
        combined = self._table.latest_or_empty(before=batch_id).unionByName(
            batch_subtotals
        )
        self._table.write(sum_by_keys(combined, *GRAINS, "grain"), batch_id)


def refresh_from_new_files(
    spark: SparkSession,
    raw_location: str,
    processed_location: str,
    table_format: str = PARQUET,
    on_replaced: MartListener | None = None,
) -> dict[Mart, DataFrame]:
    """Aggregate new order files into `<processed_location>/order_subtotals` and rebuild the marts from it."""
    _, customers, products = declare_raw_tables(spark, raw_location)
    subtotals = OrderSubtotals(spark, join_path(processed_location, "order_subtotals"))
    subtotals.start(
        read_folder_stream(spark, join_path(raw_location, "orders"))
    ).awaitTermination()
    marts = build_from_subtotals(subtotals.read(), customers, products)
    return write_marts(marts, processed_location, table_format, on_replaced)
