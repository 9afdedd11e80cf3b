"""Readers for the input tables in a data directory. Explicit schemas avoid a Spark job for schema inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart import schemas
from tillmart.storage.files import join_path

LINE_TABLES = {
    "orders": "order_file_lines",
    "customers": "customer_file_lines",
    "products": "product_file_lines",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, reading each once regardless of file age."""
    return (
        spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(folder)
    )


@dataclass(frozen=True)
class ShopTables:
    """Input tables stored under `data_dir`, with one `<table>.parquet` file or directory per table."""

    spark: SparkSession
    data_dir: str

    @property
    def orders(self) -> DataFrame:
        return self._read("raw_orders", schemas.ORDERS_SCHEMA)

    @property
    def customers(self) -> DataFrame:
        return self._read("raw_customers", schemas.CUSTOMERS_SCHEMA)

    @property
    def products(self) -> DataFrame:
        return self._read("raw_products", schemas.PRODUCTS_SCHEMA)

    @property
    def order_updates(self) -> DataFrame:
        return self._read("order_updates", schemas.ORDER_UPDATES_SCHEMA)

    @property
    def customer_updates(self) -> DataFrame:
        return self._read("customer_updates", schemas.CUSTOMER_UPDATES_SCHEMA)

    @property
    def sql_requests(self) -> DataFrame:
        return self._read("sql_requests", schemas.SQL_REQUESTS_SCHEMA)

    @property
    def depot_orders(self) -> DataFrame:
        return self._read("depot_orders", schemas.DEPOT_ORDERS_SCHEMA)

    @property
    def depot_stock(self) -> DataFrame:
        return self._read("depot_stock", schemas.DEPOT_STOCK_SCHEMA)

    def raw(self) -> dict[str, DataFrame]:
        """Return the raw orders, customers and products, keyed by table name."""
        return {
            "raw_orders": self.orders,
            "raw_customers": self.customers,
            "raw_products": self.products,
        }

    def file_lines(self, folder: str) -> DataFrame:
        """Read the archived CSV lines for the 'orders', 'customers' or 'products' folder."""
        return self._read(LINE_TABLES[folder], schemas.FILE_LINES_SCHEMA)

    def path(self, table: str) -> str:
        """Return the storage path of `table`."""
        return join_path(self.data_dir, f"{table}.parquet")

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
