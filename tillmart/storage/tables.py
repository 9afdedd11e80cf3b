"""Full overwrites of Parquet and Iceberg catalog tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmart.schemas import MART_NAMESPACE
from tillmart.storage import catalog
from tillmart.storage.files import join_path
from tillmart.storage.generations import Generations

PARQUET, ICEBERG = TABLE_FORMATS = ("parquet", "iceberg")


def get_session_table_format(spark: SparkSession) -> str:
    """Return 'iceberg' if the session catalog is an Iceberg catalog, otherwise 'parquet'."""
    catalog_class = spark.conf.get("spark.sql.catalog.spark_catalog", "")
    return ICEBERG if catalog_class.startswith("org.apache.iceberg.") else PARQUET


def _replace_parquet(
    rows: DataFrame, name: str, location: str, partition_by: Sequence[str]
) -> DataFrame:
    store = Generations(rows.sparkSession, location)
    written_df = store.write(rows, partition_by=partition_by)
    catalog.register_external_table(
        rows.sparkSession,
        name,
        store.latest_folder(),
        rows.schema,
        partition_by=partition_by,
    )
    return written_df


def _replace_iceberg(
    rows: DataFrame, name: str, location: str, partition_by: Sequence[str]
) -> DataFrame:
    spark = rows.sparkSession
    if get_session_table_format(spark) != ICEBERG:
        raise ValueError(
            "Iceberg tables need its runtime jar, and its session catalog as spark_catalog"
        )
    catalog.create_namespace(spark, MART_NAMESPACE)
    writer = (
        rows.writeTo(name)
        .using(ICEBERG)
        .tableProperty("location", location)
        .tableProperty("write.format.default", "parquet")
        .tableProperty("write.parquet.compression-codec", "snappy")
    )
    (writer.partitionedBy(*partition_by) if partition_by else writer).createOrReplace()
    return spark.table(name)


def replace_processed_table(
    rows: DataFrame,
    table: str,
    processed_location: str,
    table_format: str = PARQUET,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace `sales_processed.<table>`, stored at `<processed_location>/<table>`, and return its rows.

    Data is written as Snappy-compressed Parquet, and the old data stays readable until the write
    completes. 'parquet' writes a new generation and points the catalog table at it. 'iceberg' delegates
    the commit to Apache Iceberg, whose runtime jar and catalog must be configured in the session.
    """
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"table format must be one of {TABLE_FORMATS}, not {table_format!r}"
        )
    replace_table = _replace_iceberg if table_format == ICEBERG else _replace_parquet
    written_df = replace_table(
        rows,
        f"{MART_NAMESPACE}.{table}",
        join_path(processed_location, table),
        partition_by,
    )
    return written_df.select(*rows.columns)
