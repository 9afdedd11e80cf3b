"""Load the raw CSV folders into the Parquet tables used by reports, checks and audits."""

from pyspark.sql import SparkSession

from tillmart.concurrency import map_concurrently
from tillmart.schemas import RAW_TABLE_SCHEMAS
from tillmart.sources.archive import archive_files
from tillmart.sources.delimited import read_folder
from tillmart.sources.tables import LINE_TABLES, ShopTables
from tillmart.storage.files import join_path
from tillmart.storage.generations import create_parquet_writer
from tillmart.storage.scratch import discarding_intermediates


def load_folders(
    spark: SparkSession, raw_location: str, data_dir: str, quoted: bool = False
) -> ShopTables:
    """Write each folder's typed rows and its archive of lines. A table that already exists is an error."""
    tables = ShopTables(spark, data_dir)

    def load_table(table: str) -> None:
        folder = join_path(raw_location, table)
        create_parquet_writer(
            read_folder(spark, folder, RAW_TABLE_SCHEMAS[table], quoted)
        ).save(tables.path(f"raw_{table}"))
        create_parquet_writer(archive_files(spark, folder)).save(
            tables.path(LINE_TABLES[table])
        )

    with discarding_intermediates(spark):
        map_concurrently(spark, load_table, RAW_TABLE_SCHEMAS)
    return tables
