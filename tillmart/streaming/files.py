"""Streaming ingestion of order CSV files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.schemas import FILE_LINES_SCHEMA, ORDERS_SCHEMA
from tillmart.sources.archive import source_file_name
from tillmart.sources.delimited import read_batch_files
from tillmart.storage.generations import Generations
from tillmart.streaming.base import StreamingTable


class OrderFileLoader(StreamingTable):
    """Appends rows from each file discovered by `read_folder_stream` to a Parquet table, with the source file name.

    The checkpoint records the files in each micro-batch, and a replayed batch supersedes its previous
    attempt, so each line is loaded exactly once no matter when the stream stops.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._batches = Generations(
            spark,
            self._folder("orders"),
            StructType([FILE_LINES_SCHEMA["file_name"], *ORDERS_SCHEMA]),
        )

    def read(self) -> DataFrame:
        return self._batches.all()

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self._batches.write(
            read_batch_files(batch_df, ORDERS_SCHEMA).select(
                source_file_name(), *ORDERS_SCHEMA.names
            ),
            batch_number,
        )
