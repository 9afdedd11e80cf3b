"""Copy-on-write dynamic partition overwrite for Parquet tables: replaced partitions go to new folders."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.storage.files import join_path, list_folder
from tillmart.storage.generations import Generations


class PartitionedTable:
    """A table partitioned by `partition_expr`, which must evaluate to a non-null integer.

    Each partition is a plain Parquet folder in the latest generation that wrote it. A write commits
    all its partitions atomically, so a row that moves between them is never duplicated or missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_expr: Column,
    ):
        self.generations = Generations(spark, location, schema)
        self._partition = partition_expr

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in `df`."""
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        current_folders = dict(self._folders())
        selected_partitions = (
            current_folders.keys()
            if partitions is None
            else current_folders.keys() & partitions
        )
        return self.generations.load(
            *(current_folders[partition] for partition in selected_partitions)
        )

    def replace(
        self,
        df: DataFrame,
        generation_number: int | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`. Their previous folders are retained until the next write.

        `kept` holds existing rows to carry over, taken directly from `read`. They are already grouped by
        partition, so they are not shuffled.
        """
        self.generations.release(self.superseded())
        partitioned_df = df.withColumn("part", self._partition).hint(
            "rebalance", "part"
        )
        if kept is not None:
            partitioned_df = partitioned_df.unionByName(
                kept.withColumn("part", self._partition)
            )
        self.generations.write(partitioned_df, generation_number, partition_by=["part"])

    def add_distinct(self, df: DataFrame) -> None:
        """Insert the rows of `df` and deduplicate the affected partitions."""
        if partitions := self.partitions_of(df):
            self.replace(self.read(partitions).unionByName(df).distinct())

    def superseded(self) -> list[str]:
        """Return unreferenced folders: stale partition versions and older generations with no current partitions."""
        folders = self._folders()
        generations = list(self.generations.folders().values())
        current_folders = set(dict(folders).values())
        active_generations = {
            *generations[-1:],
            *(folder.rpartition("/")[0] for folder in current_folders),
        }
        stale_folders = [
            folder for _, folder in folders if folder not in current_folders
        ]
        return stale_folders + [
            generation
            for generation in generations
            if generation not in active_generations
        ]

    def _folders(self) -> list[tuple[int, str]]:
        return [
            (int(name.removeprefix("part=")), join_path(generation, name))
            for generation in self.generations.folders().values()
            for name in list_folder(self.generations.spark, generation)
            if name.startswith("part=")
        ]
