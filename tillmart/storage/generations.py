"""Versioned table storage: each write creates a new generation folder instead of overwriting in place.

A location contains folders named `g<number>-<attempt>`. A generation is committed once Spark writes
its `_SUCCESS` marker, so partial writes are invisible and need no cleanup, and in-flight readers
can finish on the generation they started with. Each location supports only one writer at a time.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, starmap

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillmart.storage.files import (
    exists,
    get_fs_and_path,
    join_path,
    list_folder,
    qualify_path,
)

_GENERATION_FOLDER_PATTERN = re.compile(r"g(\d+)-(\d+)")


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Snappy-compressed Parquet writer that writes a `_SUCCESS` marker on commit."""
    options = {
        "compression": "snappy",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.format("parquet").options(**options)


class Generations:
    """Manages the numbered Parquet generations under one location.

    If `keep` is set, the latest `keep` generations are retained and older ones written by this instance are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        keep: int | None = None,
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.schema = schema
        self._keep = keep
        self._written: set[str] = set()

    def folders(self) -> dict[int, str]:
        """Return the folder of each committed generation, keyed by number in ascending order."""
        return dict(sorted(self._newest_first(None)))

    def latest_number(self, before: int | None = None) -> int | None:
        """Return the number of the latest committed generation, or None if there is none."""
        return next((number for number, _ in self._newest_first(before)), None)

    def new_folder(self, number: int | None = None) -> str:
        """Return an unused folder path for generation `number`, which defaults to the next generation.

        Rewriting a generation supersedes its previous attempt, which makes batch replays idempotent.
        """
        attempts = self._attempts()
        if number is None:
            number = attempts[-1][0] + 1 if attempts else 0
        return self._folder(
            number, 1 + max((a for n, a in attempts if n == number), default=-1)
        )

    def write(
        self, df: DataFrame, number: int | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a generation and return a DataFrame backed by the written files."""
        folder = self.new_folder(number)
        create_parquet_writer(df).partitionBy(*partition_by).save(folder)
        self._written.add(folder)
        if self._keep:
            self.release(self.superseded())
        return self.spark.read.schema(df.schema).parquet(folder)

    def superseded(self) -> list[str]:
        """Return the generation folders that are not retained, including those left by failed writes."""
        retained_folders = {
            folder for _, folder in islice(self._newest_first(None), self._keep)
        }
        return [
            folder
            for folder in starmap(self._folder, self._attempts())
            if folder not in retained_folders
        ]

    def release(self, folders: Iterable[str]) -> None:
        """Delete the given generation or partition folders, skipping any this instance did not write."""
        for folder in folders:
            if self._written & {folder, folder.rpartition("/")[0]}:
                fs, path = get_fs_and_path(self.spark, folder)
                fs.delete(path, True)
                self._written.discard(folder)

    def latest_folder(self, before: int | None = None) -> str:
        """Return the folder of the latest committed generation."""
        for _, folder in self._newest_first(before):
            return folder
        raise FileNotFoundError(f"nothing has been written to {self.location}")

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed generation."""
        return self.load(self.latest_folder(before))

    def latest_or_empty(self, before: int | None = None) -> DataFrame:
        """Like `latest`, but return an empty DataFrame if nothing is committed. Requires an explicit schema."""
        return self.load(
            *(folder for _, folder in islice(self._newest_first(before), 1))
        )

    def all(self) -> DataFrame:
        """Read all committed generations, for locations used as an append-only log."""
        return self.load(*self.folders().values())

    def load(self, *folders: str) -> DataFrame:
        """Read the given generation folders."""
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*folders)

    def _attempts(self) -> list[tuple[int, int]]:
        matches = filter(
            None,
            map(
                _GENERATION_FOLDER_PATTERN.fullmatch,
                list_folder(self.spark, self.location),
            ),
        )
        return sorted((int(match[1]), int(match[2])) for match in matches)

    def _newest_first(self, before: int | None) -> Iterator[tuple[int, str]]:
        """Yield (number, folder) for each generation's latest committed attempt, checking markers lazily."""
        for number, attempt in reversed(self._attempts()):
            folder = self._folder(number, attempt)
            if (before is None or number < before) and exists(
                self.spark, join_path(folder, "_SUCCESS")
            ):
                yield number, folder
                before = number

    def _folder(self, number: int, attempt: int) -> str:
        return join_path(self.location, f"g{number}-{attempt}")
