"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

They are ordinary files on shared storage, so they outlive any executor. A lazy result may read
them at any later time, so they stay unless they were made inside `discarding_intermediates`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillmart.storage.files import get_fs_and_path, join_path

_scoped_folders: ContextVar[list[str]] = ContextVar("intermediate_folders")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch folder."""
    app_folder = f"tillmart-{spark.sparkContext.applicationId}"
    return join_path(_get_shared_folder(spark), app_folder, uuid.uuid4().hex)


def resolve_output_location(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path of `name` under `output_dir`, or under a new scratch folder if none is given."""
    return join_path(output_dir or new_scratch_path(spark), name)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics, which determine
    whether a downstream join can broadcast the result.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark)
    df.write.parquet(folder)
    _scoped_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders `materialize` created in this block. Write final results before leaving it."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            fs, path = get_fs_and_path(spark, folder)
            fs.delete(path, True)
