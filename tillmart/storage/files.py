"""Path helpers for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Lower bound, because a cluster that is still starting up reports few cores.
_MIN_LISTING_TASKS = 16


def join_path(location: str, *parts: str) -> str:
    """Append path segments to a local path or URL."""
    return "/".join([str(location).rstrip("/"), *parts])


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URL, since the catalog resolves relative paths differently."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = get_fs_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Set file listing parallelism to one task per core (at least `_MIN_LISTING_TASKS`), unless already configured.

    Spark defaults to one task per path, and each task result sent to the driver is several times the
    size of the file's metadata. The setting is not restored, because streams and catalog tables list
    their files lazily.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(
            LISTING_TASKS_SETTING,
            max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism),
        )
