"""Path utilities for any file system that Spark supports (HDFS, object stores, local disk)."""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path components to a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def table_path(location: str, name: str, format: str = "parquet") -> str:
    """Return the table's path: ``<location>/<name>.<format>``."""
    return join_path(location, f"{name}.{format}")


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` listing all missing paths, if there are any."""
    missing = [str(path) for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM: one Py4J call per entry is slow for thousands of entries.
    statuses = fs.listStatus(hadoop_path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(spark, "scala.runtime.ScalaRunTime").genericWrapArray(paths)
    return sorted(
        path.rpartition("/")[2] for path in listing.mkString("\n").splitlines()
    )


def try_rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder. Return False if the target exists or the folder can't be moved there."""
    source_fs, source_path = resolve_path(spark, source)
    target_fs, target_path = resolve_path(spark, target)
    if not source_fs.getUri().equals(target_fs.getUri()) or source_fs.exists(
        target_path
    ):
        return False
    try:
        return source_fs.rename(source_path, target_path)
    except Py4JJavaError:
        # A rename can fail within one file system, e.g. across mount points or encryption zones.
        return False


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path).close()
