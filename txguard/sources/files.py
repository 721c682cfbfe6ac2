"""File utilities for any Hadoop-compatible file system: local, HDFS or object storage."""

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if the path does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    path_exists = fs.exists(hadoop_path)
    return fs.getContentSummary(hadoop_path).getLength() if path_exists else 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(
    spark: SparkSession, folder: str, prefix: str, missing_ok: bool = False
) -> list[str]:
    """Return the sorted names of the entries in ``folder`` that start with ``prefix``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if missing_ok and not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def find_subdirs_containing(spark: SparkSession, folder: str, name: str) -> set[str]:
    """Return the names of the subdirectories that contain an entry called ``name``."""
    fs, glob_pattern = _resolve_path(spark, f"{folder}/*/{name}")
    return {
        status.getPath().getParent().getName() for status in fs.globStatus(glob_pattern)
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to a path that does not exist yet."""
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Replace ``target`` with a fully written file, atomically if the file system supports it."""
    fs, source_path = _resolve_path(spark, source)
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context.rename(source_path, _resolve_path(spark, target)[1], rename_options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def pinned(spark: SparkSession, path: str, choose: Callable[[], object]) -> str:
    """Return the value stored at ``path``, initializing it from ``choose()`` on first use."""
    value = read_text(spark, path)
    if not value:
        value = str(choose())
        write_text(spark, path, value)
    return value


def remove_staging_dir(spark: SparkSession, folder: str) -> None:
    """Delete a uniquely named directory that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
