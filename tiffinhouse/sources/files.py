"""Helpers for listing directories and handling small text files on any Hadoop-compatible file system."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr


def join(folder: str, *parts: str) -> str:
    """Join path parts with forward slashes, which works for both URIs and local paths."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist, and return its path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return folder


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, skipping hidden ones (``_`` or ``.`` prefix), or [] if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def scan_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative paths of non-hidden files in a ``name`` column, without opening any file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return spark.range(0).selectExpr("'' AS name")
    root = file_system.makeQualified(hadoop_path).toString().rstrip("/")
    listing = spark.read.format("binaryFile").load(
        escape_glob(folder), recursiveFileLookup=True
    )
    return listing.select(substr("path", lit(len(root) + 2)).alias("name"))


def list_tree(spark: SparkSession, folder: str) -> list[str]:
    """Collect the relative paths from ``scan_tree`` into a sorted list."""
    return sorted(name for (name,) in scan_tree(spark, folder).collect())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating parent directories as needed. Raises ``FileExistsError`` if ``target`` exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def atomic_replace(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite ``target`` by renaming ``source``, so that readers never see a partial file."""
    hadoop, (file_system, target_path) = (
        spark._jvm.org.apache.hadoop.fs,
        _resolve_hadoop_path(spark, target),
    )
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        _resolve_hadoop_path(spark, source)[1], target_path, rename_options
    )


class ManagedFolder:
    """A directory with a unique random name. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)

    def discard(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
