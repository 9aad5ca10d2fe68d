"""File utilities built on the Hadoop FileSystem API to work on any storage Spark supports."""

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    jvm_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal when fully qualified."""
    resolved = (hadoop_path(spark, raw_path) for raw_path in (path, other_path))
    first, second = (fs.makeQualified(jvm_path) for fs, jvm_path in resolved)
    return first.equals(second)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/_SUCCESS")


def input_file_sizes(df: DataFrame, max_files: int) -> dict[str, int] | None:
    """Return each input file's size in bytes, or None if there are more than ``max_files``."""
    # The public ``inputFiles`` fetches every name from the JVM one by one, regardless of count.
    uris = df._jdf.inputFiles()
    if len(uris) > max_files:
        return None
    spark, sizes = df.sparkSession, {}
    path_class = getattr(spark._jvm, _PATH_CLASS)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for path in map(unquote, uris):
        jvm_path = path_class(path)
        sizes[path] = (
            jvm_path.getFileSystem(hadoop_conf).getFileStatus(jvm_path).getLen()
        )
    return sizes


def folder_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, jvm_path = hadoop_path(spark, directory)
    return fs.getContentSummary(jvm_path).getLength()


def row_group_count(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its read parallelism."""
    fs, jvm_path = hadoop_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), jvm_path).getBlocks().size()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(jvm_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it.

    Raises ``FileExistsError`` if the path already exists.
    """
    parent_dir, _, name = path.rpartition("/")
    fs, jvm_path = hadoop_path(spark, path)
    _, temp_path = hadoop_path(spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(jvm_path) or not fs.rename(temp_path, jvm_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"Another job has written {path}.")
