"""Small-file utilities for any Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, without overwriting an existing file."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def list_parquet_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the Parquet files in ``directory`` as relative paths."""
    fs, hadoop_path = locate(spark, directory)
    prefix = f"{fs.makeQualified(hadoop_path).toString()}/"
    statuses = fs.listFiles(hadoop_path, True)
    relative_paths = []
    while statuses.hasNext():
        relative_paths.append(statuses.next().getPath().toString().removeprefix(prefix))
    return [path for path in relative_paths if path.endswith(".parquet")]


def move(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Move a file or directory, creating parent directories. ``dst_path`` must not exist."""
    (fs, src), (_, dst) = locate(spark, src_path), locate(spark, dst_path)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {src_path} to {dst_path}")


def remove_owned_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the current run created and populated."""
    fs, hadoop_path = locate(spark, directory)
    fs.delete(hadoop_path, True)
