"""File and directory helpers for any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Matches the output of complete or partial Spark writes, and a restartable job's tag file.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d{5,}-.+|_SUCCESS|_TAG_[\w-]+|_temporary|__magic.*|\.spark-staging-.+|\..+\.crc"
)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names directly under ``path``, or ``[]`` if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM: fetching thousands of entries one by one over Py4J would take seconds.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than Spark output."""
    unexpected = [
        name
        for name in list_dir(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"Not replacing {path}: {unexpected[0]} is not an earlier job's output"
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def new_temporary_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a unique directory under ``parent_dir`` that is deleted when the application exits."""
    path = f"{parent_dir}/tillwise-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
