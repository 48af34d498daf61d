"""File utilities for any Hadoop file system, covering operations that Spark's readers and writers lack."""

import hashlib
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the file's modification time in milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the file size in bytes, given a percent-encoded URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprints(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Return a digest of file paths, sizes and modification times per file, folder or glob (None if missing).

    All folders are scanned in one Spark job, which hashes the file metadata and collects only the sums. The
    digest is therefore independent of listing order, and the application avoids per-file calls for folders.
    Files that Spark's readers skip are ignored: empty files and names starting with a dot or an underscore.
    """
    digest_inputs: dict[int, tuple] = {}
    listing_dfs = []
    for index, path in enumerate(paths):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        matches = fs.globStatus(hadoop_path) or ()
        if len(matches) == 1 and (status := matches[0]).isFile():
            digest_inputs[index] = (
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
        elif matches:
            digest_inputs[index] = ()
            listing_df = spark.read.load(
                path, format="binaryFile", recursiveFileLookup=True
            )
            listing_dfs.append(
                listing_df.selectExpr(
                    f"{index} AS number", "path", "length", "modificationTime"
                )
            )
    if listing_dfs:
        hash_exprs = (
            f"cast(xxhash64({seed}, path, length, modificationTime) AS decimal(20))"
            for seed in range(2)
        )
        files_df = reduce(DataFrame.union, listing_dfs).coalesce(
            spark.sparkContext.defaultParallelism
        )
        hash_sums_df = files_df.groupBy("number").agg(
            *(F.expr(f"sum({expr})") for expr in hash_exprs)
        )
        digest_inputs |= {row.number: row[1:] for row in hash_sums_df.collect()}
    return [
        (
            hashlib.sha256(repr(digest_inputs[i]).encode()).hexdigest()
            if i in digest_inputs
            else None
        )
        for i in range(len(paths))
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def delete_on_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Mark a scratch folder created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_folder)
    fs.deleteOnExit(hadoop_path)


def delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
