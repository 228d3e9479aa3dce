"""List and delete files on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under `base_dir` that match a glob. `base_dir` itself is matched literally."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", base_dir)
    fs, path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def delete_run_folder(spark: SparkSession, run_dir: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, path = _get_filesystem_and_path(spark, run_dir)
    fs.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
