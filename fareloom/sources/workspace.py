"""The shared directory used for checkpoints and, by default, job output."""

from __future__ import annotations

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.files import delete_run_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, ready for checkpoints.

    Only a single-machine session may leave the setting out. It then gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fareloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    resolve_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique per-run path in the shared directory."""
    return output_dir or _generate_run_path(spark)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path in the shared directory, and delete it after use."""
    scratch_dir = _generate_run_path(spark)
    try:
        yield scratch_dir
    finally:
        delete_run_folder(spark, scratch_dir)


def _generate_run_path(spark: SparkSession) -> str:
    return posixpath.join(resolve_checkpoint_dir(spark), "fareloom", uuid.uuid4().hex)
