"""SparkSession builder with defaults tuned for the fare jobs.

These settings only affect performance; the jobs return the same results on any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream groupBy on the join key must reshuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Boosting checkpoints its state many times; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs rescan the same tables and loops repeat their plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one session per application, a per-session class loader only slows down compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "fareloom",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session: local mode if `local_cores` is set, else the configured master."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        # Faster than TCP, but cluster work directories may exceed the socket path length limit.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map=dict(settings or {})).getOrCreate()
