"""SparkSession builders with settings tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The player rollup has over a hundred partial sums, which exceeds the default codegen field limit.
    "spark.sql.codegen.maxFields": "300",
    # The JVM does not JIT-compile methods above this size, so very wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Parse JSON with duplicate keys in the JVM instead of preprocessing it in Python.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Most tasks are small in local mode, so allocating cluster-sized buffers would dominate their run time.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.broadcast.blockSize": "512k",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MaxNewSize=768m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``.

    The settings only affect performance: every job returns the same result in an externally created session.
    """
    builder = SparkSession.builder.appName("cohortlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    return build_session(
        f"local[{cores}]", {**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )
