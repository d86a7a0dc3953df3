"""SparkSession builders with the settings that the jobs are tuned for."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Concurrent writers let a task write a few month partitions without sorting its rows first.
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = "32"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when build-side partitions are this small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    MAX_OPEN_FILES_SETTING: MAX_OPEN_FILES,
    # A single job has more codegen stages than fit in Spark's default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loads write their own commit marker, so _SUCCESS files are not needed.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a local disk, opening and listing files costs far less than Spark's defaults assume.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

_LOCAL_JVM_SETTINGS = {
    # ParallelGC favors throughput over short pauses, which suits batch jobs. VFORK is set because,
    # without its native library, Hadoop spawns a process for every local file it creates.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC"
    + (" -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""),
    # With isolation enabled, each streaming query gets its own class loader and recompiles all its code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    config = {**_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("wattshed").config(map=config).getOrCreate()


def create_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        {
            **parallelism_settings,
            **_LOCAL_DISK_SETTINGS,
            **_LOCAL_JVM_SETTINGS,
            **(overrides or {}),
        }
    )
