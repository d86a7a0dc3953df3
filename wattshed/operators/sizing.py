"""Size estimates for choosing between a fast plan for small data and one that scales."""

from pyspark.sql import DataFrame

# Spark does not create scan splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Below this many compressed bytes, task startup takes longer than parsing the data.
_MIN_TASK_BYTES = 32 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame, copies: int = 1) -> bool:
    """Whether so many copies of ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) * copies <= _get_broadcast_threshold(df)


def fits_single_task(df: DataFrame) -> bool:
    """Return whether sorting ``df`` in a single task is cheaper than starting an extra stage."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df) / 10


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across the available cores to parallelize expensive parsing.

    A large table already has enough splits, so it is never shuffled.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        size_bytes // _MIN_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(num_tasks) if num_tasks > num_splits else df
