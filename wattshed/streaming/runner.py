"""Run streaming queries that write to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wattshed.sinks.warehouse import Warehouse


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with ``checkpoint_name``, then return.

    The checkpoint is stored inside the warehouse so that it cannot outlive the tables it tracks.
    After a restart, Spark replays the unfinished micro-batch with the same batch ID, so
    ``process_batch`` must be idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation",
            f"{warehouse.folder.location}/_streams/{checkpoint_name}",
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
