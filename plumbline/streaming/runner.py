"""Runs a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    output_mode: str = "append",
) -> None:
    """Process all available data in micro-batches, resuming from the checkpoint in ``state_dir``.

    Progress is committed after each batch is processed, so an interrupted batch is replayed
    without data loss. ``process_batch`` must therefore be idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
