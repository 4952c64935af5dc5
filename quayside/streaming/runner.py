"""Start streaming queries that apply their micro-batches to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.session import default_settings
from quayside.sources.scratch import written

# State is never evicted, so keep it on disk in RocksDB rather than on the heap, and checkpoint only the changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    table_path: str,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `apply_batch` with each micro-batch and its ID, checkpointing to `<table_path>.checkpoint`.

    Spark replays an unfinished batch after a restart, so `apply_batch` must be idempotent.
    With a trigger `interval` such as "5 minutes", the query keeps running; otherwise it stops once all
    available data is processed.
    """

    def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch because it is read several times. Use the caller's session: the stream's may lack AQE.
        with written(batch_df, stream_df.sparkSession) as materialized_df:
            apply_batch(materialized_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(materialize_and_apply)
    )
    # The state partition count is fixed at first start. Spark's default of 200 suits neither small nor large clusters.
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(
            stream_df.sparkSession.sparkContext.defaultParallelism
        )
    }
    with default_settings(
        stream_df.sparkSession, {**_STATE_STORE_CONFIG, **shuffle_config}
    ):
        return writer.option("checkpointLocation", f"{table_path}.checkpoint").start()
