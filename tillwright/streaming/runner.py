"""Shared streaming utilities: the file source, the exactly-once sink, and deduplication."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwright.session import set_defaults
from tillwright.sources.raw import RAW_SCHEMAS
from tillwright.sources.warehouse import Batch, Update, Warehouse

# State is unbounded without a watermark, so store it on disk in RocksDB rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` using the given raw table's schema."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table_name])
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    A streaming ``dropDuplicates`` shuffles all duplicates of a row to the same task, and no
    aggregation may precede it. Deduplicating within each Arrow batch first limits the skew caused
    by a row that is repeated millions of times.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, for a query to copy on startup."""
    defaulted_keys = set_defaults(spark, _STATE_STORE_SETTINGS)
    try:
        yield
    finally:
        for key in defaulted_keys:
            spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, Update], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and commits it exactly once.

    Without a trigger ``interval``, such as ``"1 minute"``, the query processes all available files
    and stops. Its checkpoint is stored in the warehouse under ``name``, alongside its tables.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(f"stream/{name}", batch_id)
        if warehouse.holds(batch):
            # The batch was committed before the restart, but must still run to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.update(batch) as update:
            write_batch(batch_df, update)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.start(checkpointLocation=str(warehouse.root / "streams" / name))
