"""Helpers for writing streams to keyed tables with exactly-once semantics."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from partlife.storage.keyed_table import KeyedTable


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without state or a shuffle.

    Streaming `dropDuplicates` does no map-side aggregation, so it would shuffle all duplicates
    of a row to one task. The schema must be narrow and flat.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def process_available_batches(
    stream_df: DataFrame, root: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run `process_batch` on all available micro-batches, checkpointing under `root`.

    On restart, Spark replays the last batch with the same ID, so the handler must write with
    `KeyedTable.merge(..., batch_id)`. Aggregations emit only the groups updated by the batch.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    """Apply `transform` to each micro-batch and merge the result into `table`."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(transform(batch_df), batch_id):
            # Force evaluation: stateful operators commit state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    process_available_batches(stream_df, table.root, merge_batch)
