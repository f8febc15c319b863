"""Streaming sinks. Each stores its checkpoint alongside its data so it can resume after a restart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmloom.sources import files
from filmloom.sources.keyed_table import KeyedTable
from filmloom.sources.outputs import Output
from filmloom.sources.scratch import scratch_scope
from filmloom.sources.tables import literal_table


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` function that returns its output so far."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the stored result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def _checkpointed_writer(stream: DataFrame, output: Output) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{output.path}/checkpoint")


def append_rows(
    stream: DataFrame, output: Output, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append to Parquet under ``rows``. The file sink's commit log ensures exactly-once writes."""
    path = f"{output.path}/rows"
    files.make_folder(output.spark, path)
    writer = _checkpointed_writer(stream, output).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return StreamJob(
        writer, lambda: output.spark.read.schema(stream.schema).parquet(path)
    )


def for_each_batch(
    stream: DataFrame,
    output: Output,
    batch_fn: Callable[[DataFrame, int], None],
    read_fn: Callable[[], DataFrame],
) -> StreamJob:
    """Call ``batch_fn`` with each micro-batch and its id. It must be idempotent across restarts."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch, batch_id)

    return StreamJob(
        _checkpointed_writer(stream, output)
        .outputMode("update")
        .foreachBatch(process_batch),
        read_fn,
    )


def read_or_empty(table: KeyedTable, schema_ddl: str) -> DataFrame:
    """Read the columns in ``schema_ddl``, or return an empty DataFrame if nothing is written yet."""
    empty_df = literal_table(table.output.spark, [], schema_ddl)
    return (
        table.read().select(empty_df.columns)
        if table.output.is_complete()
        else empty_df
    )


def upsert_aggregates(
    stream: DataFrame, output: Output, keys: Sequence[str]
) -> StreamJob:
    """Upsert a streaming aggregate under ``rows``; each batch writes only the keys it changed."""
    table = KeyedTable(output / "rows", keys)
    schema_ddl = stream.schema.toDDL()
    return for_each_batch(
        stream,
        output,
        lambda batch, _: table.upsert(batch),
        lambda: read_or_empty(table, schema_ddl),
    )
