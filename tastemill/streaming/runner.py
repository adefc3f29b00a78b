"""Read incoming shards as a stream and write each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tastemill.schemas import RATING_DUMP
from tastemill.settings import ColumnRoles
from tastemill.sources.warehouse import CommitMetadata, Warehouse


def read_shard_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    roles: ColumnRoles = ColumnRoles(),
) -> DataFrame:
    """Stream list entries from the Parquet files in `input_dir` and its subdirectories."""
    schema = StructType(
        [StructField(roles.stored(f.name), f.dataType) for f in RATING_DUMP]
    )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return roles.to_standard(reader.parquet(input_dir))


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, which Spark replays if the stream stopped while processing it."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def receipt(self) -> CommitMetadata:
        """Commit metadata to attach to every write from this batch."""
        return {f"last_batch_of_{self.stream}": self.number}

    def is_in(self, warehouse: Warehouse, table: str) -> bool:
        """Return whether this batch has already been committed to the table."""
        (metadata_key,) = self.receipt
        last_batch_id = warehouse.notes(table).get(metadata_key, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"table {table} holds batch {last_batch_id}, but its stream is at batch {self.number};"
                " the stream's checkpoint was lost or set back"
            )
        return last_batch_id == self.number


@dataclass(frozen=True)
class StreamTarget:
    """The output table and trigger of a streaming query.

    If `every` is a trigger interval, such as '1 minute', the query keeps running. Otherwise it
    processes the available data and stops, and the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    table: str
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` for each uncommitted batch. It must commit `batch.receipt`."""

        def write_once(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(batch_df, self.table, batch_id)
            if batch.is_in(self.warehouse, self.table):
                # A replayed batch must still be evaluated to advance the streaming state.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # Batch ids are specific to this table, so the checkpoint is stored and deleted with it.
        checkpoint = f"{self.warehouse.folder(self.table)}/stream"
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(write_once)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def union_with_existing(df: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Union `df` with the matching columns of `table`, if the table exists."""
    if not warehouse.exists(table):
        return df
    return df.unionByName(warehouse.read(table).select(*df.columns))
