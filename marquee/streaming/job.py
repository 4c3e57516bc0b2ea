"""Base class for checkpointed streaming jobs, and a helper that replays static data as a stream."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from marquee.runtime.workspace import finer_splits


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``.

    On restart, Spark retries the uncommitted batch with the same ID. Every write is versioned by that ID or
    is an insert-only merge, and state is read as of the previous batch, so no data is lost or duplicated.
    """

    # The schema of each input stream.
    inputs: Sequence[StructType]
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows and write the results. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's result from its tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint. Trigger at interval ``every`` if set, or process available input and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.path}/progress").start()

    def catch_up(self, *input_dirs: str) -> None:
        """Process the Parquet files added to the input directories since the last run, then stop."""
        streams = [
            self.spark.readStream.schema(schema).parquet(path)
            for schema, path in zip(self.inputs, input_dirs)
        ]
        self.start(*streams).awaitTermination()


def replay(job: StreamJob, *input_batches: Sequence[DataFrame]) -> DataFrame:
    """Replay static data through a job, one batch per input at a time, and return its result.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    input_dirs = [f"{job.path}/inbox_{i}" for i in range(len(input_batches))]
    for batches in zip(*input_batches, strict=True):
        with finer_splits(job.spark, len(input_batches[0])):
            for batch, schema, input_dir in zip(batches, job.inputs, input_dirs):
                batch.select(*schema.names).write.mode("append").parquet(input_dir)
        job.catch_up(*input_dirs)
    return job.read()
