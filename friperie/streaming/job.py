"""Base class for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from friperie.functions.payloads import allow_duplicate_keys


class StreamJob:
    """A streaming job that stores its tables and checkpoint under `output` and resumes on restart.

    Without `every`, the job processes all available input and stops. With a trigger interval such
    as '5 minutes', it keeps running.
    """

    def __init__(self, spark: SparkSession, output: str, every: str | None = None):
        # Set this up front: micro-batches run in a session cloned when the stream starts.
        allow_duplicate_keys(spark)
        self.spark = spark
        self.output = output.rstrip("/")
        self.every = every

    def _start_batches(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `batch_fn` on each micro-batch with a write label that is stable across replays."""
        writer = stream.writeStream.outputMode(mode)
        return self._start(
            writer.foreachBatch(lambda df, batch_id: batch_fn(df, f"batch-{batch_id}"))
        )

    def _start_appending(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append to Spark's file sink, whose metadata log provides exactly-once semantics."""
        return self._start(stream.writeStream.format("parquet").option("path", path))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.output}/progress")
        return writer.trigger(**trigger).start()
