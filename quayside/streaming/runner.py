"""Run a ``foreachBatch`` handler on every micro-batch of a stream."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.scratch import scratch_scope
from quayside.session import batched_listing

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRunConfig:
    """The checkpoint location and trigger of a streaming job.

    If ``every`` is set, the job triggers a micro-batch at that interval until it is stopped. Otherwise, it processes
    the available input and terminates. In both cases it resumes from ``checkpoint``.
    """

    checkpoint: str
    every: timedelta | None = None

    def start(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its load ID.

        When Spark replays an interrupted batch, the load ID stays the same, so sinks that deduplicate on it write
        the batch exactly once. A new checkpoint produces new load IDs, even though its batch IDs restart at 0.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope():
                handler(batch, f"{query_id}-{batch_id:08d}")

        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every // timedelta(milliseconds=1)} milliseconds"
            )
        # A streaming query retains the session config it was started with.
        with batched_listing(stream.sparkSession):
            return writer.start()
