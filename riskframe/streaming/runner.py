"""Run streaming queries that write to an output directory, which also holds their checkpoint.

Without an `interval`, a query processes all available data and returns; with one, such as "5 minutes", it keeps
running. In both modes, restarting with the same directory resumes from the checkpoint.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskframe.sources.folders import Folder
from riskframe.sources.stored import AppendTable, UpsertTable


class IdempotentSink(Protocol):
    """A sink that applies each load exactly once per load ID, even if the load is retried."""

    table: AppendTable | UpsertTable

    def apply(self, load_id: str, df: DataFrame, /) -> None: ...


def stream_to_sink(
    stream: DataFrame, sink: IdempotentSink, root: Folder, interval: str | None = None
) -> None:
    """Apply each micro-batch as a load. A batch replayed after a restart keeps its ID, so it is applied only once.

    All state lives in the sink's tables. No watermark is needed, so late data is never dropped.
    """
    _run_query(
        stream.writeStream.foreachBatch(
            lambda df, batch_id: sink.apply(f"batch-{batch_id}", df)
        ),
        root,
        interval,
    )
    if not sink.table.exists:
        sink.apply("nothing-yet", root.spark.createDataFrame([], stream.schema))


def stream_to_json(
    stream: DataFrame, name: str, root: Folder, interval: str | None = None
) -> DataFrame:
    """Append the stream to a JSON Lines directory, exactly once, and return the directory's full contents."""
    _run_query(
        stream.writeStream.format("json").option("path", root.locate(name)),
        root,
        interval,
    )
    return root.spark.read.schema(stream.schema).json(root.locate(name))


def _run_query(writer: DataStreamWriter, root: Folder, interval: str | None) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", root.locate("checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
