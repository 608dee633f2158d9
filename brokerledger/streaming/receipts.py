"""Receipt files loaded continuously as they land.

A Structured Streaming query picks up new Parquet files of landed lines and
loads every micro-batch as deliveries (``plans.receipt_loads``): a file is
judged against the history that earlier micro-batches left and, within one,
against the files before it by name.  A file that lands again under a new path
replaces what it loaded before.  A landed file must hold all lines of one
delivery.  Progress lives in the query's checkpoint; each micro-batch is
registered under its number, so one that is retried after a stop isn't loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brokerledger.plans import receipt_loads


def start_receipt_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         schema, files_per_batch: int = 1000,
                         available_now: bool = True) -> StreamingQuery:
    """Start loading receipt files from ``landing`` into ``out``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps polling for new files.
    """
    def load(batch: DataFrame, epoch: int) -> None:
        receipt_loads.load_deliveries(batch.sparkSession, batch, out, load=f"{checkpoint}#{epoch}")

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
