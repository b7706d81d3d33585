"""Continuous hourly store merge.

Readings files are read as a stream; each micro-batch is upserted into the date-partitioned store
inside ``foreachBatch``. There is no watermark: a late reading still competes for its own hour by
``seq``. Progress lives in the checkpoint, and an upsert is idempotent (max ``seq`` wins, rejects of a
batch replace that batch's partition), so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolens.sources.store import HourlyStore


def readings_stream(
    spark: SparkSession, folder: str, schema, glob: str | None = None, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    """A stream of readings files landing in ``folder`` (optionally only names matching ``glob``).

    A batch is bounded by its number of files or by their size.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    return reader.parquet(folder)


def start_hourly_ingest(
    stream: DataFrame, store: HourlyStore, checkpoint: str, available_now: bool = True, status: list | None = None
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what has landed and stops."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stats = store.upsert(batch, batch_id=batch_id)
        if status is not None:
            status.append({"batch_id": batch_id, **stats})

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
