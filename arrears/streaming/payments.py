"""Incremental payment ingest with Structured Streaming.

Payment exports arrive as new Parquet files in a landing folder. The stream
applies the same parsing as the batch ingest to each new file and appends
typed rows to a Parquet table. The file sink and the checkpoint give
exactly-once output: a restarted stream resumes after the last committed
batch and never appends a file twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from arrears import schema as S
from arrears.sources.ingest import ingest_payments


def start_payment_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    *,
    once: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start streaming new payment export files from ``landing`` into the typed table ``table``.

    ``once`` processes what has arrived and stops (a scheduled catch-up run);
    otherwise the stream keeps watching the folder.
    """
    reader = spark.readStream.schema(S.PAYMENT_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    typed = ingest_payments(reader.parquet(landing))
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(table)
