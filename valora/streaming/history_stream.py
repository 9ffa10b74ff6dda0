"""Append price observations arriving as a stream, dropping exact re-sends.

Exact repeats are removed by streaming ``dropDuplicates`` over all four
columns (nulls compare equal).  Observations may arrive up to 90 days after
later ones; the watermark on ``datahora`` allows a longer delay than that, so
late rows are still compared with the rows seen before them and are never
dropped as late, while the de-duplication state stays bounded.  The Parquet
file sink with a checkpoint gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.session import fresh_path
from valora.sources.tables import SCHEMAS, stream_path

LATENESS = "91 days"
KEY = ["id", "source", "datahora", "preco"]


def run_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(SCHEMAS["listing_history"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source_dir).where("datahora IS NOT NULL")
    # Watermarks need a zoned timestamp; the event time is datahora read in
    # the session zone, and it joins the key so expired state can be dropped.
    rows = rows.withColumn("_event", F.col("datahora").cast("timestamp"))
    deduped = rows.withWatermark("_event", LATENESS).dropDuplicates(KEY + ["_event"]).drop("_event")
    q = (deduped.writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_listing_history_append(spark: SparkSession, base: str) -> DataFrame:
    """The history as appended by the stream: one row per distinct observation."""
    root = fresh_path(spark, "history-stream")
    sink, ckpt = f"{root}/history", f"{root}/_checkpoint"
    run_stream(spark, stream_path(base, "listing_history"), sink, ckpt)
    return spark.read.schema(SCHEMAS["listing_history"]).parquet(sink)
