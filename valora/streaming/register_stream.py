"""Keep the listing register current from staged rows arriving as a stream.

The stored register is a Parquet folder that is only ever added to.  Each
micro-batch (``foreachBatch``) validates its rows, writes rejects to a
quarantine folder keyed by epoch, and appends the valid ones with the
``applied_batch`` they came from.  Readers take, per (source, id), the row with
the greatest (batch, datahora, values).

That choice doesn't depend on the order or the number of times in which rows
arrive.  A stream may therefore stop anywhere, in the middle of a write too,
and do the unfinished micro-batch again: no stored row is ever replaced.
``compact`` writes the current rows alone to a new folder once reading slows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import registry
from valora.operators.keep import keep_last
from valora.session import fresh_path
from valora.sources.tables import REGISTER_COLUMNS, SCHEMAS, stream_path


def _merge(rows: DataFrame) -> DataFrame:
    rest = [c for c in REGISTER_COLUMNS if c not in ("source", "id", "datahora")]
    order = [F.coalesce(F.col("applied_batch"), F.lit(-1)), F.col("datahora"), F.struct(*[F.col(c) for c in rest])]
    return keep_last(rows, ["source", "id"], order)


def init_state(register: DataFrame, state: str) -> None:
    """Start a new state folder with the stored register (rows without a batch)."""
    register.select(*REGISTER_COLUMNS, F.lit(None).cast("long").alias("applied_batch")).write.parquet(state)


def upsert_micro_batch(batch: DataFrame, epoch_id: int, state: str, quarantine: str) -> None:
    checked = registry.validate_rows(batch).persist()
    try:
        checked.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch_id}")
        checked.where(F.col("is_valid")).select(
            *REGISTER_COLUMNS, F.col("batch_id").cast("long").alias("applied_batch")).write.mode("append").parquet(state)
    finally:
        checked.unpersist()


def compact(spark: SparkSession, state: str, new_state: str) -> None:
    """Write the current rows to a new folder, with which a stopped stream can go on."""
    _merge(spark.read.parquet(state)).write.parquet(new_state)


def run_stream(spark: SparkSession, source_dir: str, state: str, checkpoint: str, quarantine: str,
               files_per_trigger: int | None = None) -> None:
    """Consume every staged file available now (``availableNow`` trigger)."""
    reader = spark.readStream.schema(SCHEMAS["listing_updates"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    q = (stream.writeStream
         .foreachBatch(lambda df, eid: upsert_micro_batch(df, eid, state, quarantine))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def read_register(spark: SparkSession, state: str) -> DataFrame:
    return _merge(spark.read.parquet(state)).select(*REGISTER_COLUMNS)


def stream_listing_register_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The register after streaming every staged batch through the upsert."""
    root = fresh_path(spark, "register-stream")
    state, ckpt, quarantine = f"{root}/state", f"{root}/_checkpoint", f"{root}/quarantine"
    init_state(spark.read.schema(SCHEMAS["listing_register"]).parquet(f"{base.rstrip('/')}/listing_register.parquet"),
               state)
    run_stream(spark, stream_path(base, "listing_updates"), state, ckpt, quarantine)
    return read_register(spark, state)
