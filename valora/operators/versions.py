"""Versions of register rows: what each listing's row said, and from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.operators.keep import keep_last
from valora.sources.tables import REGISTER_COLUMNS

KEY = ["source", "id"]
#: Columns whose change starts a new version.
DESCRIBED = [c for c in REGISTER_COLUMNS if c not in (*KEY, "datahora")]
VERSION_COLUMNS = [*KEY, "version", "from_batch", "valid_from", *DESCRIBED]


def first_versions(register: DataFrame) -> DataFrame:
    """Each stored row as version 1 of its listing."""
    rows = keep_last(register.select(*REGISTER_COLUMNS), KEY, [F.col("datahora"), F.struct(*DESCRIBED)])
    return rows.select(*KEY, F.lit(1).alias("version"), F.lit(None).cast("long").alias("from_batch"),
                       F.lit(None).cast("timestamp_ntz").alias("valid_from"), *DESCRIBED)


def new_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions that valid staged rows of later batches add to the stored ones.

    In a batch, a listing's row with the latest ``datahora`` counts.  It starts
    a version if it differs from the one before it; nulls equal each other.
    """
    winners = keep_last(updates.select("batch_id", "loaded_at", *REGISTER_COLUMNS), [*KEY, "batch_id"],
                        [F.col("datahora"), F.struct(*DESCRIBED), F.col("loaded_at")])
    # Only the listings that the batches touch are compared.
    current = stored.join(winners.select(*KEY).distinct(), KEY, "left_semi").groupBy(*KEY).agg(
        F.max_by(F.struct("version", *DESCRIBED), "version").alias("row")).select(*KEY, "row.*")
    rows = current.unionByName(winners.select(*KEY, F.col("batch_id").alias("from_batch"), F.col("loaded_at").alias("valid_from"), *DESCRIBED), True)
    in_order = Window.partitionBy(*KEY).orderBy(F.col("from_batch").asc_nulls_first())
    same = F.struct(*DESCRIBED).eqNullSafe(F.lag(F.struct(*DESCRIBED)).over(in_order))
    changed = rows.withColumn("starts", (F.col("version").isNull() & ~same).cast("int"))
    number = F.coalesce(F.first("version").over(in_order), F.lit(0)) + F.sum("starts").over(in_order)
    return changed.withColumn("version", number.cast("int")).where("starts = 1").select(*VERSION_COLUMNS)


def with_periods(versions: DataFrame) -> DataFrame:
    """Versions with the time until which each was valid (null: still is)."""
    until = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    return versions.select(*KEY, "version", "from_batch", "valid_from", until.alias("valid_to"), *DESCRIBED)
