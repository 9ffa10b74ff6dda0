"""Register and history maintenance: validation, upsert, append, purge, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.functions.text import property_id
from valora.operators.impute import attach_one_row
from valora.operators.keep import keep_last

# Not-null columns of the listing register, in the order they are checked.
REQUIRED_LISTING_COLUMNS = ["id", "source", "datahora", "n_quartos", "n_banheiros", "n_garagem", "rua"]
HISTORY_COLUMNS = ["id", "source", "datahora", "preco"]


def first_null_column(required: list[str]) -> F.Column:
    expr = F.lit(None).cast("string")
    for c in reversed(required):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def validate_rows(rows: DataFrame, required: list[str] = REQUIRED_LISTING_COLUMNS) -> DataFrame:
    """Every row kept, with ``failed_column`` (first required column that is
    null) and ``is_valid``; '' is a value, not a null."""
    failed = first_null_column(required)
    return rows.withColumn("failed_column", failed).withColumn(
        "is_valid", F.col("failed_column").isNull()
    ).select(*rows.columns, "is_valid", "failed_column")


def upsert_register(register: DataFrame, updates: DataFrame, keys: list[str], columns: list[str],
                    batch_col: str = "batch_id") -> DataFrame:
    """Merge staged batches into a register by ``keys``.

    The final row of a key is the one of the last batch that touched it
    (within a batch the latest ``datahora``, then every column as a total
    tie-break), even when older than the stored row; untouched keys keep
    their stored row.  One union and one combinable aggregation: a key that
    appears in many batches is reduced map-side.  Re-applying batches that are
    already merged changes nothing.
    """
    stored = register.select(*columns).withColumns({"_src": F.lit(0), "_batch": F.lit(None).cast("long")})
    staged = updates.select(*columns, F.col(batch_col).cast("long").alias("_batch")).withColumn("_src", F.lit(1))
    both = stored.unionByName(staged)
    rest = [c for c in columns if c not in keys and c != "datahora"]
    order = [F.col("_src"), F.col("_batch"), F.col("datahora"), F.struct(*[F.col(c) for c in rest])]
    return keep_last(both, keys, order).select(*columns)


def merge_with_change(stored: DataFrame, rows: DataFrame, keys: list[str], columns: list[str], order: list[str]) -> DataFrame:
    """Stored rows with new ones merged in by ``keys``, and the ``change`` of each: ``new``, ``replaced`` or null.

    A new row replaces the stored one of its key; of several new rows the last by ``order`` counts.
    """
    old = stored.select(*columns).withColumn("_given", F.lit(0))
    both = old.unionByName(rows.select(*columns, *(c for c in order if c not in columns)).withColumn("_given", F.lit(1)), True)
    rest = [c for c in columns if c not in keys]
    merged = both.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("_given", *order)).alias("_row"),
                                     F.min("_given").alias("_least"), F.max("_given").alias("_most"))
    change = F.when(F.col("_least") == 1, "new").when(F.col("_most") == 1, "replaced")
    return merged.select(*keys, "_row.*", change.alias("change")).select(*columns, "change")


def history_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*HISTORY_COLUMNS)


def purge_before_oldest(history: DataFrame, auctions: DataFrame) -> DataFrame:
    """History rows at or after the oldest auction observation (all rows when
    there are no auctions; null times dropped otherwise)."""
    oldest = auctions.agg(F.min("datahora").alias("_m"))
    df = attach_one_row(history, oldest)
    return df.where(F.col("_m").isNull() | (F.col("datahora") >= F.col("_m"))).drop("_m")


def oldest_observation(auctions: DataFrame) -> DataFrame:
    return auctions.agg(F.min("datahora").alias("min_datahora"), F.count(F.lit(1)).alias("n_auctions"))


def latest_observation(history: DataFrame) -> DataFrame:
    """Per (source, id): first and last time seen, the largest non-null price at
    the last time, and the number of observations.  Plain combinable
    aggregates, so the hot empty-address id is reduced map-side."""
    last = F.max(F.struct(F.col("datahora"), F.col("preco")))
    agg = history.groupBy("source", "id").agg(
        F.min("datahora").alias("first_seen"), last.alias("_last"), F.count(F.lit(1)).alias("n_observations")
    )
    return agg.select("source", "id", "first_seen", F.col("_last.datahora").alias("last_seen"),
                      F.col("_last.preco").alias("preco"), "n_observations")


def id_check(register: DataFrame) -> DataFrame:
    computed = property_id("rua", "bairro", "cidade")
    return register.select("source", "id", computed.alias("computed_id")).withColumn(
        "matches", F.col("computed_id") == F.col("id"))


def price_changes(history: DataFrame) -> DataFrame:
    """Price moves of each (source, id): drops, rises, largest drop, total change and days on the market.

    Of several prices at one time the largest counts; null and NaN prices are
    skipped.  Prices are compared with the one before within each day, then
    each day's first price with the last of the day before, so the history of
    a very frequent id is spread over its days.
    """
    key, day = ["source", "id"], F.to_date("datahora")
    seen = history.groupBy(*key).agg(F.min("datahora").alias("first_seen"), F.max("datahora").alias("last_seen"))
    prices = (history.where(F.col("preco").isNotNull() & ~F.isnan("preco"))
              .groupBy(*key, "datahora").agg(F.max("preco").alias("preco")).withColumn("day", day))
    in_day = Window.partitionBy(*key, "day").orderBy("datahora")
    step = F.col("preco") - F.lag("preco").over(in_day)
    days = prices.withColumn("step", step).groupBy(*key, "day").agg(
        F.min("datahora").alias("opened_at"), F.min_by("preco", "datahora").alias("open"),
        F.max_by("preco", "datahora").alias("close"), F.count_if(F.col("step") < 0).alias("drops"),
        F.count_if(F.col("step") > 0).alias("rises"), F.min("step").alias("lowest"),
        F.max(F.when(F.col("step") != 0, F.col("datahora"))).alias("changed_at"))
    night = F.col("open") - F.lag("close").over(Window.partitionBy(*key).orderBy("day"))
    moves = days.withColumn("night", night).groupBy(*key).agg(
        F.min_by("open", "day").alias("first_price"), F.max_by("close", "day").alias("last_price"),
        (F.sum("drops") + F.count_if(F.col("night") < 0)).alias("n_drops"),
        (F.sum("rises") + F.count_if(F.col("night") > 0)).alias("n_rises"),
        F.greatest(-F.min("lowest"), -F.min("night"), F.lit(0.0)).alias("largest_drop"),
        F.max(F.greatest("changed_at", F.when(F.col("night") != 0, F.col("opened_at")))).alias("last_change_at"))
    return seen.join(moves, key, "left").select(
        *key, "first_seen", "last_seen", F.datediff("last_seen", "first_seen").alias("days_on_market"), "first_price",
        "last_price", F.coalesce("n_drops", F.lit(0)).alias("n_drops"), F.coalesce("n_rises", F.lit(0)).alias("n_rises"),
        F.coalesce("largest_drop", F.lit(0.0)).alias("largest_drop"), "last_change_at",
        (F.try_divide("last_price", "first_price") - 1).alias("total_change"))
