"""Alerts on listings whose price falls to a level that is cheap for their neighbourhood, from a stream of prices.

Each micro-batch (``foreachBatch``) stores its prices in a folder of its own
and works out the alerts of the listings that it touches again, from all that
is stored of them.  A late price thereby corrects the alerts around it.
Readers take each listing's alerts from the last micro-batch that touched it,
so alerts are there while the stream runs.  A micro-batch that is repeated
after a stop replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.operators import market
from valora.plans import inputs
from valora.plans.sql_common import KB_CLEAN, KB_FIRST, NEIGHBORHOOD_STATS, with_ctes
from valora.session import fresh_path
from valora.sources.tables import SCHEMAS, stream_path

KEY = ["source", "id"]
#: Standard deviations below the neighbourhood's mean price per m² from which a price is clearly cheap.
CHEAP = -1.5
PRICES = "source string, id string, datahora timestamp_ntz, preco double, epoch long"
ALERTS = ("source string, id string, datahora timestamp_ntz, bairro string, previous_price double, preco double, "
          "price_drop double, z_score double")


def reference_prices(kb: DataFrame) -> DataFrame:
    """Size and neighbourhood of each listing, with the mean and spread of the neighbourhood's prices per m²."""
    stats = market.neighborhood_price_stats(kb).where("level = 'bairro' AND std_preco_m2 <> 0 AND NOT isnan(std_preco_m2)")
    return kb.select(*KEY, "bairro", "tamanho").join(stats.select("bairro", "mean_preco_m2", "std_preco_m2"), "bairro")


def with_previous_price(prices: DataFrame) -> DataFrame:
    """Each price with the listing's one before it (one row per listing and ``datahora``).

    Prices are put in order within each day, and days by their last price, so
    that the prices of a very frequent id are spread over its days.
    """
    dated = prices.withColumn("day", F.to_date("datahora"))
    closes = dated.groupBy(*KEY, "day").agg(F.max_by("preco", "datahora").alias("close"))
    before = closes.select(*KEY, "day", F.lag("close").over(Window.partitionBy(*KEY).orderBy("day")).alias("before"))
    in_day = F.lag("preco").over(Window.partitionBy(*KEY, "day").orderBy("datahora"))
    return dated.withColumn("in_day", in_day).join(before, [*KEY, "day"]).withColumn(
        "previous_price", F.coalesce("in_day", "before")).drop("day", "in_day", "before")


def cheap_drops(prices: DataFrame, references: DataFrame) -> DataFrame:
    """Prices below the one before that are clearly cheap for the listing's neighbourhood."""
    z_score = (F.col("preco") / F.col("tamanho") - F.col("mean_preco_m2")) / F.col("std_preco_m2")
    dropped = with_previous_price(prices).where(F.col("preco") < F.col("previous_price"))
    return dropped.join(references, KEY).withColumns(
        {"z_score": z_score, "price_drop": 1 - F.col("preco") / F.col("previous_price")}).where(F.col("z_score") < CHEAP).select(
        *KEY, "datahora", "bairro", "previous_price", "preco", "price_drop", "z_score")


def take_in(batch: DataFrame, epoch: int, root: str) -> None:
    """Stores a micro-batch's prices and the alerts of the listings that it touches."""
    spark = batch.sparkSession
    references = spark.read.parquet(f"{root}/references")
    # Listings without a reference never raise an alert.
    (batch.where((F.col("preco") > 0) & ~F.isnan("preco") & F.col("datahora").isNotNull()).join(references, KEY, "left_semi")
     .groupBy(*KEY, "datahora").agg(F.max("preco").alias("preco")).write.mode("overwrite").parquet(f"{root}/prices/epoch={epoch}"))
    stored = spark.read.schema(PRICES).parquet(f"{root}/prices").where(F.col("epoch") <= epoch)
    touched = stored.where(F.col("epoch") == epoch).select(*KEY).distinct()
    prices = stored.join(touched, KEY, "left_semi").groupBy(*KEY, "datahora").agg(F.max("preco").alias("preco"))
    # A listing without alerts gets a row without a time, which replaces its earlier ones.
    touched.join(cheap_drops(prices, references), KEY, "left").write.mode("overwrite").parquet(f"{root}/alerts/epoch={epoch}")


def start(references: DataFrame, root: str) -> None:
    """A new folder of alerts, on fixed reference prices."""
    references.write.parquet(f"{root}/references")


def run_stream(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int | None = None) -> None:
    """Takes in every stored price file available now that earlier runs on ``root`` haven't."""
    reader = spark.readStream.schema(SCHEMAS["listing_history"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(source_dir).writeStream.foreachBatch(lambda batch, epoch: take_in(batch, epoch, root))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they stand after the last micro-batch."""
    rows = spark.read.schema(f"{ALERTS}, epoch long").parquet(f"{root}/alerts")
    last = rows.groupBy(*KEY).agg(F.max("epoch").alias("epoch"))
    return rows.where(F.col("datahora").isNotNull()).join(last, [*KEY, "epoch"], "left_semi").drop("epoch")


def price_drop_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts after the whole price history has come in as a stream."""
    root = fresh_path(spark, "price-alerts")
    start(reference_prices(inputs.kb_clean(spark, base)), root)
    run_stream(spark, stream_path(base, "listing_history"), root)
    return read_alerts(spark, root)


PRICE_DROP_ALERTS_SQL = with_ctes(KB_FIRST, KB_CLEAN, NEIGHBORHOOD_STATS) + """, prices AS (
  SELECT source, id, datahora, max(preco) AS preco FROM listing_history WHERE preco > 0 AND NOT isnan(preco) GROUP BY ALL),
steps AS (SELECT *, lag(preco) OVER (PARTITION BY source, id ORDER BY datahora) AS previous_price FROM prices),
scored AS (
  SELECT s.source, s.id, datahora, k.bairro, previous_price, s.preco, 1 - s.preco / previous_price AS price_drop,
         (s.preco / tamanho - mean_preco_m2) / std_preco_m2 AS z_score
  FROM steps s JOIN kb_clean k ON s.source = k.source AND s.id = k.id
  JOIN nb_stats n ON n.level = 'bairro' AND n.bairro = k.bairro AND std_preco_m2 <> 0
  WHERE s.preco < previous_price)
SELECT * FROM scored WHERE z_score < -1.5"""
