"""How well past valuations of auctions agree with what their properties were offered for later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.functions.finance import adjusted_roi
from valora.operators import clean, knn, resale
from valora.plans import comparables, inputs, pricing, zscore
from valora.session import shared_dir
from valora.sources.tables import read_table


def closed_auctions(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned auctions with a round behind them, and ``closed_at``, the later of their rounds."""
    closed = clean.closed_auctions(inputs.auctions(spark, base))
    ends = closed.select("id", F.greatest("data_primeira_praca", "data_segunda_praca").alias("closed_at"))
    return clean.clean_auctions(closed).join(ends, "id")


def auction_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Closed auctions with each method's value, the first later asking price, and how far each value was off.

    The price model takes part if one was trained on the base folder.
    """
    shared_dir(spark)
    auctions = closed_auctions(spark, base).checkpoint()
    offered = resale.relistings(auctions, read_table(spark, base, "listing_archive"))
    cleaned = auctions.drop("closed_at")
    market = zscore.market_scores(cleaned, inputs.kb_clean(spark, base)).select("id", F.col("market_value").alias("value_zscore"))
    _, features, listings = comparables.knn_inputs(spark, base, cleaned)
    nearest = knn.mean_of_nearest(features, listings, comparables.Z_FEATURES).withColumnRenamed("knn_price", "value_knn")
    model = pricing.newest_model(spark, base)
    valued = auctions.select("id", "closed_at", "preco_atual").join(offered, "id", "left").join(market, "id", "left").join(nearest, "id", "left")
    if model is None:
        valued = valued.withColumn("value_model", F.lit(None).cast("double"))
    else:
        predicted = pricing.regression_scores(spark, base, model, cleaned)
        valued = valued.join(predicted.select("id", F.col("predicted_price").alias("value_model")), "id", "left")
    methods = ("zscore", "knn", "model")
    return valued.select(
        "id", "closed_at", "preco_atual", F.coalesce("n_listings", F.lit(0)).cast("long").alias("n_listings"), "relisted_at", "resale_price",
        *(f"value_{m}" for m in methods), *((F.col(f"value_{m}") / F.col("resale_price") - 1).alias(f"error_{m}") for m in methods),
        adjusted_roi(F.col("preco_atual"), F.col("resale_price")).alias("realized_roi"))
