"""How long adverts stay on the market, with those that are still open counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.functions.text import fold_name
from valora.operators.impute import attach_one_row

#: An advert not seen for longer than this has left the market.
GAP = "INTERVAL '90' DAY"


def market_spells(history: DataFrame) -> DataFrame:
    """Unbroken times on the market of each (source, id): ``days`` and whether ``is_open`` at the end of the history.

    Observations are reduced to one row a day first, so that a very frequent
    id has no more rows to put in order than the history has days.
    """
    days = (history.where(F.col("datahora").isNotNull()).groupBy("source", "id", F.to_date("datahora").alias("day"))
            .agg(F.min("datahora").alias("first"), F.max("datahora").alias("last")))
    by_day = Window.partitionBy("source", "id").orderBy("day")
    starts = (F.col("first") - F.lag("last").over(by_day) > F.expr(GAP)).cast("int")
    spells = (days.withColumn("starts", F.coalesce(starts, F.lit(0))).withColumn("spell", F.sum("starts").over(by_day))
              .groupBy("source", "id", "spell").agg(F.datediff(F.max("day"), F.min("day")).alias("days"), F.max("last").alias("last")))
    latest = history.agg(F.max("datahora").alias("latest"))
    return attach_one_row(spells, latest).select("source", "id", "days", (F.col("latest") - F.col("last") <= F.expr(GAP)).alias("is_open"))


def survival_curves(spells: DataFrame, register: DataFrame) -> DataFrame:
    """Share of adverts still on the market after each length of time, city-wide and by neighbourhood.

    This is the product-limit estimate: an open spell counts among those at
    risk up to its length, but never as one that left the market.
    """
    places = register.groupBy("source", "id").agg(F.max(fold_name("bairro")).alias("bairro"))
    lengths = spells.join(places, ["source", "id"], "left").groupBy("bairro", "days").agg(
        F.count_if(~F.col("is_open")).alias("n_closed"), F.count_if("is_open").alias("n_open"))
    city = lengths.groupBy("days").agg(F.sum("n_closed").alias("n_closed"), F.sum("n_open").alias("n_open")).select(
        F.lit("city").alias("level"), F.lit(None).cast("string").alias("bairro"), "days", "n_closed", "n_open")
    groups = city.unionByName(lengths.where(F.col("bairro") != "").withColumn("level", F.lit("bairro")))
    by_length = Window.partitionBy("level", "bairro").orderBy("days")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = groups.withColumn("n_at_risk", F.sum(F.col("n_closed") + F.col("n_open")).over(longer))
    return at_risk.select("level", "bairro", "days", "n_at_risk", "n_closed", "n_open",
                          F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(by_length).alias("survival"))
