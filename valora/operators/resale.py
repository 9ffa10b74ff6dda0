"""Auctioned properties that a portal offers again after their auction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _text(value) -> F.Column:
    return F.lower(F.trim(value))


def relistings(auctions: DataFrame, archive: DataFrame) -> DataFrame:
    """For each auction that was offered again: ``n_listings``, and when and for how much it first was.

    ``auctions`` have id, closed_at, rua, cidade and tamanho.  An archived
    advert counts if it was seen after ``closed_at``, with the same street (up
    to the first comma) and city and an area less than 1 m² away; nulls never
    match.  The earliest advert with a price decides ``relisted_at`` and
    ``resale_price``, the lowest price on ties; repeated adverts change nothing.

    The area's whole square metres are part of the join key, so a street with
    many adverts is spread by area.
    """
    square = F.floor("tamanho")
    asked = auctions.select("id", "closed_at", _text(F.col("rua")).alias("street"), _text(F.col("cidade")).alias("city"), "tamanho",
                            F.explode(F.array(square - 1, square, square + 1)).alias("square"))
    seen = archive.select(_text(F.split_part("rua", F.lit(","), F.lit(1))).alias("street"), _text(F.col("cidade")).alias("city"),
                          square.alias("square"), F.col("tamanho").alias("area"), "datahora", "source", F.col("id").alias("advert"),
                          F.when((F.col("preco") > 0) & ~F.isnan("preco"), F.col("preco")).alias("preco")).where(F.col("street") != "")
    again = asked.join(seen, ["street", "city", "square"]).where(
        (F.col("datahora") > F.col("closed_at")) & (F.abs(F.col("tamanho") - F.col("area")) < 1))
    first = F.min(F.when(F.col("preco").isNotNull(), F.struct("datahora", "preco")))
    found = again.groupBy("id").agg(F.count_distinct("source", "advert").alias("n_listings"), first.alias("first"))
    return found.select("id", "n_listings", F.col("first.datahora").alias("relisted_at"), F.col("first.preco").alias("resale_price"))
