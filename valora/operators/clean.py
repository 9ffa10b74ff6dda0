"""Cleaning of the market knowledge base (portal listings) and of auctions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.finance import safe_ratio
from valora.functions.text import fold_name, in_order, null_token_to_null
from valora.operators.keep import keep_first
from valora.sources.tables import PORTALS

KB_COLUMNS = ["id", "source", "preco", "tamanho", "n_quartos", "n_banheiros", "n_garagem",
              "bairro", "latitude", "longitude"]

# Default "today" of the valuation jobs: auctions with a round after it are open.
VALUATION_DAY = dt.datetime(2025, 6, 15)


def knowledge_base_union(register: DataFrame) -> DataFrame:
    """The nine analysis columns (plus source) of the three portals, stacked.

    Nothing is deduplicated: an id listed by two portals gives two rows.  With
    one register table partitioned by source this is a pruned scan.
    """
    return register.where(F.col("source").isin(*PORTALS)).select(*KB_COLUMNS)


def _first_source_per_id(kb: DataFrame) -> DataFrame:
    """One row per id: the row of the first source in portal order.

    Rows of one (id, source) are copies; every column joins the order as a
    final tie-break so the choice stays total on any input.
    """
    order = [in_order(PORTALS, "source"), F.struct(*[F.col(c) for c in kb.columns])]
    return keep_first(kb, ["id"], order)


def clean_knowledge_base(kb: DataFrame, max_price_m2: float | None = 30000.0) -> DataFrame:
    """Deduplicate by id first, then keep plausible listings.

    Strict bounds: 0 < rooms < 10, 0 < baths < 10, 10 < area < 1000,
    10,000 < price < 10,000,000; bairro present and folded; price per m² below
    ``max_price_m2`` (no bound when None).  The range filters stay above the
    dedupe on purpose: an id whose kept row fails is dropped even if another
    source's row would pass.
    """
    one = _first_source_per_id(kb)
    kept = one.where(
        (F.col("n_quartos") > 0) & (F.col("n_quartos") < 10)
        & (F.col("n_banheiros") > 0) & (F.col("n_banheiros") < 10)
        & (F.col("tamanho") > 10) & (F.col("tamanho") < 1000)
        & (F.col("preco") > 10000) & (F.col("preco") < 10000000)
        & F.col("bairro").isNotNull()
    )
    out = kept.withColumn("bairro", fold_name("bairro")).withColumn(
        "preco_m2", safe_ratio(F.col("preco"), F.col("tamanho"))
    )
    if max_price_m2 is not None:
        out = out.where(F.col("preco_m2") < max_price_m2)
    return out.select(*KB_COLUMNS, "preco_m2")


def clean_knowledge_base_for_training(kb: DataFrame) -> DataFrame:
    """Training variant: drop rows missing essentials before the dedupe (so a
    null-price row of one portal lets another portal's row survive), then
    area and price bounds; counts are not filtered and 0 is kept."""
    present = kb.where(
        F.col("preco").isNotNull() & F.col("tamanho").isNotNull()
        & F.col("bairro").isNotNull() & F.col("id").isNotNull()
    )
    one = _first_source_per_id(present)
    kept = one.where(
        (F.col("tamanho") > 10) & (F.col("tamanho") < 1000)
        & (F.col("preco") > 10000) & (F.col("preco") < 10000000)
    )
    return kept.withColumn("bairro", fold_name("bairro")).select(*KB_COLUMNS)


def open_auctions(auctions: DataFrame, day: dt.datetime = VALUATION_DAY) -> DataFrame:
    """Auctions with a round after ``day`` (a null date never qualifies)."""
    t = F.lit(day).cast("timestamp_ntz")
    return auctions.where((F.col("data_primeira_praca") > t) | (F.col("data_segunda_praca") > t))


def closed_auctions(auctions: DataFrame, day: dt.datetime = VALUATION_DAY) -> DataFrame:
    """Auctions with a round before ``day``; an auction can be open and closed."""
    t = F.lit(day).cast("timestamp_ntz")
    return auctions.where((F.col("data_primeira_praca") < t) | (F.col("data_segunda_praca") < t))


AUCTION_CLEAN_COLUMNS = ["id", "preco", "tamanho", "preco_atual", "preco_m2", "bairro", "rua",
                         "cidade", "url", "latitude", "longitude", "n_quartos", "n_garagem"]


def clean_auctions(open_rows: DataFrame) -> DataFrame:
    """Open auctions ready for valuation.

    '<NA>' texts become null; only auctions that accept financing (true) stay;
    first-round price, usable area and detail link are renamed to the market's
    names; rows missing price, area, bairro or current bid are dropped; price
    per m² uses the first-round price; bairro is folded.
    """
    texts = [f.name for f in open_rows.schema.fields if f.dataType.simpleString() == "string"]
    df = open_rows.select(*[
        null_token_to_null(c).alias(c) if c in texts else F.col(c) for c in open_rows.columns
    ])
    df = df.where(F.col("aceita_financiamento"))
    df = df.withColumnsRenamed({"preco_primeira_praca": "preco", "area_util": "tamanho",
                                "link_detalhes": "url"})
    df = df.where(F.col("preco").isNotNull() & F.col("tamanho").isNotNull()
                  & F.col("bairro").isNotNull() & F.col("preco_atual").isNotNull())
    df = df.withColumn("preco_m2", safe_ratio(F.col("preco"), F.col("tamanho")))
    df = df.withColumn("bairro", fold_name("bairro"))
    return df.select(*AUCTION_CLEAN_COLUMNS)
