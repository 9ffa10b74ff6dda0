"""Knowledge base, auction selection and market statistics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import clean, market, spells
from valora.plans import inputs
from valora.plans.sql_common import (AUCTION_CLEAN, KB_CLEAN, KB_CLEAN_TRAINING, KB_FIRST,
                                     NEIGHBORHOOD_STATS, OPEN_AUCTIONS, fold, with_ctes)
from valora.sources.tables import read_table


def knowledge_base_union(spark: SparkSession, base: str) -> DataFrame:
    """All portal register rows with the nine analysis columns and the source."""
    return inputs.knowledge_base(spark, base)


def kb_clean(spark: SparkSession, base: str) -> DataFrame:
    """Knowledge base for valuation: one row per id, plausible values, price per m²."""
    return inputs.kb_clean(spark, base)


def kb_clean_training(spark: SparkSession, base: str) -> DataFrame:
    """Knowledge base for model training (essentials present before the dedupe)."""
    return inputs.kb_clean_training(spark, base)


def open_auctions(spark: SparkSession, base: str) -> DataFrame:
    """Auctions with a round after the valuation day."""
    return clean.open_auctions(inputs.auctions(spark, base))


def closed_auctions(spark: SparkSession, base: str) -> DataFrame:
    """Auctions with a round before the valuation day (for back-testing)."""
    return clean.closed_auctions(inputs.auctions(spark, base))


def auction_clean(spark: SparkSession, base: str) -> DataFrame:
    """Open, financeable auctions with essentials and price per m²."""
    return inputs.auction_clean(spark, base)


def neighborhood_price_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-bairro and city-wide mean / sample std of price per m²."""
    return market.neighborhood_price_stats(inputs.kb_clean(spark, base))


def neighborhood_listing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Listings per folded bairro across all register rows, most frequent first."""
    return market.neighborhood_listing_counts(inputs.register(spark, base))


def normalize_neighborhood_names(spark: SparkSession, base: str) -> DataFrame:
    """Raw bairro spellings of both registers mapped to their folded name."""
    return market.neighborhood_name_map(inputs.register(spark, base), inputs.auctions(spark, base))


def price_index_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """Wide monthly price index turned into (month, bedroom class, price per m²)."""
    wide = read_table(spark, base, "price_index_wide").select(
        "ref_month",
        F.col("total").alias("total"), F.col("one_bedroom").alias("1"),
        F.col("two_bedrooms").alias("2"), F.col("three_bedrooms").alias("3"),
        F.col("four_bedrooms").alias("4"),
    )
    long = wide.unpivot("ref_month", ["total", "1", "2", "3", "4"], "bedrooms", "price_m2")
    return long.where(F.col("price_m2").isNotNull())


def market_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly median asking price per m² by bedroom class, against the published index."""
    return market.monthly_price_index(inputs.kb_clean(spark, base), read_table(spark, base, "listing_history"),
                                      price_index_unpivot(spark, base))


def matched_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly price index from the price changes of the same listings, against the published index."""
    return market.matched_price_index(inputs.kb_clean(spark, base), read_table(spark, base, "listing_history"),
                                      price_index_unpivot(spark, base))


def time_on_market(spark: SparkSession, base: str) -> DataFrame:
    """How long adverts stay on the market, by neighbourhood and city-wide."""
    return spells.survival_curves(spells.market_spells(read_table(spark, base, "listing_history")), inputs.register(spark, base))


KNOWLEDGE_BASE_UNION_SQL = """
SELECT id, source, preco, tamanho, n_quartos, n_banheiros, n_garagem, bairro, latitude, longitude
FROM listing_register WHERE source IN ('portal_a','portal_b','portal_c')"""

KB_CLEAN_SQL = with_ctes(KB_FIRST, KB_CLEAN) + " SELECT * FROM kb_clean"

KB_CLEAN_TRAINING_SQL = with_ctes(KB_CLEAN_TRAINING) + " SELECT * FROM kb_clean_training"

OPEN_AUCTIONS_SQL = with_ctes(OPEN_AUCTIONS) + " SELECT * FROM open_auctions"

CLOSED_AUCTIONS_SQL = """
SELECT * FROM auction_register
WHERE data_primeira_praca < TIMESTAMP '2025-06-15 00:00:00'
   OR data_segunda_praca < TIMESTAMP '2025-06-15 00:00:00'"""

AUCTION_CLEAN_SQL = with_ctes(OPEN_AUCTIONS, AUCTION_CLEAN) + " SELECT * FROM auction_clean"

NEIGHBORHOOD_PRICE_STATS_SQL = with_ctes(KB_FIRST, KB_CLEAN, NEIGHBORHOOD_STATS) + " SELECT * FROM nb_stats"

NEIGHBORHOOD_LISTING_COUNTS_SQL = f"""
SELECT {fold('bairro')} AS bairro, count(*) AS n_listings
FROM listing_register WHERE bairro IS NOT NULL
GROUP BY 1 ORDER BY n_listings DESC, bairro ASC"""

NORMALIZE_NEIGHBORHOOD_NAMES_SQL = f"""
SELECT raw, {fold('raw')} AS normalized, count(*) AS n_rows FROM (
  SELECT bairro AS raw FROM listing_register WHERE bairro IS NOT NULL
  UNION ALL
  SELECT bairro FROM auction_register WHERE bairro IS NOT NULL
) GROUP BY raw"""

PRICE_INDEX_UNPIVOT_SQL = """
SELECT ref_month, bedrooms, price_m2 FROM (
  SELECT ref_month, 'total' AS bedrooms, total AS price_m2 FROM price_index_wide
  UNION ALL SELECT ref_month, '1', one_bedroom FROM price_index_wide
  UNION ALL SELECT ref_month, '2', two_bedrooms FROM price_index_wide
  UNION ALL SELECT ref_month, '3', three_bedrooms FROM price_index_wide
  UNION ALL SELECT ref_month, '4', four_bedrooms FROM price_index_wide
) WHERE price_m2 IS NOT NULL"""

MARKET_PRICE_INDEX_SQL = with_ctes(KB_FIRST, KB_CLEAN) + f""", seen AS (
  SELECT source, id, strftime(datahora, '%Y-%m') AS ref_month, preco FROM listing_history
  WHERE preco > 10000 AND preco < 10000000 AND datahora IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, id, strftime(datahora, '%Y-%m')
                             ORDER BY datahora DESC, preco DESC) = 1
), priced AS (
  SELECT ref_month, n_quartos, seen.preco / tamanho AS m2 FROM seen JOIN kb_clean USING (source, id)
  WHERE seen.preco / tamanho < 30000
), classed AS (
  SELECT ref_month, 'total' AS bedrooms, m2 FROM priced
  UNION ALL SELECT ref_month, CAST(least(CAST(n_quartos AS INT), 4) AS VARCHAR), m2 FROM priced
), idx AS (
  SELECT ref_month, bedrooms, count(*) AS n_listings, median(m2) AS median_m2 FROM classed GROUP BY ALL
), published AS (
  SELECT ref_month, bedrooms, max(price_m2) AS published_m2 FROM ({PRICE_INDEX_UNPIVOT_SQL}) GROUP BY ALL
)
SELECT i.ref_month, i.bedrooms, i.n_listings, i.median_m2, i.median_m2 / b.median_m2 - 1 AS monthly_change,
       published_m2, i.median_m2 / nullif(published_m2, 0) - 1 AS gap
FROM idx i
LEFT JOIN idx b ON b.bedrooms = i.bedrooms
  AND b.ref_month = strftime(strptime(i.ref_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
LEFT JOIN published p ON p.ref_month = i.ref_month AND p.bedrooms = i.bedrooms"""


TIME_ON_MARKET_SQL = f"""
WITH seen AS (
  SELECT source, id, datahora, coalesce(datahora - lag(datahora) OVER w > INTERVAL 90 DAY, false)::INT AS starts
  FROM (SELECT DISTINCT source, id, datahora FROM listing_history WHERE datahora IS NOT NULL)
  WINDOW w AS (PARTITION BY source, id ORDER BY datahora)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY source, id ORDER BY datahora) AS spell FROM seen),
spells AS (
  SELECT source, id, date_diff('day', min(datahora)::DATE, max(datahora)::DATE) AS days,
         (SELECT max(datahora) FROM listing_history) - max(datahora) <= INTERVAL 90 DAY AS is_open
  FROM numbered GROUP BY source, id, spell),
placed AS (
  SELECT days, is_open, bairro FROM spells LEFT JOIN
    (SELECT source, id, max({fold('bairro')}) AS bairro FROM listing_register GROUP BY ALL) USING (source, id)),
grouped AS (
  SELECT 'city' AS level, NULL AS bairro, days, is_open FROM placed
  UNION ALL SELECT 'bairro', bairro, days, is_open FROM placed WHERE bairro <> ''),
lengths AS (
  SELECT level, bairro, days, count(*) FILTER (NOT is_open) AS n_closed, count(*) FILTER (is_open) AS n_open FROM grouped GROUP BY ALL),
at_risk AS (
  SELECT *, (sum(n_closed + n_open) OVER (PARTITION BY level, bairro ORDER BY days DESC))::BIGINT AS n_at_risk FROM lengths)
SELECT level, bairro, days::INT AS days, n_at_risk, n_closed, n_open,
       product(1 - n_closed / n_at_risk) OVER (PARTITION BY level, bairro ORDER BY days) AS survival
FROM at_risk"""
