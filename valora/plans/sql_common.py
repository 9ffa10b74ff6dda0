"""Reference SQL fragments (DuckDB dialect) shared by the per-query SQL texts.

Each query module composes its own reference SQL from these CTEs; the tests
run that SQL in DuckDB over the same Parquet tables and compare results.
"""

# FOLD(x): lower case, edge white space removed, accents folded.
def fold(x: str) -> str:
    return f"strip_accents(lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')))"


KB_FIRST = f"""
kb_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, source, preco, tamanho, n_quartos, n_banheiros, n_garagem, bairro, latitude, longitude,
           row_number() OVER (PARTITION BY id ORDER BY
             CASE source WHEN 'portal_a' THEN 0 WHEN 'portal_b' THEN 1 ELSE 2 END) AS rn
    FROM listing_register WHERE source IN ('portal_a','portal_b','portal_c')
  ) WHERE rn = 1
)"""

KB_CLEAN = f"""
kb_clean AS (
  SELECT id, source, preco, tamanho, n_quartos, n_banheiros, n_garagem,
         {fold('bairro')} AS bairro, latitude, longitude, preco / tamanho AS preco_m2
  FROM kb_first
  WHERE n_quartos > 0 AND n_quartos < 10 AND n_banheiros > 0 AND n_banheiros < 10
    AND tamanho > 10 AND tamanho < 1000 AND preco > 10000 AND preco < 10000000
    AND bairro IS NOT NULL AND preco / tamanho < 30000
)"""

KB_CLEAN_TRAINING = f"""
kb_train_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, source, preco, tamanho, n_quartos, n_banheiros, n_garagem, bairro, latitude, longitude,
           row_number() OVER (PARTITION BY id ORDER BY
             CASE source WHEN 'portal_a' THEN 0 WHEN 'portal_b' THEN 1 ELSE 2 END) AS rn
    FROM listing_register
    WHERE source IN ('portal_a','portal_b','portal_c')
      AND preco IS NOT NULL AND tamanho IS NOT NULL AND bairro IS NOT NULL AND id IS NOT NULL
  ) WHERE rn = 1
),
kb_clean_training AS (
  SELECT id, source, preco, tamanho, n_quartos, n_banheiros, n_garagem,
         {fold('bairro')} AS bairro, latitude, longitude
  FROM kb_train_first
  WHERE tamanho > 10 AND tamanho < 1000 AND preco > 10000 AND preco < 10000000
)"""

OPEN_AUCTIONS = """
open_auctions AS (
  SELECT * FROM auction_register
  WHERE data_primeira_praca > TIMESTAMP '2025-06-15 00:00:00'
     OR data_segunda_praca > TIMESTAMP '2025-06-15 00:00:00'
)"""

AUCTION_CLEAN = f"""
auction_na AS (
  SELECT id, nullif(rua,'<NA>') AS rua, nullif(bairro,'<NA>') AS bairro, nullif(cidade,'<NA>') AS cidade,
         nullif(link_detalhes,'<NA>') AS url, preco_primeira_praca AS preco, area_util AS tamanho,
         preco_atual, latitude, longitude, n_quartos, n_garagem, aceita_financiamento
  FROM open_auctions
),
auction_clean AS (
  SELECT id, preco, tamanho, preco_atual,
         CASE WHEN tamanho = 0 THEN NULL ELSE preco / tamanho END AS preco_m2,
         {fold('bairro')} AS bairro, rua, cidade, url, latitude, longitude, n_quartos, n_garagem
  FROM auction_na
  WHERE aceita_financiamento AND preco IS NOT NULL AND tamanho IS NOT NULL
    AND bairro IS NOT NULL AND preco_atual IS NOT NULL
)"""

NEIGHBORHOOD_STATS = """
nb_stats AS (
  SELECT 'bairro' AS level, bairro, count(*) AS n_listings, avg(preco_m2) AS mean_preco_m2,
         stddev_samp(preco_m2) AS std_preco_m2
  FROM kb_clean GROUP BY bairro
  UNION ALL
  SELECT 'city', NULL, count(*), avg(preco_m2), stddev_samp(preco_m2) FROM kb_clean
)"""

IMPUTE_KB = """
kb_means_b AS (SELECT bairro, avg(latitude) AS lat_b, avg(longitude) AS lon_b FROM kb_clean GROUP BY bairro),
kb_means_c AS (SELECT avg(latitude) AS lat_c, avg(longitude) AS lon_c FROM kb_clean),
kb_imputed AS (
  SELECT k.id, k.bairro,
         coalesce(k.latitude, b.lat_b, c.lat_c) AS latitude,
         coalesce(k.longitude, b.lon_b, c.lon_c) AS longitude,
         (k.latitude IS NULL OR k.longitude IS NULL) AS imputed
  FROM kb_clean k LEFT JOIN kb_means_b b ON k.bairro = b.bairro, kb_means_c c
  WHERE coalesce(k.latitude, b.lat_b, c.lat_c) IS NOT NULL
    AND coalesce(k.longitude, b.lon_b, c.lon_c) IS NOT NULL
),
au_means_b AS (SELECT bairro, avg(latitude) AS lat_b, avg(longitude) AS lon_b FROM kb_imputed GROUP BY bairro),
au_means_c AS (SELECT avg(latitude) AS lat_c, avg(longitude) AS lon_c FROM kb_imputed),
auction_imputed AS (
  SELECT a.id, a.bairro,
         coalesce(a.latitude, b.lat_b, c.lat_c) AS latitude,
         coalesce(a.longitude, b.lon_b, c.lon_c) AS longitude,
         (a.latitude IS NULL OR a.longitude IS NULL) AS imputed
  FROM auction_clean a LEFT JOIN au_means_b b ON a.bairro = b.bairro, au_means_c c
  WHERE coalesce(a.latitude, b.lat_b, c.lat_c) IS NOT NULL
    AND coalesce(a.longitude, b.lon_b, c.lon_c) IS NOT NULL
)"""

# Cost-adjusted return ROI(P, V) in percent (see valora.functions.finance).
def roi(p: str, v: str) -> str:
    inv = f"(1.105 * ({p}) + 5300.0)"
    s = "(pow(1.145, 10.0 / 12.0) - 1.0)"
    return f"(CASE WHEN {inv} = 0 THEN NULL ELSE 100.0 * (({v}) - {inv} - 0.06 * ({v}) - {inv} * {s}) / {inv} END)"


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)
