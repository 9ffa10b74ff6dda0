"""Coordinate and room-count imputation, features and their reference statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import features, impute
from valora.plans import inputs
from valora.plans.sql_common import (AUCTION_CLEAN, IMPUTE_KB, KB_CLEAN, KB_CLEAN_TRAINING, KB_FIRST,
                                     OPEN_AUCTIONS, with_ctes)
from valora.sources.tables import read_table


def imputed_kb_and_auctions(kb: DataFrame, auctions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Step 1 imputes the KB on itself; step 2 imputes auctions from it."""
    kb_i = impute.impute_kb_coordinates(kb)
    au_i = impute.impute_auction_coordinates(auctions, kb_i)
    return kb_i, au_i


def impute_coordinates_from(kb: DataFrame, auctions: DataFrame) -> DataFrame:
    kb_i, au_i = imputed_kb_and_auctions(kb, auctions)
    cols = ["id", "bairro", "latitude", "longitude", "imputed"]
    return kb_i.select(F.lit("kb").alias("kind"), *cols).unionByName(
        au_i.select(F.lit("auction").alias("kind"), *cols))


def impute_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Knowledge-base and auction coordinates with gaps filled from bairro / city means."""
    return impute_coordinates_from(inputs.kb_clean(spark, base), inputs.auction_clean(spark, base))


def _null_counts(df: DataFrame, kind: str, stage: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("latitude").isNull()).alias("null_latitude"),
        F.count_if(F.col("longitude").isNull()).alias("null_longitude"),
    ).select(F.lit(kind).alias("kind"), F.lit(stage).alias("stage"), "n_rows", "null_latitude",
             "null_longitude")


def coordinate_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing coordinates before and after imputation, for the KB and auctions."""
    kb = inputs.kb_clean(spark, base)
    au = inputs.auction_clean(spark, base)
    kb_i, au_i = imputed_kb_and_auctions(kb, au)
    return (_null_counts(kb, "kb", "before").unionByName(_null_counts(kb_i, "kb", "after"))
            .unionByName(_null_counts(au, "auction", "before"))
            .unionByName(_null_counts(au_i, "auction", "after")))


def training_base(spark: SparkSession, base: str) -> DataFrame:
    """kb_clean_training with coordinates imputed from its own means."""
    return impute.impute_kb_coordinates(inputs.kb_clean_training(spark, base)).drop("imputed")


def room_imputer_fit(spark: SparkSession, base: str) -> DataFrame:
    """Lines of rooms and bathrooms on area and the median parking count."""
    return impute.fit_room_imputer(training_base(spark, base))


def approx_median_parking(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-memory approximate median parking count of the training rows."""
    return impute.approx_median(training_base(spark, base), "n_garagem")


def auction_rooms(auctions: DataFrame, imputer: DataFrame) -> DataFrame:
    rows = auctions.select("id", "tamanho", "n_quartos", F.lit(None).cast("int").alias("n_banheiros"),
                           "n_garagem")
    return impute.apply_room_imputer(rows, imputer).select("id", "n_quartos", "n_banheiros", "n_garagem")


def impute_auction_rooms(spark: SparkSession, base: str) -> DataFrame:
    """Room, bathroom and parking counts of clean auctions, gaps filled."""
    return auction_rooms(inputs.auction_clean(spark, base), room_imputer_fit(spark, base))


def training_rows_from(train_base: DataFrame) -> DataFrame:
    imputer = impute.fit_room_imputer(train_base)
    rows = impute.apply_room_imputer(train_base, imputer)
    rows = rows.where((F.col("n_quartos") > 0) & (F.col("n_quartos") < 10)
                      & (F.col("n_banheiros") > 0) & (F.col("n_banheiros") < 10))
    rows = features.with_ratio_features(rows)
    return rows.select("id", "preco", "bairro", "tamanho", "n_quartos", "n_banheiros", "n_garagem",
                       "latitude", "longitude", "tamanho_por_quarto", "banheiros_por_quarto")


def price_model_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Training rows of the price model: cleaned, imputed, with ratio features."""
    return training_rows_from(training_base(spark, base))


def knn_base_from(kb: DataFrame, auctions: DataFrame, kb_i: DataFrame | None = None) -> DataFrame:
    """KB rows with imputed coordinates and every comparable feature present."""
    if kb_i is None:
        kb_i, _ = imputed_kb_and_auctions(kb, auctions)
    rows = kb.drop("latitude", "longitude").join(kb_i.select("id", "latitude", "longitude"), "id")
    need = features.KNN_FEATURES + ["preco"]
    cond = None
    for c in need:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.where(cond)


def knn_base(spark: SparkSession, base: str) -> DataFrame:
    return knn_base_from(inputs.kb_clean(spark, base), inputs.auction_clean(spark, base))


def feature_moments(spark: SparkSession, base: str) -> DataFrame:
    """Mean, population std, min and max of the six comparable features."""
    return features.feature_moments(knn_base(spark, base))


def auction_knn_features_from(kb: DataFrame, auctions: DataFrame, imputer: DataFrame,
                              moments: DataFrame | None = None, au_i: DataFrame | None = None) -> DataFrame:
    """Auction features (area, imputed counts, imputed coordinates) on the KB scale."""
    if au_i is None or moments is None:
        kb_i, au_i = imputed_kb_and_auctions(kb, auctions)
        moments = features.feature_moments(knn_base_from(kb, auctions, kb_i))
    rooms = auction_rooms(auctions, imputer)
    rows = (auctions.select("id", "tamanho", "preco_atual")
            .join(rooms, "id")
            .join(au_i.select("id", "latitude", "longitude"), "id"))
    return features.standardize(rows, moments)


def standardize_knn_features(spark: SparkSession, base: str) -> DataFrame:
    """Auctions' six comparable features standardised with the KB moments."""
    z = auction_knn_features_from(inputs.kb_clean(spark, base), inputs.auction_clean(spark, base),
                                  room_imputer_fit(spark, base))
    return z.select("id", *[f"z_{f}" for f in features.KNN_FEATURES])


def points_of_interest_valid(spark: SparkSession, base: str) -> DataFrame:
    """Points with both coordinates and their distance-feature names."""
    return features.valid_points(read_table(spark, base, "points_of_interest"))


def poi_distance_features(spark: SparkSession, base: str) -> DataFrame:
    """Distance from every imputed KB listing to every valid point of interest."""
    kb_i, _ = imputed_kb_and_auctions(inputs.kb_clean(spark, base), inputs.auction_clean(spark, base))
    points = features.collect_points(points_of_interest_valid(spark, base))
    return features.poi_distance_rows(kb_i, points)


IMPUTE_COORDINATES_SQL = with_ctes(KB_FIRST, KB_CLEAN, OPEN_AUCTIONS, AUCTION_CLEAN, IMPUTE_KB) + """
SELECT 'kb' AS kind, id, bairro, latitude, longitude, imputed FROM kb_imputed
UNION ALL
SELECT 'auction', id, bairro, latitude, longitude, imputed FROM auction_imputed"""

COORDINATE_NULL_COUNTS_SQL = with_ctes(KB_FIRST, KB_CLEAN, OPEN_AUCTIONS, AUCTION_CLEAN, IMPUTE_KB) + """
SELECT 'kb' AS kind, 'before' AS stage, count(*) AS n_rows, count_if(latitude IS NULL) AS null_latitude,
       count_if(longitude IS NULL) AS null_longitude FROM kb_clean
UNION ALL SELECT 'kb', 'after', count(*), count_if(latitude IS NULL), count_if(longitude IS NULL) FROM kb_imputed
UNION ALL SELECT 'auction', 'before', count(*), count_if(latitude IS NULL), count_if(longitude IS NULL) FROM auction_clean
UNION ALL SELECT 'auction', 'after', count(*), count_if(latitude IS NULL), count_if(longitude IS NULL) FROM auction_imputed"""

TRAINING_BASE = """
tb_means_b AS (SELECT bairro, avg(latitude) AS lat_b, avg(longitude) AS lon_b FROM kb_clean_training GROUP BY bairro),
tb_means_c AS (SELECT avg(latitude) AS lat_c, avg(longitude) AS lon_c FROM kb_clean_training),
training_base AS (
  SELECT k.id, k.source, k.preco, k.tamanho, k.n_quartos, k.n_banheiros, k.n_garagem, k.bairro,
         coalesce(k.latitude, b.lat_b, c.lat_c) AS latitude,
         coalesce(k.longitude, b.lon_b, c.lon_c) AS longitude
  FROM kb_clean_training k LEFT JOIN tb_means_b b ON k.bairro = b.bairro, tb_means_c c
  WHERE coalesce(k.latitude, b.lat_b, c.lat_c) IS NOT NULL
    AND coalesce(k.longitude, b.lon_b, c.lon_c) IS NOT NULL
),
imputer AS (
  SELECT regr_slope(n_quartos, tamanho) AS sq, regr_intercept(n_quartos, tamanho) AS iq,
         regr_slope(n_banheiros, tamanho) AS sb, regr_intercept(n_banheiros, tamanho) AS ib,
         median(n_garagem::DOUBLE) AS mg
  FROM training_base
)"""

ROOM_IMPUTER_FIT_SQL = with_ctes(KB_CLEAN_TRAINING, TRAINING_BASE) + """
SELECT 'n_quartos' AS target, sq AS slope, iq AS intercept, NULL::DOUBLE AS median FROM imputer
UNION ALL SELECT 'n_banheiros', sb, ib, NULL FROM imputer
UNION ALL SELECT 'n_garagem', NULL, NULL, mg FROM imputer"""

IMPUTE_AUCTION_ROOMS_SQL = with_ctes(KB_CLEAN_TRAINING, TRAINING_BASE, OPEN_AUCTIONS, AUCTION_CLEAN) + """
SELECT id,
  trunc(coalesce(n_quartos::DOUBLE, CASE WHEN tamanho IS NOT NULL THEN greatest(round_even(iq + sq * tamanho, 0), 1.0) END, mg))::INTEGER AS n_quartos,
  trunc(coalesce(CASE WHEN tamanho IS NOT NULL THEN greatest(round_even(ib + sb * tamanho, 0), 1.0) END, mg))::INTEGER AS n_banheiros,
  trunc(coalesce(n_garagem::DOUBLE, mg))::INTEGER AS n_garagem
FROM auction_clean, imputer"""

PRICE_MODEL_TRAINING_ROWS_SQL = with_ctes(KB_CLEAN_TRAINING, TRAINING_BASE) + """
SELECT id, preco, bairro, tamanho, n_quartos, n_banheiros, n_garagem, latitude, longitude,
       tamanho / (n_quartos + 0.000001) AS tamanho_por_quarto,
       n_banheiros / (n_quartos + 0.000001) AS banheiros_por_quarto
FROM training_base
WHERE n_quartos > 0 AND n_quartos < 10 AND n_banheiros > 0 AND n_banheiros < 10"""

KNN_BASE = """
knn_base AS (
  SELECT k.id, k.preco, k.tamanho, k.n_quartos, k.n_banheiros, k.n_garagem, i.latitude, i.longitude
  FROM kb_clean k JOIN kb_imputed i ON k.id = i.id
  WHERE k.preco IS NOT NULL AND k.tamanho IS NOT NULL AND k.n_quartos IS NOT NULL
    AND k.n_banheiros IS NOT NULL AND k.n_garagem IS NOT NULL
),
moments AS (
  SELECT avg(tamanho) AS m1, stddev_pop(tamanho) AS s1, min(tamanho) AS a1, max(tamanho) AS b1,
         avg(n_quartos) AS m2, stddev_pop(n_quartos) AS s2, min(n_quartos) AS a2, max(n_quartos) AS b2,
         avg(n_banheiros) AS m3, stddev_pop(n_banheiros) AS s3, min(n_banheiros) AS a3, max(n_banheiros) AS b3,
         avg(n_garagem) AS m4, stddev_pop(n_garagem) AS s4, min(n_garagem) AS a4, max(n_garagem) AS b4,
         avg(latitude) AS m5, stddev_pop(latitude) AS s5, min(latitude) AS a5, max(latitude) AS b5,
         avg(longitude) AS m6, stddev_pop(longitude) AS s6, min(longitude) AS a6, max(longitude) AS b6,
         count(*) AS n
  FROM knn_base
)"""

FEATURE_MOMENTS_SQL = with_ctes(KB_FIRST, KB_CLEAN, OPEN_AUCTIONS, AUCTION_CLEAN, IMPUTE_KB, KNN_BASE) + """
SELECT 'tamanho' AS feature, m1 AS mean, s1 AS std, a1::DOUBLE AS min, b1::DOUBLE AS max, n AS n_rows FROM moments
UNION ALL SELECT 'n_quartos', m2, s2, a2, b2, n FROM moments
UNION ALL SELECT 'n_banheiros', m3, s3, a3, b3, n FROM moments
UNION ALL SELECT 'n_garagem', m4, s4, a4, b4, n FROM moments
UNION ALL SELECT 'latitude', m5, s5, a5, b5, n FROM moments
UNION ALL SELECT 'longitude', m6, s6, a6, b6, n FROM moments"""

POINTS_OF_INTEREST_VALID_SQL = """
SELECT point_name, latitude, longitude,
       'dist_' || lower(replace(regexp_replace(point_name, '[^\\p{L}\\p{N}\\s]', '', 'g'), ' ', '_')) AS feature_name
FROM points_of_interest WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

POI_DISTANCE_FEATURES_SQL = with_ctes(KB_FIRST, KB_CLEAN, OPEN_AUCTIONS, AUCTION_CLEAN, IMPUTE_KB) + f"""
, p AS ({POINTS_OF_INTEREST_VALID_SQL})
SELECT k.id, p.feature_name, sqrt(pow(k.latitude - p.latitude, 2) + pow(k.longitude - p.longitude, 2)) AS distance
FROM kb_imputed k, p"""
