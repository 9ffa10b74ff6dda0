"""Imputation of coordinates and room counts.

Group means are computed with ``groupBy`` (map-side combined) and attached
with joins; the city-wide figures are one-row aggregates attached through a
broadcast join on a constant key (a proven one-row bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one_row(df: DataFrame) -> DataFrame:
    return F.broadcast(df.withColumn("_one", F.lit(1)))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row."""
    return df.withColumn("_one", F.lit(1)).join(_one_row(one_row), "_one", "left").drop("_one")


def coordinate_means(kb: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-bairro and city-wide means of latitude and longitude (nulls ignored)."""
    by_bairro = kb.groupBy("bairro").agg(
        F.avg("latitude").alias("_lat_b"), F.avg("longitude").alias("_lon_b")
    )
    city = kb.agg(F.avg("latitude").alias("_lat_c"), F.avg("longitude").alias("_lon_c"))
    return by_bairro, city


def fill_coordinates(rows: DataFrame, by_bairro: DataFrame, city: DataFrame) -> DataFrame:
    """Fill each null coordinate from its bairro mean, else the city mean.

    Rows still missing a coordinate afterwards (the city mean was null) are
    dropped.  Adds ``imputed``: true when either coordinate was filled.
    """
    joined = attach_one_row(rows.join(by_bairro, "bairro", "left"), city)
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    out = joined.withColumn("imputed", missing).withColumns({
        "latitude": F.coalesce("latitude", "_lat_b", "_lat_c"),
        "longitude": F.coalesce("longitude", "_lon_b", "_lon_c"),
    })
    out = out.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return out.drop("_lat_b", "_lon_b", "_lat_c", "_lon_c")


def impute_kb_coordinates(kb: DataFrame) -> DataFrame:
    """Step 1: the knowledge base imputed from its own means."""
    by_bairro, city = coordinate_means(kb)
    return fill_coordinates(kb, by_bairro, city)


def impute_auction_coordinates(auctions: DataFrame, imputed_kb: DataFrame) -> DataFrame:
    """Step 2: auctions imputed from the means of the already imputed KB."""
    by_bairro, city = coordinate_means(imputed_kb)
    return fill_coordinates(auctions, by_bairro, city)


def fit_room_imputer(rows: DataFrame) -> DataFrame:
    """Least-squares lines of rooms and bathrooms on area, and the exact median
    parking count, all in one aggregation pass.  Three rows: target, slope,
    intercept, median.

    The exact median keeps a value -> count map per partial aggregate, which
    stays small for a count column; ``approx_median_parking`` is the
    fixed-memory variant.
    """
    agg = rows.agg(
        F.regr_slope("n_quartos", "tamanho").alias("sq"),
        F.regr_intercept("n_quartos", "tamanho").alias("iq"),
        F.regr_slope("n_banheiros", "tamanho").alias("sb"),
        F.regr_intercept("n_banheiros", "tamanho").alias("ib"),
        F.median(F.col("n_garagem").cast("double")).alias("mg"),
    )
    null = F.lit(None).cast("double")
    return agg.select(F.explode(F.array(
        F.struct(F.lit("n_quartos").alias("target"), F.col("sq").alias("slope"),
                 F.col("iq").alias("intercept"), null.alias("median")),
        F.struct(F.lit("n_banheiros").alias("target"), F.col("sb").alias("slope"),
                 F.col("ib").alias("intercept"), null.alias("median")),
        F.struct(F.lit("n_garagem").alias("target"), null.alias("slope"),
                 null.alias("intercept"), F.col("mg").alias("median")),
    )).alias("r")).select("r.*")


def imputer_row(imputer: DataFrame) -> DataFrame:
    """The three imputer rows pivoted into one row of named parameters."""
    return imputer.agg(
        F.max(F.when(F.col("target") == "n_quartos", F.col("slope"))).alias("_sq"),
        F.max(F.when(F.col("target") == "n_quartos", F.col("intercept"))).alias("_iq"),
        F.max(F.when(F.col("target") == "n_banheiros", F.col("slope"))).alias("_sb"),
        F.max(F.when(F.col("target") == "n_banheiros", F.col("intercept"))).alias("_ib"),
        F.max(F.when(F.col("target") == "n_garagem", F.col("median"))).alias("_mg"),
    )


def apply_room_imputer(rows: DataFrame, imputer: DataFrame) -> DataFrame:
    """Fill null rooms / bathrooms from the area lines (rounded half to even,
    at least 1), then null parking from the median, then any count still
    null from the median; counts end as integers truncated toward zero."""
    df = attach_one_row(rows, imputer_row(imputer))

    def line(target: str, slope: str, intercept: str):
        pred = F.greatest(F.bround(F.col(intercept) + F.col(slope) * F.col("tamanho")), F.lit(1.0))
        fill = F.when(F.col(target).isNull() & F.col("tamanho").isNotNull(), pred)
        return F.coalesce(F.col(target).cast("double"), fill)

    df = df.withColumns({
        "n_quartos": line("n_quartos", "_sq", "_iq"),
        "n_banheiros": line("n_banheiros", "_sb", "_ib"),
    })
    df = df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.col("_mg")).cast("int")
        for c in ("n_garagem", "n_quartos", "n_banheiros")
    })
    return df.drop("_sq", "_iq", "_sb", "_ib", "_mg")


def approx_median(rows: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median with bounded memory: a value that occurs in the data,
    rank error at most n / accuracy, plus the exact count of non-null values."""
    return rows.agg(
        F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias("median_parking"),
        F.count(column).alias("n_values"),
    )
