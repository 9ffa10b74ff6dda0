"""Model and comparable-property features: points of interest, ratios, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.functions.text import feature_name
from valora.operators.impute import attach_one_row

KNN_FEATURES = ["tamanho", "n_quartos", "n_banheiros", "n_garagem", "latitude", "longitude"]

# Points of interest are a short reference list; it is collected to build one
# expression per point, so its size is checked first.
MAX_POINTS = 10000


def valid_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates and their distance-feature name."""
    return points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "point_name", "latitude", "longitude", feature_name("point_name").alias("feature_name")
    )


def collect_points(valid: DataFrame) -> list[tuple[str, float, float]]:
    rows = valid.select("feature_name", "latitude", "longitude").orderBy("feature_name").limit(MAX_POINTS + 1).collect()
    if len(rows) > MAX_POINTS:
        raise ValueError(f"more than {MAX_POINTS} points of interest")
    return [(r[0], float(r[1]), float(r[2])) for r in rows]


def _distance(lat: float, lon: float):
    return F.sqrt(F.pow(F.col("latitude") - F.lit(lat), 2) + F.pow(F.col("longitude") - F.lit(lon), 2))


def poi_distance_rows(listings: DataFrame, points: list[tuple[str, float, float]]) -> DataFrame:
    """One row per (listing, point): planar distance in degrees.

    Generated by ``explode`` over an array of per-point structs, so each task
    emits its own rows without a join.
    """
    arr = F.array(*[
        F.struct(F.lit(name).alias("feature_name"), _distance(lat, lon).alias("distance"))
        for name, lat, lon in points
    ]) if points else F.array().cast("array<struct<feature_name:string,distance:double>>")
    return listings.select("id", F.explode(arr).alias("p")).select("id", "p.feature_name", "p.distance")


def with_poi_distance_columns(rows: DataFrame, points: list[tuple[str, float, float]]) -> DataFrame:
    """One distance column per point (wide form used as model features)."""
    return rows.withColumns({name: _distance(lat, lon) for name, lat, lon in points})


def with_ratio_features(rows: DataFrame) -> DataFrame:
    eps = F.lit(0.000001)
    return rows.withColumns({
        "tamanho_por_quarto": F.col("tamanho") / (F.col("n_quartos") + eps),
        "banheiros_por_quarto": F.col("n_banheiros") / (F.col("n_quartos") + eps),
    })


def feature_moments(base: DataFrame, features: list[str] = KNN_FEATURES) -> DataFrame:
    """Mean, population std, min, max and count of each feature, one pass."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std"),
                 F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max")]
    one = base.agg(*aggs, F.count(F.lit(1)).alias("n_rows"))
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"),
                 F.col(f"{f}__std").alias("std"), F.col(f"{f}__min").alias("min"),
                 F.col(f"{f}__max").alias("max"), F.col("n_rows").alias("n_rows"))
        for f in features
    ])).alias("m")).select("m.*")


def standardize(rows: DataFrame, moments: DataFrame, features: list[str] = KNN_FEATURES,
                prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / std per feature with the given moments; std 0 counts as 1."""
    wide = moments.agg(*[
        F.max(F.when(F.col("feature") == f, F.col(stat))).alias(f"_{stat}_{f}")
        for f in features for stat in ("mean", "std")
    ])
    df = attach_one_row(rows, wide)
    df = df.withColumns({
        f"{prefix}{f}": (F.col(f).cast("double") - F.col(f"_mean_{f}"))
        / F.when(F.col(f"_std_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"_std_{f}"))
        for f in features
    })
    return df.drop(*[f"_{stat}_{f}" for f in features for stat in ("mean", "std")])
