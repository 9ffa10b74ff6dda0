"""Silhouette-chosen k-means clusters of listings by size and counts.

General clusters: Spark ML k-means for each k over all listings.
Neighbourhood clusters: k-means inside every neighbourhood, for all of them
and every k at once; a step is one pass over the points and one aggregation.

Both take the k whose labels have the best exact silhouette.  That needs every
point's mean distance to every cluster: distinct points are dealt into blocks,
each two blocks of a group meet in a task, and no pair is ever a row.

The points are few bytes with much work, so they are dealt to a set number of
partitions; by their size alone they would all fall into one task.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.operators.impute import attach_one_row
from valora.shipping import ship_by_value

ship_by_value(__name__)

CLUSTER_FEATURES = ["tamanho", "n_banheiros", "n_quartos", "n_garagem"]
GENERAL_K = range(2, 30)
NEIGHBORHOOD_K = range(2, 15)
SEED = 32
UNLABELLED_BAIRRO = "não encontrado"
# Distances that a task holds at once.
_HELD = 2_000_000
# Distinct points of a block, about; a task compares it with a block of WIDER times as many.
BLOCK_POINTS = 2048
WIDER = 8
# Distinct points of a neighbourhood from which its search starts, about.
START_POINTS = 2000
# Distinct points of a neighbourhood that stay together during the search, about.
TOGETHER = 8192


def minmax_scaled(rows: DataFrame, cols: list[str] = CLUSTER_FEATURES, prefix: str = "s_") -> DataFrame:
    """Each feature scaled to [0, 1] over all rows; a constant feature becomes 0."""
    rng = rows.agg(*[F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in cols],
                   *[F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in cols])
    df = attach_one_row(rows, rng)
    df = df.withColumns({
        f"{prefix}{c}": F.when(F.col(f"_hi_{c}") == F.col(f"_lo_{c}"), F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}")))
        for c in cols
    })
    return df.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def _partitions(df: DataFrame) -> int:
    """Partitions for much work on few bytes: some for every core."""
    return 3 * df.sparkSession.sparkContext.defaultParallelism


def _distance_sums(features: list[str], ks: list[int]):
    """For two blocks: each left point's summed distance to the right points of every cluster of every labelling."""
    starts = np.cumsum([0, *ks])

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        x, y = (side[features].to_numpy(dtype=float) for side in (left, right))
        weights = np.zeros((len(right), starts[-1]))
        if len(right):
            weights[np.arange(len(right))[:, None], np.stack(right["_labels"]) + starts[:-1]] = right["_n"].to_numpy()[:, None]
        sums, step = [], 1 + _HELD // (1 + len(right))
        for s in range(0, len(left), step):
            squares = sum((x[s:s + step, None, f] - y[None, :, f]) ** 2 for f in range(len(features)))
            sums.extend(np.sqrt(squares) @ weights)
        return pd.DataFrame({"_point": left["_point"], "_sums": sums})

    return compare


def _silhouettes(ks: list[int]):
    """Silhouette of each point under every labelling, from its distance sums and the clusters' sizes."""
    starts = np.cumsum([0, *ks])

    @F.pandas_udf("array<double>")
    def silhouettes(sums: pd.Series, labels: pd.Series, sizes: pd.Series) -> pd.Series:
        sums, labels, sizes = (np.stack(c) if len(c) else np.zeros((0, starts[-1])) for c in (sums, labels, sizes))
        values, row = np.zeros((len(sums), len(ks))), np.arange(len(sums))
        for i, (start, stop) in enumerate(zip(starts, starts[1:])):
            own, size, total = labels[:, i].astype(int), sizes[:, start:stop], sums[:, start:stop]
            others = np.where(size > 0, total / np.maximum(size, 1), np.inf)
            others[row, own] = np.inf
            a, b = total[row, own] / np.maximum(size[row, own] - 1, 1), others.min(axis=1)
            known = (size[row, own] > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
            values[known, i] = (b[known] - a[known]) / np.maximum(a, b)[known]
        return pd.Series(list(values))

    return silhouettes


def distinct_points(rows: DataFrame, features: list[str]) -> DataFrame:
    """Each combination of feature values once, with its number of rows ``_n`` and an id ``_point``."""
    return (rows.groupBy(*features).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_point", F.monotonically_increasing_id()).checkpoint())


def group_silhouettes(points: DataFrame, features: list[str], ks: list[int], block_points: int = BLOCK_POINTS) -> DataFrame:
    """Exact mean silhouette (Euclidean) of each ``_group`` of ``distinct_points`` under each of several labellings.

    ``_labels`` holds a point's label in each, from 0 to k - 1.  Equal rows have
    equal silhouettes, so each combination is measured once and counts as often
    as it occurs.  Every block of a group's points meets every other in a task of
    its own; neither the driver nor a task holds all of them.  Returns
    ``_group``, ``_try`` (place in ``ks``) and ``mean``.
    """
    keys, total = ["_group", "_block", "_other"], sum(ks)
    count = F.count(F.lit(1))
    blocks = points.groupBy("_group").agg(F.ceil(count / block_points).alias("_blocks"),
                                          F.ceil(count / (WIDER * block_points)).alias("_others"))
    dealt = points.join(F.broadcast(blocks), "_group")

    def side(own: str, owns: str, other: str, others: str, *columns: str) -> DataFrame:
        """Every point in its own block, once for each block of the other side."""
        return dealt.select(*[F.col(c).alias(c) for c in ("_group", *columns, *features)], F.pmod(F.xxhash64("_point"), F.col(owns)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(other)).repartition(
                                _partitions(points), *keys)

    left, right = side("_block", "_blocks", "_other", "_others", "_point"), side("_other", "_others", "_block", "_blocks", "_labels", "_n")
    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _distance_sums(features, ks), "_point long, _sums array<double>")
    sums = parts.groupBy("_point").agg(F.collect_list("_sums").alias("_parts")).select("_point", F.aggregate(
        F.slice("_parts", 2, F.size("_parts")), F.get("_parts", F.lit(0)),
        lambda x, y: F.zip_with(x, y, lambda a, b: a + b)).alias("_sums"))
    starts = F.array(*[F.lit(int(start)) for start in np.cumsum([0, *ks])])
    sizes = (points.select("_group", "_n", F.posexplode("_labels").alias("_try", "_label"))
             .groupBy("_group", (F.get(starts, F.col("_try")) + F.col("_label")).alias("_at")).agg(F.sum("_n").alias("_size"))
             .groupBy("_group").agg(F.map_from_entries(F.collect_list(F.struct("_at", "_size"))).alias("_size"))
             .select("_group", F.transform(F.sequence(F.lit(0), F.lit(total - 1)), lambda at: F.coalesce(
                 F.try_element_at("_size", at), F.lit(0))).alias("_sizes")))
    each = sums.join(points, "_point").join(sizes, "_group").select(
        "_group", "_n", F.posexplode(_silhouettes(ks)("_sums", "_labels", "_sizes")).alias("_try", "_value"))
    return each.groupBy("_group", "_try").agg((F.sum(F.col("_value") * F.col("_n")) / F.sum("_n")).alias("mean"))


def mean_silhouettes(points: DataFrame, features: list[str], ks: list[int],
                     block_points: int = BLOCK_POINTS) -> list[float]:
    """``group_silhouettes`` of points that are one group."""
    means = group_silhouettes(points.withColumn("_group", F.lit(0)), features, ks, block_points).collect()
    return [row["mean"] for row in sorted(means, key=lambda row: row["_try"])]


def general_clusters(rows: DataFrame, ks=GENERAL_K, seed: int = SEED) -> tuple[DataFrame, list[dict]]:
    """Best-silhouette k-means labels over min-max scaled features.

    Returns (rows with general_cluster, k, silhouette) and the history of
    silhouettes for every k tried.  k stops before reaching the row count.
    """
    spark = rows.sparkSession
    scaled = minmax_scaled(rows).checkpoint()
    feats = [f"s_{c}" for c in CLUSTER_FEATURES]
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    points = assembler.transform(distinct_points(scaled, feats)).checkpoint()
    n = scaled.count()
    ks = [k for k in ks if k < n]
    # A tolerance this small stops only when no point changes its cluster any more.
    def fit(k: int):
        return KMeans(k=k, seed=seed, maxIter=1000, tol=1e-9, weightCol="_n", featuresCol="features",
                      predictionCol=f"_label_{k}").fit(points)

    # Steps are many and short: the searches run side by side, the longest first.
    with ThreadPool(min(len(ks), spark.sparkContext.defaultParallelism) or 1) as pool:
        models = pool.map(inheritable_thread_target(spark)(fit), ks[::-1], chunksize=1)[::-1]
    labelled = points
    for model in models:
        labelled = model.transform(labelled)
    labelled = labelled.withColumn("_labels", F.array(*[f"_label_{k}" for k in ks])).select(
        "_point", "_n", "_labels", *feats)
    silhouettes = mean_silhouettes(labelled.checkpoint(), feats, ks) if ks else []
    history = [{"k": k, "silhouette": found} for k, found in zip(ks, silhouettes)]
    best = max(zip(ks, silhouettes, models), key=lambda t: (t[1], -t[0]), default=None)
    if best is None:
        out = rows.withColumns({"general_cluster": F.lit(None).cast("int"), "k": F.lit(None).cast("int"),
                                "silhouette": F.lit(None).cast("double")})
        return out, history
    k, sil, model = best
    out = model.transform(assembler.transform(scaled)).withColumns({
        "general_cluster": F.col(f"_label_{k}").cast("int"), "k": F.lit(k).cast("int"), "silhouette": F.lit(sil)})
    return out.drop("features", f"_label_{k}", *feats), history


# -------------------------------------------------- per-neighbourhood search


def _nearest(x: np.ndarray, centres: np.ndarray, ks: list[int]) -> np.ndarray:
    """For each point and k, the place of the nearest of the k centres; ``centres`` holds those of every k in turn."""
    squares = sum((x[None, :, f] - centres[:, None, f]) ** 2 for f in range(x.shape[1]))
    return np.stack([part.argmin(axis=0) for part in np.split(squares, np.cumsum(ks)[:-1])], axis=1)


def _start_centres(x: np.ndarray, n: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means of points that occur ``n`` times each: far-apart starts, then steps until no point changes its cluster."""
    rng = np.random.default_rng(seed)
    centres = x[[rng.choice(len(x), p=n / n.sum())]]
    apart = np.full(len(x), np.inf)
    while len(centres) < k:
        apart = np.minimum(apart, n * ((x - centres[-1]) ** 2).sum(axis=1))
        centres = np.vstack([centres, x[rng.choice(len(x), p=apart / apart.sum()) if apart.sum() > 0 else 0]])
    weighted, labels, before = (x * n[:, None]).T, _nearest(x, centres, [k])[:, 0], None
    while before is None or (labels != before).any():
        before, sizes = labels, np.bincount(labels, n, k)
        held = sizes > 0
        centres[held] = np.stack([np.bincount(labels, values, k) for values in weighted], axis=1)[held] / sizes[held, None]
        labels = _nearest(x, centres, [k])[:, 0]
    return centres


def _dealt_by_group(points: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Points of a ``_group`` side by side, larger groups in parts of about ``together``.

    Every place where a group has points sends sums for all its centres in
    every step of the search; points dealt singly would send them from
    everywhere.
    """
    parts = points.groupBy("_group").agg(F.ceil(F.count(F.lit(1)) / together).alias("_parts"))
    return (points.join(F.broadcast(parts), "_group")
            .repartition(_partitions(points), "_group", F.pmod(F.xxhash64("_point"), F.col("_parts")))
            .sortWithinPartitions("_group").select(*points.columns))


def _fit_groups(points: DataFrame, features: list[str], ks: list[int], seed: int, start_points: int) -> dict[int, np.ndarray]:
    """Centres of every ``_group`` for every k: ``sum(ks)`` rows a group, each the mean of the points nearest to it."""
    def start(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(features)
        x, n = rows[features].to_numpy(dtype=float), rows["_n"].to_numpy(dtype=float)
        return pd.DataFrame({"_group": rows["_group"].iloc[:1], "centres": [np.vstack([_start_centres(x, n, k, seed) for k in ks]).tobytes()]})

    share = points.groupBy("_group").agg((F.lit(start_points) / F.count(F.lit(1))).alias("_share"))
    drawn = points.join(share, "_group").where(F.pmod(F.xxhash64(*features), F.lit(1_000_000)) < 1_000_000 * F.col("_share"))
    found = drawn.select("_group", "_n", *features).repartition(_partitions(points), "_group").groupBy("_group").applyInPandas(start, "_group long, centres binary").collect()
    centres = {r["_group"]: np.frombuffer(r["centres"]).reshape(-1, len(features)).copy() for r in found}
    offsets = np.cumsum([0, *ks])[:-1]

    def sums_near(centres: dict[int, np.ndarray]):
        def add_up(batches):
            for batch in batches:
                for group, rows in batch[batch["_group"].isin(centres)].groupby("_group"):
                    x, n = rows[features].to_numpy(dtype=float), rows["_n"].to_numpy(dtype=float)
                    at = (_nearest(x, centres[group], ks) + offsets).ravel()
                    parts = [np.bincount(at, np.repeat(v, len(ks)), sum(ks)) for v in (n, *(x * n[:, None]).T)]
                    yield pd.DataFrame({"_group": group, "_at": np.arange(sum(ks)), **dict(zip(["_n", *features], parts))})
        return add_up

    schema = "_group long, _at int, _n double, " + ", ".join(f"{f} double" for f in features)
    # Groups whose centres stay where they are have arrived and take no further steps.
    moving = dict(centres)
    while moving:
        sums = points.select("_group", "_n", *features).mapInPandas(sums_near(moving), schema).groupBy("_group", "_at").agg(
            *[F.sum(c).alias(c) for c in ["_n", *features]]).where("_n > 0").toArrow().to_pandas()
        moving = {}
        for group, own in sums.groupby("_group"):
            at, means = own["_at"].to_numpy(), own[features].to_numpy() / own[["_n"]].to_numpy()
            if np.abs(centres[group][at] - means).max() > 1e-12:
                moving[group] = centres[group]
            centres[group][at] = means
    return centres


def neighborhood_clusters(rows: DataFrame, ks=NEIGHBORHOOD_K, seed: int = SEED, start_points: int = START_POINTS,
                          block_points: int = BLOCK_POINTS) -> DataFrame:
    """Best-silhouette clusters within each raw bairro, of features scaled within it.

    The search starts from the clusters of about ``start_points`` distinct
    points of each bairro and goes on over all of them until no centre moves.
    The driver holds the centres, whose number grows with the bairros, not
    with the rows.  Bairros of up to two rows, null and the 'not found' bairro
    stay unlabelled.
    """
    ks, feats = list(ks), [f"s_{c}" for c in CLUSTER_FEATURES]
    sel = rows.select("id", "bairro", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])
    bounds = [f(c).alias(f"_{name}_{c}") for c in CLUSTER_FEATURES for name, f in (("lo", F.min), ("hi", F.max))]
    groups = (sel.where(F.col("bairro") != UNLABELLED_BAIRRO).groupBy("bairro").agg(F.count(F.lit(1)).alias("_rows"), *bounds)
              .where("_rows > 2").withColumn("_group", F.monotonically_increasing_id()).checkpoint())
    scaled = sel.join(groups, "bairro", "left").select("id", "bairro", "_group", "_rows", *[
        F.coalesce(F.try_divide(F.col(c) - F.col(f"_lo_{c}"), F.col(f"_hi_{c}") - F.col(f"_lo_{c}")), F.lit(0.0)).alias(f"s_{c}")
        for c in CLUSTER_FEATURES]).checkpoint()
    points = distinct_points(scaled.where("_group IS NOT NULL"), ["_group", "_rows", *feats])
    points = _dealt_by_group(points).checkpoint()
    centres = _fit_groups(points, feats, ks, seed, start_points)

    def label(batches):
        for batch in batches:
            for group, own in batch.groupby("_group"):
                yield own.assign(_labels=_nearest(own[feats].to_numpy(dtype=float), centres[group], ks).tolist())

    labelled = points.mapInPandas(label, f"{points.schema.toDDL()}, _labels array<int>").checkpoint()
    # More clusters than distinct points are no other clusters.
    most = labelled.groupBy("_group").agg(F.greatest(F.lit(2), F.least(F.max("_rows") - 1, F.count(F.lit(1)))).alias("_most"))
    tried = group_silhouettes(labelled, feats, ks, block_points).withColumn("k", F.get(F.lit(ks), F.col("_try")).cast("int"))
    best = tried.join(most, "_group").where("k <= _most").groupBy("_group").agg(
        F.max_by(F.struct("_try", "k", "mean"), F.struct("mean", -F.col("k"))).alias("best")).checkpoint()
    found = labelled.join(best, "_group").select("_group", *feats, F.get("_labels", F.col("best._try")).alias("neighborhood_cluster"),
                                                 "best.k", F.col("best.mean").alias("silhouette"))
    return scaled.join(found, ["_group", *feats], "left").select("id", "bairro", "neighborhood_cluster", "k", "silhouette")
