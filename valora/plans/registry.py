"""Register / history maintenance queries and the jobs that write them.

Query functions return DataFrames; ``*_job`` functions also write tables
(new register versions, staging and quarantine tables, date-partitioned
history appends with a ledger of applied batches) under caller-given paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import  properties, registry
from valora.plans import inputs
from valora.session import list_dir, path_exists
from valora.sources.tables import PORTALS, REGISTER_COLUMNS, read_table, table_exists


def updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_updates")


def history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_history")


def validate_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every staged row with its validity and the first failing column."""
    return registry.validate_rows(updates(spark, base))


def valid_updates(spark: SparkSession, base: str) -> DataFrame:
    return validate_listing_rows(spark, base).where(F.col("is_valid"))


def upsert_listing_register(spark: SparkSession, base: str) -> DataFrame:
    """The register after merging every valid staged batch by (source, id)."""
    return registry.upsert_register(inputs.register(spark, base), valid_updates(spark, base),
                                    ["source", "id"], REGISTER_COLUMNS)


def append_listing_history(spark: SparkSession, base: str) -> DataFrame:
    """The history plus one observation per valid staged row, repeats kept."""
    return history(spark, base).unionByName(registry.history_rows(valid_updates(spark, base)))


def listing_latest_observation(spark: SparkSession, base: str) -> DataFrame:
    """Latest price, first / last time seen and observation count per listing."""
    return registry.latest_observation(history(spark, base))


def listing_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """How each listing's price moved over its history."""
    return registry.price_changes(history(spark, base))


def listing_id_check(spark: SparkSession, base: str) -> DataFrame:
    """Stored listing ids compared with ids recomputed from the address."""
    return registry.id_check(inputs.register(spark, base))


def oldest_auction_time(spark: SparkSession, base: str) -> DataFrame:
    """Oldest auction observation time and the auction count."""
    return registry.oldest_observation(inputs.auctions(spark, base))


def purge_history_before_oldest_auction(spark: SparkSession, base: str) -> DataFrame:
    """Portal price history without observations older than the oldest auction row."""
    return registry.purge_before_oldest(history(spark, base), inputs.auctions(spark, base))


def resolve_properties(spark: SparkSession, base: str) -> DataFrame:
    """Portal adverts grouped into properties, within and across portals."""
    return properties.resolve(inputs.register(spark, base))


# ---------------------------------------------------------------- write jobs


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new numbered version under ``root`` and return its path.

    Readers take the highest version holding a ``_SUCCESS`` marker, so a
    failed write never becomes current and the old version stays readable.
    """
    spark = df.sparkSession
    done = [n for n in list_dir(spark, root) if n.startswith("version=")
            and path_exists(spark, f"{root}/{n}/_SUCCESS")]
    nxt = 1 + max([int(n.split("=")[1]) for n in done], default=0)
    path = f"{root}/version={nxt:06d}"
    df.write.mode("overwrite").parquet(path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    done = sorted(n for n in list_dir(spark, root) if n.startswith("version=")
                  and path_exists(spark, f"{root}/{n}/_SUCCESS"))
    return f"{root}/{done[-1]}" if done else None


def validate_job(spark: SparkSession, base: str, staging: str, quarantine: str) -> dict:
    """Write valid staged rows to ``staging`` and rejected rows, with the failing
    column, to ``quarantine``."""
    checked = validate_listing_rows(spark, base)
    checked.where(F.col("is_valid")).drop("is_valid", "failed_column").write.mode("overwrite").parquet(staging)
    checked.where(~F.col("is_valid")).drop("is_valid").write.mode("overwrite").parquet(quarantine)
    return {"staging": staging, "quarantine": quarantine}


def upsert_job(spark: SparkSession, base: str, register_root: str) -> str:
    """Merge valid staged batches into the newest register version (or the
    base register when none exists yet) and publish the result as a new
    version.  Re-running with the same batches yields an equal register."""
    cur = current_version(spark, register_root)
    reg = spark.read.parquet(cur) if cur else inputs.register(spark, base)
    merged = registry.upsert_register(reg, valid_updates(spark, base), ["source", "id"], REGISTER_COLUMNS)
    return publish_version(merged, register_root)


def append_history_job(spark: SparkSession, rows: DataFrame, history_root: str, ledger: str) -> int:
    """Append valid staged observations to a date-partitioned history.

    Each batch lands in its own ``load_batch`` partition written with dynamic
    partition overwrite, so a batch re-sent after a crash replaces its own
    files instead of doubling them; applied batch ids are recorded in
    ``ledger`` and skipped on later runs.  Returns the number of new batches.
    """
    seen = spark.read.parquet(ledger) if path_exists(spark, ledger) else None
    todo = rows if seen is None else rows.join(seen, "batch_id", "left_anti")
    batches = todo.select("batch_id").distinct()
    n = batches.count()
    if n == 0:
        return 0
    out = todo.select(*registry.HISTORY_COLUMNS, F.col("batch_id").alias("load_batch"),
                      F.to_date("datahora").alias("obs_date"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch", "obs_date").parquet(history_root))
    batches.write.mode("append").parquet(ledger)
    return n


def purge_job(spark: SparkSession, base: str, history_root: str) -> str:
    """Rewrite the listing history without observations older than the oldest
    auction row, as a new version under ``history_root``."""
    return publish_version(purge_history_before_oldest_auction(spark, base), history_root)


VALIDATE_LISTING_ROWS_SQL = """
SELECT * EXCLUDE (failed_column), failed_column IS NULL AS is_valid, failed_column FROM (
  SELECT *, CASE WHEN id IS NULL THEN 'id' WHEN source IS NULL THEN 'source'
    WHEN datahora IS NULL THEN 'datahora' WHEN n_quartos IS NULL THEN 'n_quartos'
    WHEN n_banheiros IS NULL THEN 'n_banheiros' WHEN n_garagem IS NULL THEN 'n_garagem'
    WHEN rua IS NULL THEN 'rua' END AS failed_column
  FROM listing_updates
)"""

VALID_UPDATES = """
valid AS (
  SELECT * FROM listing_updates
  WHERE id IS NOT NULL AND source IS NOT NULL AND datahora IS NOT NULL AND n_quartos IS NOT NULL
    AND n_banheiros IS NOT NULL AND n_garagem IS NOT NULL AND rua IS NOT NULL
)"""

UPSERT_LISTING_REGISTER_SQL = "WITH " + VALID_UPDATES + """
SELECT id, source, datahora, preco, tamanho, n_quartos, n_banheiros, n_garagem, rua, bairro, cidade,
       latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY s DESC, b DESC NULLS LAST, datahora DESC,
      preco DESC NULLS LAST, tamanho DESC NULLS LAST, n_quartos DESC, n_banheiros DESC, n_garagem DESC,
      rua DESC, bairro DESC NULLS LAST, cidade DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST) AS rn
  FROM (
    SELECT *, 0 AS s, NULL::BIGINT AS b FROM listing_register
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_id, loaded_at), 1 AS s, batch_id AS b FROM valid
  )
) WHERE rn = 1"""

APPEND_LISTING_HISTORY_SQL = "WITH " + VALID_UPDATES + """
SELECT id, source, datahora, preco FROM listing_history
UNION ALL SELECT id, source, datahora, preco FROM valid"""

LISTING_LATEST_OBSERVATION_SQL = """
SELECT h.source, h.id, min(h.datahora) AS first_seen, max(h.datahora) AS last_seen,
       max(h.preco) FILTER (WHERE h.datahora = l.ls) AS preco, count(*) AS n_observations
FROM listing_history h JOIN (SELECT source, id, max(datahora) AS ls FROM listing_history GROUP BY 1, 2) l
  ON h.source = l.source AND h.id = l.id
GROUP BY h.source, h.id"""

LISTING_ID_CHECK_SQL = """
SELECT source, id, md5(strip_accents(replace(replace(regexp_replace(lower(concat_ws('', rua, bairro, cidade)),
         '^\\s+|\\s+$', '', 'g'), ' ', ''), ',', ''))) AS computed_id,
       md5(strip_accents(replace(replace(regexp_replace(lower(concat_ws('', rua, bairro, cidade)),
         '^\\s+|\\s+$', '', 'g'), ' ', ''), ',', ''))) = id AS matches
FROM listing_register"""

OLDEST_AUCTION_TIME_SQL = "SELECT min(datahora) AS min_datahora, count(*) AS n_auctions FROM auction_register"

PURGE_HISTORY_BEFORE_OLDEST_AUCTION_SQL = """
SELECT h.* FROM listing_history h, (SELECT min(datahora) AS m FROM auction_register) a
WHERE a.m IS NULL OR h.datahora >= a.m"""

DEDUP_PAIRS = """
pairs AS (
  SELECT l.source, l.id, a.id AS auction_id,
         min(CASE WHEN l.preco = a.preco_primeira_praca THEN 1 ELSE 2 END)::INTEGER AS matched_round
  FROM listing_register l JOIN auction_register a
    ON lower(trim(l.rua)) = lower(trim(a.rua)) AND lower(trim(l.cidade)) = lower(trim(a.cidade))
   AND (l.preco = a.preco_primeira_praca OR l.preco = a.preco_segunda_praca)
  GROUP BY 1, 2, 3
)"""

DEDUP_MATCH_PAIRS_SQL = "WITH " + DEDUP_PAIRS + " SELECT * FROM pairs"

DEDUPE_PORTALS_AGAINST_AUCTIONS_SQL = "WITH " + DEDUP_PAIRS + """
SELECT * FROM listing_register l
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.source = l.source AND p.id = l.id)"""


LATEST_PER_ID = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY datahora DESC,
      CASE source WHEN 'portal_a' THEN 0 WHEN 'portal_b' THEN 1 WHEN 'portal_c' THEN 2 ELSE 3 END) AS rn
    FROM listing_register
  ) WHERE rn = 1
),
shared AS (
  SELECT l.*, count(*) OVER (PARTITION BY latitude, longitude) AS n_sharing FROM latest l
),
blanked AS (
  SELECT * EXCLUDE (latitude, longitude),
         CASE WHEN n_sharing > 1 THEN NULL ELSE latitude END AS latitude,
         CASE WHEN n_sharing > 1 THEN NULL ELSE longitude END AS longitude
  FROM shared
)"""

NULL_REPEATED_COORDINATES_SQL = "WITH " + LATEST_PER_ID + """
SELECT id, source, latitude, longitude, n_sharing FROM blanked"""

OUTLIER_TRIM_3SIGMA_SQL = "WITH " + LATEST_PER_ID + """,
present AS (SELECT * FROM blanked WHERE tamanho IS NOT NULL AND preco IS NOT NULL),
m AS (SELECT avg(tamanho) AS mt, stddev_pop(tamanho) AS st, avg(preco) AS mp, stddev_pop(preco) AS sp FROM present),
z AS (SELECT p.id, p.source, p.tamanho, p.preco, (p.tamanho - m.mt) / nullif(m.st, 0) AS z_tamanho,
             (p.preco - m.mp) / nullif(m.sp, 0) AS z_preco FROM present p, m)
SELECT * FROM z WHERE abs(z_tamanho) < 3 AND abs(z_preco) < 3"""

LISTING_PRICE_CHANGES_SQL = """
WITH p AS (SELECT source, id, datahora, max(preco) AS preco FROM listing_history
           WHERE preco IS NOT NULL AND NOT isnan(preco) GROUP BY ALL),
s AS (SELECT *, preco - lag(preco) OVER (PARTITION BY source, id ORDER BY datahora) AS step FROM p),
m AS (SELECT source, id, arg_min(preco, datahora) AS first_price, arg_max(preco, datahora) AS last_price,
             count(*) FILTER (step < 0) AS n_drops, count(*) FILTER (step > 0) AS n_rises,
             greatest(-min(step), 0) AS largest_drop, max(datahora) FILTER (step <> 0) AS last_change_at
      FROM s GROUP BY ALL),
h AS (SELECT source, id, min(datahora) AS first_seen, max(datahora) AS last_seen FROM listing_history GROUP BY ALL)
SELECT h.source, h.id, first_seen, last_seen, date_diff('day', first_seen::DATE, last_seen::DATE) AS days_on_market,
       first_price, last_price, coalesce(n_drops, 0) AS n_drops, coalesce(n_rises, 0) AS n_rises,
       coalesce(largest_drop, 0) AS largest_drop, last_change_at,
       CASE WHEN first_price <> 0 THEN last_price / first_price - 1 END AS total_change
FROM h LEFT JOIN m ON h.source = m.source AND h.id = m.id
"""
