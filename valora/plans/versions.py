"""The stored table of listing versions: started from the register, extended by staged batches.

The table is only added to.  Each run writes a folder of new versions and then
a commit that names it and the batches it applied.  A run that stops before
its commit leaves nothing that readers see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.operators import registry, versions
from valora.plans import inputs
from valora.session import fresh_path
from valora.sources import commits
from valora.sources.tables import read_table


def _stored(spark: SparkSession, done: dict[str, dict]) -> DataFrame:
    return spark.read.parquet(*(c["folder"] for c in done.values())).select(*versions.VERSION_COLUMNS)


def _add(spark: SparkSession, root: str, number: int, rows: DataFrame, batches: list[int]) -> None:
    folder = f"{root}/versions/{number:08d}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    commits.commit(spark, root, f"{number:08d}", {"folder": folder, "batches": batches})


def extend_versions(spark: SparkSession, root: str, register: DataFrame, updates: DataFrame) -> list[int]:
    """Applies the batches of ``updates`` that the table under ``root`` doesn't have yet; returns their ids.

    A new table starts with the rows of ``register``.  Batches apply in the
    order of their ids, so one that is older than an applied one is an error.
    """
    done = commits.committed(spark, root)
    if not done:
        _add(spark, root, 0, versions.first_versions(register), [])
        done = commits.committed(spark, root)
    applied = {b for c in done.values() for b in c["batches"]}
    found = {r.batch_id for r in updates.where("batch_id IS NOT NULL").select("batch_id").distinct().collect()}  # one row for each scrape run
    new = sorted(found - applied)
    if new and applied and new[0] < max(applied):
        raise ValueError(f"batch {new[0]} is older than batch {max(applied)}, which was applied before")
    if new:
        rows = registry.validate_rows(updates).where("is_valid")
        rows = rows.where(F.col("batch_id") > max(applied)) if applied else rows.where("batch_id IS NOT NULL")
        _add(spark, root, len(done), versions.new_versions(_stored(spark, done), rows), new)
    return new


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions with their periods of validity."""
    return versions.with_periods(_stored(spark, commits.committed(spark, root)))


def listing_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each listing's register row after all staged batches."""
    root = fresh_path(spark, "listing-versions")
    extend_versions(spark, root, inputs.register(spark, base), read_table(spark, base, "listing_updates"))
    return read_versions(spark, root)


LISTING_VERSIONS_SQL = """
WITH stored AS (
  SELECT DISTINCT ON (source, id) source, id, NULL::BIGINT AS from_batch, NULL::TIMESTAMP AS valid_from, preco, tamanho, n_quartos,
         n_banheiros, n_garagem, rua, bairro, cidade, latitude, longitude
  FROM listing_register ORDER BY source, id, datahora DESC),
winners AS (
  SELECT source, id, batch_id, loaded_at, preco, tamanho, n_quartos, n_banheiros, n_garagem, rua, bairro, cidade, latitude, longitude
  FROM listing_updates
  WHERE id IS NOT NULL AND source IS NOT NULL AND datahora IS NOT NULL AND n_quartos IS NOT NULL
    AND n_banheiros IS NOT NULL AND n_garagem IS NOT NULL AND rua IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, id, batch_id ORDER BY datahora DESC,
      preco DESC NULLS LAST, tamanho DESC NULLS LAST, n_quartos DESC, n_banheiros DESC, n_garagem DESC, rua DESC,
      bairro DESC NULLS LAST, cidade DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1),
found AS (
  SELECT *, row(preco, tamanho, n_quartos, n_banheiros, n_garagem, rua, bairro, cidade, latitude, longitude) AS described
  FROM (FROM stored UNION ALL FROM winners)),
started AS (
  SELECT * FROM found
  WINDOW w AS (PARTITION BY source, id ORDER BY from_batch NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR described IS DISTINCT FROM lag(described) OVER w)
SELECT source, id, row_number() OVER w AS version, from_batch, valid_from, lead(valid_from) OVER w AS valid_to,
       preco, tamanho, n_quartos, n_banheiros, n_garagem, rua, bairro, cidade, latitude, longitude
FROM started WINDOW w AS (PARTITION BY source, id ORDER BY from_batch NULLS FIRST)"""
