"""Versions of listings, time on the market, the matched price index and price alerts."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from valora.operators import spells
from valora.plans import inputs, market, registry, versions
from valora.sources.tables import REGISTER_COLUMNS, SCHEMAS, read_table
from valora.streaming import price_alerts

DAY = dt.datetime(2024, 1, 1, 12)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (market.time_on_market, market.TIME_ON_MARKET_SQL),
    (versions.listing_versions, versions.LISTING_VERSIONS_SQL),
    (price_alerts.price_drop_alerts, price_alerts.PRICE_DROP_ALERTS_SQL),
])
def test_queries_match_sql(spark, request, query, sql, where):
    base = request.getfixturevalue(where)
    assert_same(query(spark, base), sql, base)


def test_time_on_market_by_hand(spark):
    """Five listings: left after 10 and 20 days, back after a long break, and two still open."""
    seen = {"a": [0, 10], "b": [0, 20], "c": [0, 10, 101, 102], "d": [300, 310], "e": [310]}
    rows = [(i, "portal_a", DAY + dt.timedelta(days=d), 1.0) for i, days in seen.items() for d in days for _ in range(2)]
    history = spark.createDataFrame(rows, SCHEMAS["listing_history"])
    register = spark.createDataFrame([("a", "portal_a", " Centro"), ("b", "portal_a", "")], "id string, source string, bairro string")
    found = spells.survival_curves(spells.market_spells(history), register)
    got = {(r.level, r.bairro, r.days): (r.n_at_risk, r.n_closed, r.n_open, round(r.survival, 9)) for r in found.collect()}
    assert got == {
        ("city", None, 0): (6, 0, 1, 1.0), ("city", None, 1): (5, 1, 0, 0.8), ("city", None, 10): (4, 2, 1, 0.4),
        ("city", None, 20): (1, 1, 0, 0.0), ("bairro", "centro", 10): (1, 1, 0, 0.0)}


def test_versions_grow_batch_by_batch(spark, sf001, tmp_path):
    """Batches applied one run after another, some of them twice, give the same table as all at once."""
    register, updates = inputs.register(spark, sf001), read_table(spark, sf001, "listing_updates")
    batches = sorted(r[0] for r in updates.select("batch_id").distinct().collect())
    third, root = len(batches) // 3, str(tmp_path)
    for upto in (third, 2 * third, 2 * third, len(batches)):
        versions.extend_versions(spark, root, register, updates.where(F.col("batch_id").isin(batches[:upto])))
    found = versions.read_versions(spark, root)
    assert _same(found, versions.listing_versions(spark, sf001))
    assert versions.extend_versions(spark, root, register, updates) == [] and _same(found, versions.read_versions(spark, root))
    columns = [c for c in REGISTER_COLUMNS if c != "datahora"]
    assert _same(found.where("valid_to IS NULL").select(columns), registry.upsert_listing_register(spark, sf001).select(columns))


def test_versions_refuse_a_batch_that_comes_too_late(spark, odd, tmp_path):
    register, updates = inputs.register(spark, odd), read_table(spark, odd, "listing_updates")
    first, *_, last = sorted(r[0] for r in updates.where("batch_id IS NOT NULL").select("batch_id").distinct().collect())
    versions.extend_versions(spark, str(tmp_path), register, updates.where(F.col("batch_id") == last))
    with pytest.raises(ValueError, match="older"):
        versions.extend_versions(spark, str(tmp_path), register, updates.where(F.col("batch_id") == first))


def test_late_prices_correct_alerts_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "alerts")
    price_alerts.start(spark.createDataFrame([("portal_a", "x", "centro", 100.0, 5000.0, 500.0)],
                                             "source string, id string, bairro string, tamanho double, mean_preco_m2 double, std_preco_m2 double"), root)

    def arrive(epoch, *prices):
        rows = [("x", "portal_a", DAY + dt.timedelta(days=day), price) for day, price in prices]
        price_alerts.take_in(spark.createDataFrame(rows, SCHEMAS["listing_history"]), epoch, root)
        return sorted(((r.datahora - DAY).days, r.previous_price) for r in price_alerts.read_alerts(spark, root).collect())

    assert arrive(0, (0, 5e5), (10, 4e5)) == [(10, 5e5)]
    assert arrive(1, (5, 3.9e5)) == [(5, 5e5)]
    assert arrive(1, (5, 3.9e5)) == [(5, 5e5)]
    assert arrive(2, (0, 3e5), (4, 3.9e5), (5, None)) == [(4, 5e5)]


def test_alerts_of_a_stream_in_parts(spark, sf001, tmp_path):
    """The history arrives in files of mixed times, with a stop in between."""
    history, landing, root = read_table(spark, sf001, "listing_history"), str(tmp_path / "landing"), str(tmp_path / "alerts")
    price_alerts.start(price_alerts.reference_prices(inputs.kb_clean(spark, sf001)), root)
    for part in range(3):
        history.where(F.pmod(F.hash("datahora"), F.lit(3)) == part).coalesce(1).write.parquet(os.path.join(landing, f"p{part}"))
        if part:
            price_alerts.run_stream(spark, landing + "/*", root, files_per_trigger=1)
    assert_same(price_alerts.read_alerts(spark, root), price_alerts.PRICE_DROP_ALERTS_SQL, sf001)
