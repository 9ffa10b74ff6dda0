import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from valora.operators import registry as operators
from valora.plans import registry
from valora.sources.tables import read_table


@pytest.mark.parametrize("name", [
    "validate_listing_rows", "upsert_listing_register", "append_listing_history",
    "listing_latest_observation", "listing_price_changes", "listing_id_check", "oldest_auction_time",
    "purge_history_before_oldest_auction",
    
])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_registry_queries_match_sql(spark, request, name, where):
    base = request.getfixturevalue(where)
    df = getattr(registry, name)(spark, base)
    assert_same(df, getattr(registry, name.upper() + "_SQL"), base)


def _title(s):
    out, prev_letter = [], False
    for ch in s.lower():
        out.append(ch.upper() if ch.isalpha() and not prev_letter else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def test_upsert_is_idempotent(spark, sf001):
    once = registry.upsert_listing_register(spark, sf001)
    valid = registry.valid_updates(spark, sf001)
    from valora.operators.registry import upsert_register
    from valora.sources.tables import REGISTER_COLUMNS
    twice = upsert_register(once, valid, ["source", "id"], REGISTER_COLUMNS)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_price_changes_of_one_listing(spark):
    rows = [("2024-01-01 10:00", 100.0), ("2024-01-01 12:00", 90.0), ("2024-01-01 12:00", 80.0), ("2024-01-03 09:00", 95.0),
            ("2024-01-03 09:00", 95.0), ("2024-01-04 00:00", None), ("2024-01-05 00:00", float("nan")),
            ("2024-01-09 08:00", 60.0)]
    history = spark.createDataFrame([("s", "a", t, p) for t, p in reversed(rows)] + [("s", "b", "2024-01-01 00:00", None)],
                                    "source string, id string, t string, preco double").withColumn(
        "datahora", F.col("t").cast("timestamp_ntz"))
    a, b = operators.price_changes(history).orderBy("id").collect()
    assert (a.days_on_market, a.first_price, a.last_price, a.n_drops, a.n_rises, a.largest_drop) == (8, 100, 60, 2, 1, 35)
    assert str(a.last_change_at) == "2024-01-09 08:00:00" and abs(a.total_change + 0.4) < 1e-12
    assert (b.first_price, b.n_drops, b.largest_drop, b.total_change) == (None, 0, 0, None)
