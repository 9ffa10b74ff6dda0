import datetime as dt
import random

from pyspark.sql import functions as F

from valora.operators import resale
from valora.plans import outcomes


def plain_relistings(auctions, archive):
    def text(value):
        return None if value is None else value.strip(" ").lower()

    found = {}
    for id_, closed_at, rua, cidade, area in auctions:
        rows = {r for r in archive if r[2] > closed_at and r[5] is not None and rua is not None and text(r[5].split(",")[0]) == text(rua) != ""
                and text(r[6]) == text(cidade) is not None and r[4] is not None and abs(r[4] - area) < 1}
        if rows:
            priced = min(((r[2], r[3]) for r in rows if r[3] is not None and r[3] > 0), default=(None, None))
            found[id_] = (len({r[:2] for r in rows}), *priced)
    return found


def test_relistings_equal_a_plain_loop(spark):
    rng = random.Random(5)
    day = dt.datetime(2025, 1, 1)
    streets, cities = ["Rua A", "rua a ", "RUA B", "", None], ["Vila", " vila", "Outra", None]
    auctions = [(f"a{k}", day + dt.timedelta(days=rng.randrange(40)), rng.choice(streets), rng.choice(cities), rng.choice([50.0, 50.4, 49.01, 80.0]))
                for k in range(60)]
    archive = [(rng.choice("xy"), f"l{rng.randrange(9)}", day + dt.timedelta(days=rng.randrange(60)), rng.choice([None, 0.0, float("nan"), 9e5, 8e5]),
                rng.choice([49.0, 50.0, 51.0, 80.0, None]), rng.choice(["Rua A, 12", "rua a", "Rua B ,3, x", ", 5", "", None]), rng.choice(cities))
               for _ in range(500)]
    got = resale.relistings(
        spark.createDataFrame(auctions, "id string, closed_at timestamp_ntz, rua string, cidade string, tamanho double"),
        spark.createDataFrame(archive + archive[:50], "source string, id string, datahora timestamp_ntz, preco double, tamanho double, rua string, cidade string"))
    want = plain_relistings(auctions, archive)
    assert want and {r.id: tuple(r)[1:] for r in got.collect()} == want


def test_every_closed_auction_is_compared(spark, sf001):
    found = outcomes.auction_outcomes(spark, sf001).checkpoint()
    assert found.count() == outcomes.closed_auctions(spark, sf001).count()
    offered = found.where("n_listings > 0")
    assert offered.count() > 0 and offered.where("resale_price is not null and abs(value_zscore / resale_price - 1 - error_zscore) < 1e-9").count() > 0
    assert found.where("n_listings = 0 and (relisted_at is not null or realized_roi is not null)").count() == 0
    assert found.where(F.col("value_knn").isNull()).count() == 0
