import random
import statistics

import pytest

from tests.oracle import assert_same
from valora.plans import market


@pytest.mark.parametrize("name", [
    "knowledge_base_union", "kb_clean", "kb_clean_training", "open_auctions", "closed_auctions",
    "auction_clean", "neighborhood_price_stats", "normalize_neighborhood_names", "price_index_unpivot",
    "market_price_index",
])
def test_market_queries_match_sql(spark, sf001, name):
    df = getattr(market, name)(spark, sf001)
    assert_same(df, getattr(market, name.upper() + "_SQL"), sf001)


def test_listing_counts_ordered(spark, sf001):
    df = market.neighborhood_listing_counts(spark, sf001)
    assert_same(df, market.NEIGHBORHOOD_LISTING_COUNTS_SQL, sf001, ordered=True)


@pytest.mark.parametrize("name", ["kb_clean", "auction_clean", "neighborhood_price_stats", "market_price_index"])
def test_market_queries_on_odd_rows(spark, odd, name):
    df = getattr(market, name)(spark, odd)
    assert_same(df, getattr(market, name.upper() + "_SQL"), odd)
