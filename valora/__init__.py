"""valora: Spark-native analytics for real-estate listings and auctions.

The package turns crawled listing pages into typed register and price-history
tables, keeps those tables merged and de-duplicated across sources, and values
open auctions against the market (neighbourhood z-scores, a price regression,
nearest-neighbour comparables and cluster valuation).  Every job is a function
from DataFrames to a DataFrame; heavy lifting stays in Spark SQL expressions,
joins, aggregations and windows.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
