"""Keep one row per key with a total order, using a combinable aggregation.

``min_by`` over a struct is a partial aggregate: each partition reduces its own
rows first, so a key that holds a large share of the data is reduced map-side
before the shuffle instead of landing whole in one task (as a
``row_number()`` window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` must make the choice total (add every column as a last
    tie-break when rows may differ); identical rows may tie freely.
    """
    cols = [c for c in df.columns]
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest]) if rest else F.lit(None)
    key_order = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.min_by(packed, key_order).alias("_kept"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_kept.{c}").alias(c) for c in rest]).select(*cols)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple."""
    cols = [c for c in df.columns]
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest]) if rest else F.lit(None)
    key_order = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.max_by(packed, key_order).alias("_kept"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_kept.{c}").alias(c) for c in rest]).select(*cols)
