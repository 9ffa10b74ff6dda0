"""Shared inputs of the valuation jobs, read from a base folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valora.operators import clean
from valora.sources.tables import read_table


def register(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_register")


def auctions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "auction_register")


def knowledge_base(spark: SparkSession, base: str) -> DataFrame:
    return clean.knowledge_base_union(register(spark, base))


def kb_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_knowledge_base(knowledge_base(spark, base))


def kb_clean_training(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_knowledge_base_for_training(knowledge_base(spark, base))


def auction_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_auctions(clean.open_auctions(auctions(spark, base)))
