"""Jobs that write tables: purge, ranked list, cluster report export."""

import datetime as dt
import os

from pyspark.sql import functions as F

from valora.plans import  registry
from valora.sources.tables import read_table


def test_purge_job_writes_new_version(spark, sf0001, tmp_path):
    root = str(tmp_path / "history")
    path = registry.purge_job(spark, sf0001, root)
    out = spark.read.parquet(path)
    oldest = read_table(spark, sf0001, "auction_register").agg(F.min("datahora")).first()[0]
    assert out.where(F.col("datahora") < F.lit(oldest)).count() == 0
    assert out.count() == registry.purge_history_before_oldest_auction(spark, sf0001).count()
