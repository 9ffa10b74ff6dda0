"""Streams: final state equals the batch jobs, also across stop and restart."""

import os

from pyspark.sql import functions as F

from valora.plans import registry
from valora.sources.tables import read_table, table_path
from valora.streaming import history_stream, price_alerts, register_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_register_stream_equals_batch_upsert(spark, sf001):
    assert _same(register_stream.stream_listing_register_upsert(spark, sf001),
                 registry.upsert_listing_register(spark, sf001))


def test_streams_read_tables_of_several_files(spark, sf001, tmp_path):
    """A table may be a folder of files as well as one file."""
    base = str(tmp_path)
    for name in ("listing_register", "listing_updates", "listing_history"):
        read_table(spark, sf001, name).repartition(3).write.parquet(table_path(base, name))
    for job in (price_alerts.price_drop_alerts, history_stream.stream_listing_history_append,
                register_stream.stream_listing_register_upsert):
        found = job(spark, base)
        assert found.count() > 0 and _same(found, job(spark, sf001))


def test_register_stream_survives_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    updates = read_table(spark, sf001, "listing_updates")
    batches = sorted(r[0] for r in updates.select("batch_id").distinct().collect())
    state, ckpt, quarantine = str(tmp_path / "state"), str(tmp_path / "ckpt"), str(tmp_path / "q")
    register_stream.init_state(read_table(spark, sf001, "listing_register"), state)
    half = len(batches) // 2
    # First run sees the first half of the batches (newest first, so the
    # merge must not depend on arrival order), then the stream stops.
    for b in reversed(batches[:half]):
        updates.where(f"batch_id = {b}").write.mode("overwrite").parquet(os.path.join(landing, f"b{b:06d}"))
    register_stream.run_stream(spark, landing + "/*", state, ckpt, quarantine, files_per_trigger=1)
    for b in batches[half:]:
        updates.where(f"batch_id = {b}").write.mode("overwrite").parquet(os.path.join(landing, f"b{b:06d}"))
    register_stream.run_stream(spark, landing + "/*", state, ckpt, quarantine, files_per_trigger=1)
    assert _same(register_stream.read_register(spark, state), registry.upsert_listing_register(spark, sf001))


def test_register_stream_stopped_in_the_middle_of_a_write(spark, odd, tmp_path):
    """Half of a micro-batch is stored when the stream stops; the whole of it then comes again."""
    updates, state = read_table(spark, odd, "listing_updates"), str(tmp_path / "state")
    register_stream.init_state(read_table(spark, odd, "listing_register"), state)
    register_stream.upsert_micro_batch(updates.where("pmod(hash(id), 2) = 0"), 0, state, str(tmp_path / "q"))
    register_stream.compact(spark, state, state + "-2")
    register_stream.upsert_micro_batch(updates, 0, state + "-2", str(tmp_path / "q"))
    assert _same(register_stream.read_register(spark, state + "-2"), registry.upsert_listing_register(spark, odd))


def test_history_stream_dedupes_and_keeps_late_rows(spark, sf001, tmp_path):
    hist = read_table(spark, sf001, "listing_history")
    out = history_stream.stream_listing_history_append(spark, sf001)
    assert _same(out, hist.distinct())


def test_history_stream_restart(spark, sf001, tmp_path):
    hist = read_table(spark, sf001, "listing_history")
    landing, sink, ckpt = str(tmp_path / "l"), str(tmp_path / "s"), str(tmp_path / "c")
    # Split in stored order: rows arrive as stored, at most 90 days late.
    ordered = hist.withColumn("_i", F.monotonically_increasing_id())
    cut = ordered.approxQuantile("_i", [0.5], 0.0)[0]
    ordered.where(F.col("_i") <= cut).drop("_i").write.parquet(os.path.join(landing, "p0"))
    history_stream.run_stream(spark, landing + "/*", sink, ckpt)
    ordered.where(F.col("_i") > cut).drop("_i").write.parquet(os.path.join(landing, "p1"))
    history_stream.run_stream(spark, landing + "/*", sink, ckpt)
    assert _same(spark.read.parquet(sink), hist.distinct())
