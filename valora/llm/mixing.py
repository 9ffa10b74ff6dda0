"""Mixes the sources of a corpus to target weights, in fixed-length blocks of words.

The documents of a source form one stream, cut into blocks.  Output shards
draw blocks: each slot of a source falls on a random shard, so the sources'
counts in a shard are a multinomial draw whose totals are the sources'
targets.  A pseudorandom permutation of its source's block numbers tells which
block a slot takes, and blocks join slots by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from valora.llm.quality import whole_rows
from valora.session import shared_dir

BLOCK_WORDS = 1024
WORD = r"[^\x20\x09-\x0D]+"

#: Weights that sources take in turn, in code point order; the mix has SHARE times the corpus's words,
#: and takes no source more than MOST times.
WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2

#: Rows whose places in a stream one task works out.
STREAM_PART = 5_000
#: Slots made from one row.
SLOT_RUN = 4096
#: A prime above any number of blocks: multiplying by it modulo that number permutes the block numbers.
PRIME = 2_147_483_659


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sized: DataFrame) -> DataFrame:
    """Words that the mix takes of each ``source``: columns source, source_size and target.

    Shares follow WEIGHTS.  A source that would pass MOST times its size stops
    there, and the others share the rest by weight; the level at which that
    ends is found from sums over the sources, ordered by how soon they stop.
    """
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), in_turn % len(WEIGHTS)).cast("double")
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
               .withColumn("limit", (MOST * F.col("source_size")).cast("double")))
    whole = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    level = ((SHARE * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = sources.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(whole))
    return levels.select("source", "source_size", F.least(
        "limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def _stream(sized: DataFrame) -> DataFrame:
    """Adds ``at``, the place of each document's first word in its source's stream.

    Documents lie in hashed order.  Running sums are taken over hashed parts
    of a source and the parts' totals, so no task has to hold a whole source.
    """
    parts = max(1, sized.count() // STREAM_PART)
    dealt = sized.withColumn("part", F.pmod(F.col("order"), F.lit(parts)))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("source", "part").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                      F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))
    inside = Window.partitionBy("source", "part").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
            .withColumn("at", F.col("start") + F.col("before")).drop("_source", "_part", "part", "start", "before"))


def draw(goals: DataFrame, block_words: int = BLOCK_WORDS, shards: int = 64, seed: int = 0) -> DataFrame:
    """Slots of the mix: ``source``, ``shard``, ``epoch``, ``block`` and ``words``, the words taken from the block's start.

    Every epoch but the last takes all blocks of a source.  The last takes
    whole blocks in permuted order until its words are reached, the final slot
    a part of one; a source's short last block comes last.  The words drawn of
    a source are its target, rounded.
    """
    size, full = F.col("source_size"), F.floor(F.col("source_size") / block_words)
    plan = (goals.where(size > 0).withColumn("words", F.round("target").cast("long"))
            .withColumn("full", full).withColumn("blocks", F.ceil(size / block_words))
            .withColumn("epochs", F.floor(F.col("words") / size))
            .withColumn("rest", F.col("words") - F.col("epochs") * size)
            .withColumn("slots", F.col("epochs") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
            .where(F.col("slots") > 0))
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1,
                                                       F.lit(SLOT_RUN).cast("long")))).repartition("source", "run")
    slots = runs.withColumn("slot", F.explode(F.sequence("run", F.least(F.col("run") + SLOT_RUN, F.col("slots")) - 1)))
    epoch, index = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    shift = F.pmod(F.xxhash64(F.lit(seed), "source", "epoch"), F.greatest(F.col("full"), F.lit(1)))
    permuted = F.when(F.col("index") < F.col("full"),
                      (F.col("index") * (F.lit(PRIME) % F.greatest(F.col("full"), F.lit(1))) + shift) % F.greatest(F.col("full"), F.lit(1))).otherwise(F.col("full"))
    left = F.when(F.col("epoch") < F.col("epochs"), size).otherwise(F.col("rest")) - F.col("index") * block_words
    return slots.withColumns({"epoch": epoch, "index": index}).select(
        "source", F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.lit(shards)).alias("shard"), "epoch",
        permuted.alias("block"), F.least(left, F.lit(block_words)).alias("words"))


def _takes(sized: DataFrame, goals: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Words ``first`` to ``end`` (exclusive) of each ``row`` that the mix takes in each ``epoch``, piece by piece."""
    last = F.floor((F.col("at") + F.col("size") - 1) / block_words)
    pieces = (_stream(sized.where(F.col("size") > 0))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words), last)))
              .withColumn("from", F.col("block") * block_words - F.col("at")))
    drawn = (draw(goals, block_words, seed=seed).groupBy("source", "block")
             .agg(F.collect_list(F.struct("epoch", "words")).alias("takes"))
             .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "takes"))
    met = pieces.join(drawn, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    return (met.withColumn("take", F.explode("takes"))
            .select("row", F.col("take.epoch").alias("epoch"), F.greatest("from", F.lit(0)).alias("first"),
                    F.least(F.col("from") + F.col("take.words"), F.col("size")).alias("end"))
            .where(F.col("end") > F.col("first")))


def _sized(docs: DataFrame) -> DataFrame:
    """Columns row, doc_id, source, size and order; ``row`` tells repeated rows apart."""
    return docs.select("row", "doc_id", "source", count_words(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text").alias("order"))


def mix_report(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target (its source's) and taken, in words.

    Defined cases: null, empty and blank texts have size 0 and nothing is
    taken of them; a null source is a source of its own, the last in order;
    repeated rows count each; extra columns are ignored; reruns give the same.
    """
    shared_dir(docs.sparkSession)
    sized = _sized(docs.withColumn("row", F.monotonically_increasing_id())).checkpoint()
    goals = targets(sized).checkpoint()
    taken = _takes(sized, goals, block_words, seed).groupBy("row").agg(F.sum(F.col("end") - F.col("first")).alias("taken"))
    goal = goals.withColumnRenamed("source", "_source")
    return (sized.join(taken, "row", "left").join(goal, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mixed corpus: a row for each document and epoch that takes words of it, with the same columns.

    Whole documents keep their text as it is; of others the text holds the
    words taken, with the white space behind each.  ``n_chars`` is the new
    text's length.  Cases are defined as for ``mix_report``.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(whole_rows(docs).alias("document"), F.monotonically_increasing_id().alias("row")).checkpoint()
    sized = _sized(marked.select("row", "document.doc_id", "document.text", "document.source")).checkpoint()
    goals = targets(sized).checkpoint()
    ranges = (_takes(sized, goals, block_words, seed).groupBy("row", "epoch")
              .agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("ranges"),
                   F.sum(F.col("end") - F.col("first")).alias("taken")))
    cut = (marked.join(ranges.join(sized.select("row", "size"), "row"), "row")
           .withColumn("_words", F.when(F.col("taken") < F.col("size"), F.split(
               F.regexp_replace("document.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"))))
    part = F.array_join(F.flatten(F.transform("ranges", lambda r: F.slice(
        "_words", (r["first"] + 1).cast("int"), (r["end"] - r["first"]).cast("int")))), "")
    cut = cut.withColumn("new_text", F.when(F.col("taken") < F.col("size"), part).otherwise(F.col("document.text")))
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return cut.select(*(new.get(name, F.col("document")[name]).alias(name) for name in docs.columns))
