"""How document filters interact: what each filter removes in every order in which they can run.

A document's failures are one bit mask, so the documents shrink to at most
2^n counted cells for each part of the table before any order is looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from valora.llm.quality import word_array
from valora.session import shared_dir

#: The filters' letters, in the order of their bits: A short text, B few different words, C many capitals,
#: D symbols of markup or code, E copy of an earlier document.
FILTERS = "ABCDE"

#: Orders grow one filter at a time.  Each level takes the filters not applied yet, looks at the part's cells that
#: the applied ones left, and adds what its filter does there to the steps so far.
ORDERS_SQL = """
WITH RECURSIVE orders AS (
  SELECT part, '' AS filter_order, 0 AS applied, CAST(array() AS {steps}) AS steps FROM {{cells}}
  UNION ALL
  SELECT o.part, concat(o.filter_order, f.letter), o.applied | f.bit,
         concat(o.steps, array(aggregate(
           c.cells,
           named_struct('letter', f.letter, 'kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L,
                        'good_lost', 0L, 'toxic_lost', 0L),
           (s, x) -> named_struct(
             'letter', s.letter,
             'kept', s.kept + if((x.mask & (o.applied | f.bit)) = 0, x.n, 0L),
             'removed', s.removed + if((x.mask & o.applied) = 0 AND (x.mask & f.bit) <> 0, x.n, 0L),
             'redundant', s.redundant + if((x.mask & o.applied) <> 0 AND (x.mask & f.bit) <> 0, x.n, 0L),
             'unique_fails', s.unique_fails + if(x.mask = f.bit, x.n, 0L),
             'good_lost', s.good_lost + if((x.mask & o.applied) = 0 AND (x.mask & f.bit) <> 0, x.n_good, 0L),
             'toxic_lost', s.toxic_lost + if((x.mask & o.applied) = 0 AND (x.mask & f.bit) <> 0, x.n_toxic, 0L)))))
  FROM orders o
  JOIN (VALUES {filters}) AS f(letter, bit) ON (o.applied & f.bit) = 0
  JOIN {{cells}} c ON c.part = o.part
)
SELECT part, filter_order, steps FROM orders WHERE applied = {all_bits} LIMIT ALL
"""
STEPS = ("array<struct<letter: string, kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, "
         "good_lost: bigint, toxic_lost: bigint>>")


def failures(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id``, ``part`` (its language) and ``mask`` of the filters it fails, by whole text.

    A has under 200 words; B has fewer different words than half of its words;
    C has over 3% capitals A-Z; D holds one of ``#$%&*|``; E has the same text
    as a document with a smaller id.

    Defined cases: a null text is an empty one, a null language is ''; rows
    that repeat an id are judged each and are no copies of one another; a
    document without an id is never a copy and has none.
    """
    shared_dir(docs.sparkSession)
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    read = read.withColumn("words", word_array(F.col("text")))
    n_words = F.size("words").cast("long")
    own = [n_words < 200, 100 * F.size(F.array_distinct("words")).cast("long") < 50 * n_words,
           100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long") > 3 * F.length("text").cast("long"),
           F.col("text").rlike("[#$%&*|]")]
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(own)), F.lit(0))
    known = read.select("doc_id", "part", bits.alias("own"), F.unhex(F.sha2("text", 256)).alias("digest")).checkpoint()
    # Joined by id, not by text: a text that a third of the documents share is spread over all tasks.
    first = known.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", "digest", F.lit(True).alias("is_first"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return known.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("own") + F.when(copy, 1 << len(own)).otherwise(0)).alias("mask"))


def interactions(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step, with document counts.

    ``failed`` has columns part, mask (bit k: fails the k-th filter), good and
    toxic (whether losing the document counts as such).  Counts within the
    part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail this
    filter but went earlier), ``unique_fails`` (fail no other), ``good_lost``
    and ``toxic_lost`` among the removed, and ``shapley``, what the filter
    removes summed over all orders.

    The number of orders is the factorial of the number of filters.  Without
    documents there are no parts and no rows.
    """
    shared_dir(failed.sparkSession)
    cells = (failed.groupBy("part", "mask")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "n_good", "n_toxic")).alias("cells")).checkpoint())
    values = ", ".join(f"('{letter}', {1 << k})" for k, letter in enumerate(filters))
    sql = ORDERS_SQL.format(steps=STEPS, filters=values, all_bits=(1 << len(filters)) - 1)
    orders = failed.sparkSession.sql(sql, cells=cells)
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("at", "s"))
    removed = steps.select("part", "filter_order", (F.col("at") + 1).alias("step"), "s.*")
    every = removed.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return removed.join(every, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of the five text filters over documents, with losses by their labels.

    A document is good if one of its labels has quality 1 and toxic if one has
    toxic 1; documents without labels are neither.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return interactions(failures(docs).join(marks, "doc_id", "left"))
