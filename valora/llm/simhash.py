"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from valora.llm.quality import whole_rows
from valora.operators.components import connected_components
from valora.session import shared_dir
from valora.shipping import ship_by_value

#: Shingles hashed at a time, so that a very long text needs no more memory than a short one.
BLOCK = 255 * 256


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text as a signed integer.

    A-Z is lower-cased, words end at ASCII white space, and each run of
    ``shingle_words`` words, repeats included, counts as a feature: the XXH64
    of the words joined by blanks.  A shorter text is one feature; a text
    without words, or a null one, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, last, BLOCK):
        part = words[at:min(at + BLOCK, last) + shingle_words - 1]
        runs = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
        # Eight one-byte counters to a machine word: 255 rows can be added before one of them could overflow.
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.uint64)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        set_bits += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > last, bitorder="little").view(np.int64)[0])


def _fingerprints(shingle_words: int):
    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64())

    return of_texts


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_distance`` (0 to 3) bits.

    ``prints`` has one row per distinct ``print``.  Of up to three differing
    bits at most one lies in one of the two 32-bit halves, so each fingerprint
    looks up its halves, and all values one bit away from them, in an index of
    halves.  Only bits that are 0 are flipped: of two halves that differ in a
    bit, one has it 0 and finds the other.  Full distances are then checked.
    A fingerprint has a bounded number of others within three bits, so the
    pairs grow with the fingerprints, whatever the sizes of groups of copies.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    halves = (F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("print", 32))

    def ball(half: Column, index: int) -> Column:
        near = [half] + [F.when(half.bitwiseAND(F.lit(1 << k)) == 0, half + F.lit(1 << k)) for k in range(32)]
        return F.array(*(value * 2 + index for value in near))

    index = prints.select(F.col("print").alias("b"),
                          F.explode(F.array(halves[0] * 2, halves[1] * 2 + 1)).alias("key"))
    probes = (prints.select(F.col("print").alias("a"),
                            F.posexplode(F.concat(ball(halves[0], 0), ball(halves[1], 1))).alias("at", "key"))
              .where(F.col("key").isNotNull()))
    same_half = F.col("at") % 33 == 0
    return (probes.join(index, "key")
            .where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
                   & (F.col("a") != F.col("b")) & (~same_half | (F.col("a") < F.col("b"))))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest doc_id that links
    reach, the document's own included.  Equal fingerprints are one node of
    the graph, so groups of copies of any size cost no pairs.

    Defined cases: null, empty and blank texts have fingerprint zero and link
    like others; repeated rows each return a row; a null doc_id is returned
    and never names a component unless no other row is in it (then null);
    extra columns are ignored; an empty table gives an empty result.
    """
    marked = _marked(docs.select("doc_id", "text"), shingle_words).drop("text")
    shared_dir(docs.sparkSession)
    marked = marked.checkpoint()
    return marked.join(_components(marked, max_distance), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group that ``near_duplicates`` finds, the one with the lowest doc_id.

    Of rows that repeat this doc_id one stays, and a null doc_id stays only in
    a group without others.  Null, empty and blank texts are one group.
    Columns of any name come back as they were; an empty table stays empty.
    """
    shared_dir(docs.sparkSession)
    packed = docs.select("doc_id", "text", whole_rows(docs).alias("document"), F.monotonically_increasing_id().alias("row"))
    marked = _marked(packed, shingle_words).drop("text").checkpoint()
    kept = (marked.select("doc_id", "row", "print").join(_components(marked, max_distance), "print")
            .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept")))
    return marked.join(kept.select(F.col("kept.row").alias("row")), "row", "left_semi").select("document.*")


def _marked(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.withColumn("print", _fingerprints(shingle_words)(F.col("text").cast("binary")))


def _components(marked: DataFrame, max_distance: int) -> DataFrame:
    """For each ``print``: the ``root`` print of its component and the component's lowest doc_id."""
    nodes = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    reached = connected_components(close_pairs(nodes.select("print"), max_distance)).select(
        F.col("node").alias("print"), F.col("component").alias("root"))
    rooted = nodes.join(reached, "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(lowest, "root").select("print", "root", "component_id")


ship_by_value(__name__)
