"""How far apart the sources of each language are in the words they use.

Each source has smoothed shares of the language's terms, in whole billionths.
Two sources differ by the sum of the differences of their shares over all
terms.  Most terms are missing from most sources, and a missing term has the
source's base share; so the sum starts from the bases, is corrected for the
terms of each source alone, and then for the terms that both have.

The last corrections come from a frequent-pattern tree.  A term is a row of
its sources' counts in the order of the sources; rows with an equal beginning
share its nodes, and each node is compared with its ancestors once for all
rows that pass through it.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from valora.session import shared_dir
from valora.shipping import ship_by_value

#: Terms that a worker counts before it hands over what it has.
MAX_COUNTED = 300_000
#: Corrections that a worker sums up before it hands them over.
MAX_SUMS = 4_000_000

SMOOTHING, WHOLE = 5, 1_000_000_000

#: Letters A-Z to lower case; other ASCII characters but letters to blanks; bytes of all other characters as they are.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _parts(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A long text in parts that end at blanks."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source; a null term stands for the group itself."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def hand_over() -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, found in occurrences.items() for term, n in found.items()]
        rows += [(*group, None, 0, 0) for group in occurrences]
        columns = list(zip(*rows)) or [()] * 5
        occurrences.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()])],
            ["lang", "source", "term", "n", "docs"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column for column in batch.columns)):
            group = lang.as_py(), source.as_py()
            before, in_text = len(occurrences[group]), set()
            for part in _parts((text.as_py() or b"").translate(TERM_BYTES)):
                terms = part.split()
                occurrences[group].update(terms)
                in_text.update(terms)
            documents[group].update(in_text)
            held += len(occurrences[group]) - before
            if held > MAX_COUNTED:
                yield hand_over()
                held = 0
    yield hand_over()


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of each term by lang and source.

    A term is a longest run of letters A-Z, lower-cased, and characters beyond
    ASCII.  Each group of lang and source also has a row with a null term.
    Defined cases: null text, lang and source are ''; repeated rows count each.
    """
    read = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.col("text").cast("binary").alias("text"))
    return (read.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
            .groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str, n_terms: str = "n_terms") -> Column:
    """A smoothed share in billionths, rounded down, plus one; decimals keep it exact for any count."""
    return F.expr(f"1 + ({WHOLE}BD * ({count} + {SMOOTHING})) div nullif(CAST({total} + {SMOOTHING} * {n_terms} AS DECIMAL(20, 0)), 0)")


class CountTree:
    """Frequent-pattern tree of rows of sources' counts, inserted in sorted order.

    In that order a node is complete as soon as a row leaves it, so only the
    path of the latest row is kept.  A complete node is compared with each of
    its ancestors once, and the result counts for all rows through the node.
    """

    def __init__(self) -> None:
        self.path: list[tuple] = []
        self.rows: list[int] = []
        self.numbers: dict[str, int] = {}
        self.at, self.share, self.base = (np.zeros(64, np.int64) for _ in range(3))
        self.sums: dict[int, np.ndarray] = {}

    def insert(self, path: list[tuple], rows: int) -> None:
        """``rows`` terms with the same path, whose nodes are (source, count, share, base share of the source)."""
        shared = 0
        for old, new in zip(self.path, path):
            if old != new:
                break
            shared += 1
        self._leave(shared)
        while len(path) > len(self.at):
            self.at, self.share, self.base = (np.concatenate([a, np.zeros_like(a)]) for a in (self.at, self.share, self.base))
        for k in range(shared, len(path)):
            source, _, self.share[k], self.base[k] = path[k]
            self.at[k] = self.numbers.setdefault(source, len(self.numbers))
            self.path.append(path[k])
            self.rows.append(0)
        if path:
            self.rows[-1] += rows

    def _leave(self, depth: int) -> None:
        """Completes the nodes below a depth, deepest first."""
        while len(self.path) > depth:
            k, rows = len(self.path) - 1, self.rows.pop()
            self.path.pop()
            if not k:
                return
            self.rows[-1] += rows
            share, base, shares, bases = self.share[k], self.base[k], self.share[:k], self.base[:k]
            sums = self.sums.get(self.at[k])
            if sums is None or len(sums) < len(self.numbers):
                grown = np.zeros(len(self.numbers) + 16, np.int64)
                if sums is not None:
                    grown[:len(sums)] = sums
                sums = self.sums[self.at[k]] = grown
            sums[self.at[:k]] += rows * (np.abs(share - shares) - np.abs(share - bases) - np.abs(base - shares) + np.abs(base - bases))

    def take_sums(self) -> list[tuple[str, str, int]]:
        """Corrections of pairs of sources (later one, earlier one, sum) of all complete nodes since the last call."""
        names = list(self.numbers)
        taken = [(names[a], names[b], int(sums[b])) for a, sums in self.sums.items() for b in np.flatnonzero(sums)]
        self.sums.clear()
        return taken

    def finish(self) -> list[tuple[str, str, int]]:
        self._leave(0)
        return self.take_sums()


def _corrected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def as_batch(lang: str, sums: list[tuple[str, str, int]]) -> pa.RecordBatch:
        later, earlier, values = list(zip(*sums)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(sums), pa.string()), pa.array(later, pa.string()),
                                           pa.array(earlier, pa.string()), pa.array(values, pa.int64())],
                                          ["lang", "source", "other", "both"])

    current, tree = None, CountTree()
    for batch in batches:
        for lang, path, rows in zip(*(column for column in batch.columns)):
            if lang.as_py() != current:
                yield as_batch(current, tree.finish())
                current, tree = lang.as_py(), CountTree()
            tree.insert([tuple(node.values()) for node in path.as_py()], rows.as_py())
            if len(tree.sums) * len(tree.numbers) > MAX_SUMS:
                yield as_batch(current, tree.take_sums())
    yield as_batch(current, tree.finish())


def _alone(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source and other source of its language: the differences of its own terms' shares to the other's base.

    The other's base splits the source's sorted shares into those below and
    above, whose counts and sums are enough.
    """
    other = groups.select("lang", F.col("source").alias("other"), F.col("base").alias("at"))
    asked = groups.select("lang", "source").join(other, "lang").where(F.col("source") != F.col("other"))
    merged = (shares.groupBy("lang", "source", F.col("share").alias("at")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("other", F.lit(None).cast("string")).unionByName(asked.withColumn("n", F.lit(0).cast("long"))))
    source = Window.partitionBy("lang", "source")
    below = source.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = merged.select("lang", "source", "other", "at", F.sum("n").over(below).alias("n_below"), F.sum(F.col("n") * F.col("at")).over(below)
                         .alias("sum_below"), F.sum("n").over(source).alias("n_own"), F.sum(F.col("n") * F.col("at")).over(source).alias("sum_own"))
    return sums.where(F.col("other").isNotNull()).select(
        "lang", "source", "other", "n_own",
        (F.col("at") * (2 * F.col("n_below") - F.col("n_own")) + F.col("sum_own") - 2 * F.col("sum_below")).alias("alone"))


def audit(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Terms in at least ``least_docs`` documents of their language are kept.  A
    term's share is ``1 + floor(1e9 * (count + 5) / (total + 5 * kept terms))``.
    Returns lang, source, part, item, value and rank (from 1, by value
    descending, then item).  Part ``pair``: item is each other source of the
    language, value the sum of the differences of shares.  Part ``term``: item
    is a term with a higher share in the source than in the language, value
    the difference, up to ``top_terms`` of them.

    Defined cases: as in ``term_counts``; a source without terms, or a language
    without kept terms (all its values are 0), still has its pairs; an empty
    table gives no rows.
    """
    shared_dir(docs.sparkSession)
    counts = term_counts(docs).checkpoint()
    terms = (counts.where(F.col("term").isNotNull()).groupBy("lang", "term")
             .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("row"))
             .where(F.col("docs") >= least_docs).drop("docs").checkpoint())
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("in_lang").alias("lang_total"))
    entries = terms.select("lang", "term", "in_lang", F.explode("row").alias("e")).select("lang", "term", "in_lang", "e.*")
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.where(F.col("term").isNull()).select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "n_terms", "lang_total"]).withColumn("base", F.coalesce(_share("0", "total"), F.lit(0))).checkpoint())
    shares = entries.join(groups, ["lang", "source"]).withColumns(
        {"share": _share("n", "total"), "lang_share": _share("in_lang", "lang_total")}).checkpoint()

    node = F.struct("source", "n", "share", "base")
    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(node)).alias("path"))
             .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("rows")).checkpoint())
    both = (paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_corrected, "lang string, source string, other string, both long")
            .groupBy("lang", "source", "other").agg(F.sum("both").alias("both")))
    both = both.unionByName(both.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "both"))

    alone = _alone(shares, groups).checkpoint()
    back = alone.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), F.col("n_own").alias("n_other"), F.col("alone").alias("back"))
    bases = groups.select("lang", "source", "n_terms", "base")
    pairs = (alone.join(back, ["lang", "source", "other"]).join(both, ["lang", "source", "other"], "left").join(bases, ["lang", "source"])
             .join(bases.select("lang", F.col("source").alias("other"), F.col("base").alias("other_base")), ["lang", "other"]))
    value = ((F.col("n_terms") - F.col("n_own") - F.col("n_other")) * F.abs(F.col("base") - F.col("other_base"))
             + F.col("alone") + F.col("back") + F.coalesce("both", F.lit(0)))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), value.alias("value")).withColumn(
        "rank", F.row_number().over(best_first))
    marking = shares.where(F.col("share") > F.col("lang_share")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return ranked.unionByName(marking.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms))


ship_by_value(__name__)
