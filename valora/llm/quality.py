"""Quality rules for documents, made stricter for hosts whose documents mostly fail them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from valora.session import shared_dir

WHITE = r"\x20\x09-\x0D"

#: A host is poor if its shrunk share of failing documents is above this.
POOR_HOST = 0.5
#: The prior counts like at least this many documents, so that no host is judged by very few.
LEAST_PRIOR = 10.0


def word_array(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE}]+"), "")


def whole_rows(docs: DataFrame) -> Column:
    """All columns of a table as one, so that columns added beside it can't clash with them."""
    return F.struct(*(docs[f"`{name}`"] for name in docs.columns))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds what the rules look at, as long columns: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Lines are those with a word.  n_repeat_words counts the words that lie in
    a window of three words found twice or more in the text.  The windows'
    hashes are sorted with their positions in their low bits, so that equal
    ones are neighbours and the work stays in proportion to the text; a hash
    keeps at least 43 bits in texts of up to two million words.  Columns of
    the same names are replaced.
    """
    line = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(f"[^{WHITE}]"))
    step = docs.withColumns({"_words": word_array(F.col(text)), "_lines": line})
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_low": F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("_words")))) - 1}).drop("_lines")
    window = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
                         .bitwiseAND(F.bitwise_not("_low")).bitwiseOR(i.cast("long")))
    step = step.withColumn("_sorted", F.sort_array(F.slice(window, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))))
    step = step.drop("_words").withColumn("_twice", F.sort_array(F.transform(F.filter("_sorted", lambda x, i: F.coalesce(
        F.get("_sorted", i - 1).bitwiseOR(F.col("_low")) == x.bitwiseOR(F.col("_low")), F.lit(False)) | F.coalesce(
        F.get("_sorted", i + 1).bitwiseOR(F.col("_low")) == x.bitwiseOR(F.col("_low")), F.lit(False))),
        lambda x: x.bitwiseAND(F.col("_low")))))
    covered = F.transform("_twice", lambda at, i: F.least(F.coalesce(F.get("_twice", i + 1) - at, F.lit(3)), F.lit(3)))
    return step.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop(
        "_sorted", "_twice", "_low")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def any_failed() -> Column:
    """A base rule, many symbols for the words, many repeated lines, or words of unusual mean length."""
    return (base_failed() | (10 * F.col("n_symbols") > F.col("n_words"))
            | (100 * F.col("n_dup_lines") > 30 * F.col("n_lines"))
            | ~(F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))))


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """Each host's ``n_docs``, ``failed`` documents, shrunk failure ``rate`` and whether it is ``poor``.

    Rates shrink toward the mean of all hosts under a beta prior whose two
    parameters are fitted to the hosts' rates by moments, so that a host with
    few documents is not judged by them alone.  A null host is one host.
    """
    hosts = measured.groupBy(host).agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(any_failed()).alias("failed"))
    total = F.sum("n_docs")
    moments = hosts.agg(
        F.try_divide(F.sum("failed"), total).alias("mean"), (F.count(F.lit(1)) / F.nullif(total, F.lit(0))).alias("noise"),
        F.try_divide(F.sum(F.col("failed") * F.col("failed") / F.col("n_docs")), total).alias("square"))
    # Of the hosts' spread around the mean, chance alone explains mean * (1 - mean) * noise.
    even = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("square") - F.col("mean") * F.col("mean") - even * F.col("noise")
    weight = F.least(F.lit(1e6), F.greatest(F.lit(LEAST_PRIOR), F.when(spread > 0, even / spread - 1).otherwise(1e6)))
    prior = moments.select(F.lit(0).alias("_all"), "mean", weight.alias("weight"))
    return (hosts.withColumn("_all", F.lit(0)).join(F.broadcast(prior), "_all")
            .withColumn("rate", (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight")))
            .withColumn("poor", F.col("rate") > POOR_HOST).drop("_all", "mean", "weight"))


def judge(docs: DataFrame, text: str = "text", host: str = "source", keep_text: bool = True) -> DataFrame:
    """The documents with their measures, ``base_failed``, ``host_poor`` and ``kept``.

    Without ``keep_text`` the texts are left out once they are measured.  A
    document that fails a base rule goes.  One from a poor host also goes if
    it fails any other rule; clean documents stay whatever their host.

    Defined cases: a null, empty or blank text has no words and fails;
    repeated rows are judged each; a null host is a host of its own; an empty
    table stays empty; columns named like the results are replaced.
    """
    shared_dir(docs.sparkSession)
    measured = measure(docs, text)
    measured = (measured if keep_text else measured.drop(text)).checkpoint()
    poor = host_verdicts(measured, host).where("poor").select(F.col(host).alias("_host"), F.lit(True).alias("_poor"))
    judged = measured.drop("base_failed", "host_poor", "kept").join(
        poor, F.col(host).eqNullSafe(F.col("_host")), "left")
    return (judged.withColumn("host_poor", F.coalesce("_poor", F.lit(False))).drop("_host", "_poor")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("host_poor") & any_failed())))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with their columns, of any name, as they were."""
    packed = docs.select("text", "source", whole_rows(docs).alias("document"))
    return judge(packed, keep_text=False).where("kept").select("document.*")
