"""Jobs over a folder of tables: each takes (spark, base) and reads <base>/<table>.parquet whole.

The jobs call one operator each and shape its results for comparison: digests
instead of texts, ids and spans.  Repeated rows, nulls and empty tables are
handled as each operator's docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from valora.llm import (byte_bpe, chat_format, filter_audit, license_scan, mixing, pii, quality, simhash, source_divergence,
                        token_blocks, token_count, toxicity, vector_dedup)
from valora.session import fresh_path

#: A text counts as toxic from this probability on.
TOXIC_FROM = 0.4


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its group of near copies."""
    return simhash.near_duplicates(_table(spark, base, "documents"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Number of near copies of every embedding, its group, and whether it stays."""
    return vector_dedup.near_duplicates(_table(spark, base, "embeddings"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in documents: doc_id, license and the share of the notice found."""
    return license_scan.scan(_table(spark, base, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain-text turns, reads the result back, and digests what was read.

    ``turns_sha256`` covers role, line end, text and line end of each turn;
    ``loss_sha256`` and ``loss_chars`` cover the texts under the loss mask.
    """
    typed = turns.withColumn("parts", chat_format.text_parts(F.col("text")))
    read = chat_format.read_back(chat_format.format_conversations(typed))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), _sha256(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def encoded_documents(spark: SparkSession, base: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes they decode to."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = _table(spark, base, "documents").select("doc_id", byte_bpe.round_trip(ranks_file)(F.col("text")).alias("coded"))
    return coded.select("doc_id", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        _sha256(F.col("coded.ids")).alias("ids_sha256"), _sha256(F.col("coded.decoded")).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of every document."""
    return mixing.mix_report(_table(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = _table(spark, base, "documents").select("doc_id", pii.find_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(_count, pii.CERTAIN), _sha256(listed(F.filter("found", lambda s: s["kind"].isin(*pii.CERTAIN))))
                        .alias("base_sha256"), listed(F.col("found")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def toxicity_severity(spark: SparkSession, base: str) -> DataFrame:
    """Expected severity grade of every document, from a model trained on the labelled ones."""
    docs = _table(spark, base, "documents")
    model = toxicity.train(docs, toxicity.severity_grades(_table(spark, base, "labels")))
    graded = docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("severity"))
    return graded.select("doc_id", F.col("severity.expected").alias("expected_severity"),
                         F.col("severity.p_toxic").alias("p_toxic"),
                         (F.col("severity.p_toxic") >= TOXIC_FROM).alias("toxic"))


def token_counts(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = token_count.read_vocabulary(model_file)
    return _table(spark, base, "documents").select(
        "doc_id", token_count.token_count(F.col("text"), vocabulary).alias("n_tokens"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality.judge(_table(spark, base, "documents").select("doc_id", "text", "source"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept")


def source_distances(spark: SparkSession, base: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words that mark each source."""
    return source_divergence.audit(_table(spark, base, "documents"))


def stored_token_ids(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as compressed blocks and reads back where each document lies, with a checksum."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = fresh_path(spark, "token-blocks")
    token_blocks.write(_table(spark, base, "documents"), path, tokenizer_json)
    return token_blocks.read(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five document filters remove, step by step, in each of their 120 orders."""
    return filter_audit.audit(_table(spark, base, "documents"), _table(spark, base, "labels"))
