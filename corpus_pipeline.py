"""From a table of documents to token ids for training, in stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; the
result is written and read again before the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from valora.llm import byte_bpe, mixing, pii, quality, simhash
from valora.session import fresh_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in the texts replaced by its kind."""
    redacted = docs.withColumn("text", pii.redacted(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts in the amounts that the sources' target weights ask for."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text (little-endian unsigned 32-bit integers) and their number."""
    # Few remembered states: the workers of earlier stages live on beside the encoder.
    encode = byte_bpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), max_states=50_000)
    ids = docs.select("doc_id", "lang", "source", encode(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-copy removal", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; intermediate tables go to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
