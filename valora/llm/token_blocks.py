"""Token ids of documents as compressed binary blocks, written and read by Spark.

Ids are coded by a range asymmetric numeral system with one frequency table
for the whole table of documents.  A block is a run of whole documents and is
decoded by itself.  Within a block the ids are dealt over interleaved coder
states, which numpy steps together.  Every so many steps the states, the place
in the code and a checksum are kept, so that a part of a block can be decoded,
and checked, without the ids before it.

A written folder holds two Parquet tables, so that it can lie wherever Spark
reads and writes, and a lost task leaves nothing half-written:

``frequencies``: token, freq (out of ``2 ** SCALE_BITS``).

``blocks``, in the order of the documents' ids over ``shard`` and ``block``:
``ids_before`` (in the shard), ``doc_ids`` and ``doc_lengths``, ``lanes``, the
``code`` (32-bit words), and for each checkpoint its ``states`` (64 bits a
lane), ``word_at`` and ``crc32`` of the ids up to the next one.  All numbers
are little-endian.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from valora.session import fresh_path
from valora.shipping import ship_by_value

#: Frequencies add up to ``2 ** SCALE_BITS``; a vocabulary may have a quarter as many tokens.
SCALE_BITS = 20
#: A coder state lies from LOW up to LOW << 32 between steps and gives off 32 bits at a time.
LOW = 1 << 31
LANES, STEPS_A_CHECKPOINT, BLOCK_IDS = 1024, 256, 1 << 20
#: Characters that are tokenized together, about; results leave a worker in parts of about as many bytes.
CHUNK, ROWS_OUT = 1 << 20, 1000
#: Words whose ids a worker remembers.
MAX_WORDS = 500_000

BLOCKS = ("shard int, block int, ids_before long, doc_ids array<long>, doc_lengths array<long>, lanes int, states binary, "
          "word_at array<long>, crc32 array<long>, code binary")


class Table:
    """Frequencies of tokens, scaled to a power of two, with what coding needs."""

    def __init__(self, freq: np.ndarray, bits: int = SCALE_BITS):
        self.bits, self.freq = bits, freq.astype(np.uint64)
        self.start = np.cumsum(self.freq, dtype=np.uint64) - self.freq

    @classmethod
    def of_counts(cls, counts: np.ndarray, bits: int = SCALE_BITS) -> Table:
        """Every counted token gets a share of at least one; the most frequent ones make up the difference."""
        whole, total = 1 << bits, sum(map(int, counts))
        if np.count_nonzero(counts) > whole // 4:
            raise ValueError(f"more than {whole // 4} tokens need a larger scale")
        freq = np.array([max(1, int(n) * whole // total) if n else 0 for n in counts], np.int64)
        for token in np.argsort(-freq, kind="stable"):
            missing = whole - int(freq.sum())
            if not missing or not freq[token]:
                break
            freq[token] += max(missing, -(freq[token] // 2))
        return cls(freq, bits)

    def token_at(self) -> np.ndarray:
        """Token of each of the ``2 ** bits`` places."""
        return np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))


@dataclass
class Block:
    """Coded ids; checkpoint k starts at id ``k * lanes * STEPS_A_CHECKPOINT``."""

    lanes: int
    states: np.ndarray
    word_at: list[int]
    crc32: list[int]
    code: np.ndarray


def encode_block(ids: np.ndarray, table: Table, lanes: int = LANES, every: int = STEPS_A_CHECKPOINT) -> Block:
    """Codes ids from the last to the first, so that they decode from the first on."""
    lanes = max(1, min(lanes, len(ids)))
    state = np.full(lanes, LOW, np.uint64)
    words, n_words, kept = [], 0, []
    for step in reversed(range(-(-len(ids) // lanes))):
        now = ids[step * lanes:(step + 1) * lanes]
        freq, start, own = table.freq[now], table.start[now], state[:len(now)]
        full = own >= freq << np.uint64(63 - table.bits)
        if full.any():
            words.append(own[full].astype(np.uint32))
            n_words += len(words[-1])
            own = np.where(full, own >> np.uint64(32), own)
        times, rest = np.divmod(own, freq)
        state[:len(now)] = (times << np.uint64(table.bits)) + rest + start
        if step % every == 0:
            part = ids[step * lanes:(step + every) * lanes]
            kept.append((state.copy(), n_words, crc32(part.astype("<u4").tobytes())))
    kept.reverse()
    return Block(lanes, np.concatenate([s for s, _, _ in kept] or [state]), [n_words - n for _, n, _ in kept],
                 [crc for _, _, crc in kept], np.concatenate(words[::-1] or [np.empty(0, np.uint32)]))


def decode_block(block: Block, n_ids: int, table: Table, token_at: np.ndarray, first: int = 0, last: int | None = None,
                 every: int = STEPS_A_CHECKPOINT) -> np.ndarray:
    """Ids from place ``first`` up to ``last``; decodes only the parts between checkpoints that hold them.

    Raises an error where a part doesn't match its checksum.
    """
    last, span = n_ids if last is None else min(last, n_ids), block.lanes * every
    bits, mask, low = np.uint64(table.bits), np.uint64((1 << table.bits) - 1), np.uint64(LOW)
    parts = []
    for k in range(first // span, -(-last // span)):
        part = np.empty(min(span, n_ids - k * span), np.uint32)
        state, at = block.states[k * block.lanes:(k + 1) * block.lanes].copy(), block.word_at[k]
        for begin in range(0, len(part), block.lanes):
            now = part[begin:begin + block.lanes]
            own = state[:len(now)]
            place = own & mask
            now[:] = token_at[place]
            own = table.freq[now] * (own >> bits) + place - table.start[now]
            short = np.flatnonzero(own < low)
            own[short] = own[short] << np.uint64(32) | block.code[at:at + len(short)]
            at += len(short)
            state[:len(now)] = own
        if crc32(part.astype("<u4").tobytes()) != block.crc32[k]:
            raise ValueError(f"ids from {k * span} on don't match their checksum")
        parts.append(part)
    ids = np.concatenate(parts or [np.empty(0, np.uint32)])
    skipped = first // span * span
    return ids[first - skipped:last - skipped]


def parts_of(text: str, size: int = CHUNK) -> list[str]:
    """A long text in parts that tokenize as they do together: cut before a blank or line end that follows a letter or digit."""
    cuts, place = [0], re.compile(r"(?<=[A-Za-z0-9])[ \n]")
    while len(text) - cuts[-1] > size and (found := place.search(text, cuts[-1] + size)):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


#: White space and a word.  Byte-level BPE joins nothing across a word's start, so each tokenizes alone as in its text.
WORDS = re.compile(r"\s*\S+|\s+")
#: The same for texts of Latin letters and signs, with words also cut after letters and digits.
LATIN = r"0-9A-Za-z\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xc0-\xd6\xd8-\xf6\xf8-\u024f"
LATIN_WORDS, BEYOND_LATIN = re.compile(rf"\s*[^\s{LATIN}]*[{LATIN}]+|\s*\S+|\s+"), re.compile("[^\0-\u024f]")


class WordMemo:
    """Tokenizes texts with a byte-level BPE tokenizer and remembers the ids of their words."""

    def __init__(self, tokenizer, kind: str, most: int = MAX_WORDS):
        self.tokenizer, self.kind, self.most, self.known = tokenizer, kind, most, {}
        vocabulary = tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # Each character of a byte-level token stands for a byte.
        self.n_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]

    def encode(self, text: str) -> bytes:
        """Ids of a text as numbers of the memo's kind."""
        return b"".join(self._encode_part(part) for part in parts_of(text))

    def _encode_part(self, text: str) -> bytes:
        words = (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)
        ids = [*map(self.known.get, words)]
        if None in ids:
            if len(self.known) > self.most:
                self.known.clear()
            new = self._encode_new({word for word, found in zip(words, ids) if found is None})
            ids = [new[word] if found is None else found for word, found in zip(words, ids)]
            self.known.update((word, found) for word, found in new.items() if len(word) <= 64)
        return b"".join(ids)

    def _encode_new(self, words: set[str]) -> dict[str, bytes]:
        """Words that start with white space go through the tokenizer as one text, whose ids their lengths divide."""
        joined = [word for word in words if word[0].isspace() and not word[-1].isspace()]
        alone = list(words.difference(joined))
        whole, *others = self.tokenizer.encode_batch_fast(["".join(joined), *alone], add_special_tokens=False)
        ids = np.array(whole.ids, self.kind)
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(word.encode()) for word in joined])) + 1
        width, ids = ids.itemsize, ids.tobytes()
        found = {word: ids[a * width:b * width] for word, a, b in zip(joined, [0, *ends.tolist()], ends.tolist())}
        return found | {word: np.array(one.ids, self.kind).tobytes() for word, one in zip(alone, others)}


def _tokenized(tokenizer_json: str, end_id: int, kind: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        memo, end = WordMemo(tokenizer, kind), np.array([end_id], kind).tobytes()
        for batch in batches:
            doc_ids, coded, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                coded.append(memo.encode(text.as_py()) + end)
                size += len(coded[-1])
                if size >= CHUNK or len(doc_ids) == ROWS_OUT:
                    yield _coded_rows(doc_ids, coded)
                    doc_ids, coded, size = [], [], 0
            yield _coded_rows(doc_ids, coded)

    return tokenize


def _coded_rows(doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(coded, pa.binary())], ["doc_id", "ids"])


def _counted(n_tokens: int, kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_tokens, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 100):
                ids = np.frombuffer(b"".join(batch["ids"][start:start + 100].to_pylist()), kind)
                counts += np.bincount(ids, minlength=n_tokens)
        tokens = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(counts[tokens], pa.int64())], ["token", "n"])

    return count


def _encoded(freq: np.ndarray, block_ids: int, kind: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, width = Table(freq), TaskContext.get().partitionId(), np.dtype(kind).itemsize
        doc_ids, texts, held, number, before = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), kind)
            block = encode_block(ids, table)
            row = {"shard": shard, "block": number, "ids_before": before, "doc_ids": doc_ids, "doc_lengths": [len(t) // width for t in texts],
                   "lanes": block.lanes, "states": block.states.astype("<u8").tobytes(), "word_at": block.word_at, "crc32": block.crc32,
                   "code": block.code.astype("<u4").tobytes()}
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(),
                     pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], list(row))

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                doc_ids.append(doc_id.as_py())
                texts.append(ids.as_py())
                held += len(texts[-1]) // width
                if held >= block_ids:
                    yield close()
                    doc_ids, texts, held, number, before = [], [], 0, number + 1, before + held
        if texts:
            yield close()

    return encode


def _decoded(freq: np.ndarray):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(freq)
        token_at = table.token_at()
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch[name][row].as_py() for name in batch.schema.names}
                block = Block(one["lanes"], np.frombuffer(one["states"], "<u8"), one["word_at"], one["crc32"], np.frombuffer(one["code"], "<u4"))
                ends = np.cumsum(one["doc_lengths"])
                ids = decode_block(block, int(ends[-1]), table, token_at)
                starts, first = ends - one["doc_lengths"], 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK // 4)))
                    texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[first:last], ends[first:last])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(one["doc_ids"][first:last], pa.int64()), pa.array(starts[first:last] + one["start"], pa.int64()),
                         pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])
                    first = last

    return decode


def write(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Tokenizes ``text`` of documents and writes the ids, in ascending order of ``doc_id``, to a new folder.

    ``tokenizer_json`` is the text of a byte-level BPE file of the tokenizers
    library, used without special tokens.  Each document's ids end with
    ``end_id``.  A block closes with the document that brings it to
    ``block_ids``.

    Defined cases: a null text is empty; documents without an id come first;
    rows that repeat an id are all written; no documents make an empty table.
    """
    spark = docs.sparkSession
    n_tokens = max(end_id, *json.loads(tokenizer_json)["model"]["vocab"].values()) + 1
    # Until they are coded, the ids take up as little room as the vocabulary allows.
    kind = "<u2" if n_tokens <= 1 << 16 else "<u4"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    plain = fresh_path(spark, "token-ids")
    rows.mapInArrow(_tokenized(tokenizer_json, end_id, kind), "doc_id long, ids binary").write.parquet(plain)
    tokens = spark.read.schema("doc_id long, ids binary").parquet(plain)

    # One row for each token of the vocabulary at most.
    found = tokens.select("ids").mapInArrow(_counted(n_tokens, kind), "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(n_tokens, np.int64)
    counts[[r.token for r in found]] = [r.n for r in found]
    freq = Table.of_counts(counts).freq.astype(np.int64)
    spark.createDataFrame([(int(t), int(freq[t])) for t in np.flatnonzero(freq)], "token long, freq long").coalesce(1).write.parquet(
        f"{path}/frequencies")

    # The ids' hash spreads rows that share one doc_id and puts them in a fixed order.
    order = ["doc_id", F.xxhash64("ids")]
    tokens.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_encoded(freq, block_ids, kind), BLOCKS).write.parquet(
        f"{path}/blocks")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (number of ids before it) and ``ids`` (little-endian unsigned 32-bit integers)."""
    found = spark.read.parquet(f"{path}/frequencies").collect()
    freq = np.zeros(max((r.token for r in found), default=0) + 1, np.int64)
    freq[[r.token for r in found]] = [r.freq for r in found]
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each written file.
    shards = blocks.groupBy("shard").agg(F.max(F.col("ids_before") + F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("ids_before"))
    return placed.select("start", "doc_ids", "doc_lengths", "lanes", "states", "word_at", "crc32", "code").mapInArrow(
        _decoded(freq), "doc_id long, start long, ids binary")


ship_by_value(__name__)
