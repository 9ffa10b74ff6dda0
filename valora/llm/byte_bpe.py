"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

The merge ranks compile into a finite-state transducer that reads a piece of
text byte by byte.  A sequence of tokens is the BPE encoding of its bytes
exactly when each two neighbours stay apart under the merges, so an automaton
that guesses token ends and checks neighbours accepts one sequence per text.
Its states are combined into deterministic ones the first time a text needs
them; a token is emitted as soon as all open guesses agree on it, at most one
longest token after its last byte.

Texts are cut by the vocabulary's split pattern first, and each match is
encoded alone, without special tokens.

Defined cases: a null text is an empty one (no ids); bytes that are not UTF-8
are read as U+FFFD.  Encoding and decoding are column functions: they leave
rows and other columns as they are.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F

from valora.shipping import ship_by_value

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BEYOND_BASIC = re.compile("[\U00010000-\U0010ffff]")

#: Pieces and states that a worker remembers, about, so that memory stays bounded.
MAX_PIECES, MAX_STATES = 400_000, 200_000
#: Rows whose results leave a worker together.
ROWS_OUT = 256


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the text of a rank file (base64 token, blank, rank)."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class State(dict):
    """A deterministic state: for each byte met in it, the next state and the tokens emitted on the way there."""

    __slots__ = ("guesses",)

    def __init__(self, guesses: tuple):
        super().__init__()
        self.guesses = guesses


class Transducer:
    """Encodes pieces of bytes; states and transitions are made when first needed.

    Beyond ``max_states`` all states are dropped and made anew as needed.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks, self.max_states, self.states = ranks, max_states, {}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        #: The tokens' trie: child of a node by ``node << 8 | byte``, and each node's rank (-1: not a whole token).
        self.children: dict[int, int] = {}
        self.rank_at = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.rank_at))
                if node == len(self.rank_at):
                    self.rank_at.append(-1)
            self.rank_at[node] = rank
        #: Nodes with longer tokens below them; a guess that ends at another node can't go on.
        self.inner = {key >> 8 for key in self.children}
        self.spines: dict[tuple[bytes, bool], list[tuple[bytes, float]]] = {}
        self.apart: dict[int, bool] = {}
        self.restart()

    def restart(self) -> None:
        """Forgets all states but the first.

        States refer to each other in cycles; emptied ones are freed at once, also while the collector is off.
        """
        for state in self.states.values():
            state.clear()
        # A guess is (rank of the last whole token or -1, trie node of the bytes after it, ranks not yet emitted).
        self.start = State(((-1, 0, ()),))
        self.states: dict[tuple, State] = {self.start.guesses: self.start}

    def merge(self, piece: bytes) -> list[bytes]:
        """Plain BPE of a few bytes: join the pair of lowest rank, leftmost first, until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], float("inf")), i) for i in range(len(parts) - 1))
            if rank == float("inf"):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _spine(self, token: bytes, right: bool) -> list[tuple[bytes, float]]:
        """Parts of a token that touch its right (or left) end while it is merged, each with the rank that ends it.

        Empty for a token that its own bytes never merge into.
        """
        found = self.spines.get((token, right))
        if found is None:
            parts, found = [token[i:i + 1] for i in range(len(token))], []
            while len(parts) > 1:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], float("inf")), i)
                              for i in range(len(parts) - 1))
                if rank == float("inf"):
                    break
                if i == (len(parts) - 2 if right else 0):
                    found.append((parts[-1 if right else 0], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            found = [*found, (token, float("inf"))] if len(parts) == 1 else []
            self.spines[token, right] = found
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE of both tokens' bytes together gives these two tokens (or the right one, if left is -1)."""
        b = self._spine(self.bytes_of[right], False)
        if left < 0 or not b:
            return bool(b)
        a, i, j = self._spine(self.bytes_of[left], True), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.ranks.get(x + y)
            if across is not None and across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == float("inf"):
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Next state and the tokens emitted on the way to it."""
        after = self._follow(state.guesses, byte)
        shared = after[0][2] if after else ()
        for _, _, held in after:
            if not shared:
                break
            while held[:len(shared)] != shared:
                shared = shared[:-1]
        agreed = len(shared)
        key = tuple([(last, node, held[agreed:]) for last, node, held in after] if agreed else after)
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = State(key)
        step = state[byte] = target, shared
        return step

    def _follow(self, guesses: Iterable[tuple], byte: int) -> list[tuple]:
        """The guesses that remain after one more byte.

        The bytes so far have one encoding, so a token may end here in one guess only.
        """
        after, ended = [], False
        children, inner, rank_at, apart = self.children, self.inner, self.rank_at, self.apart
        for last, node, held in guesses:
            node = children.get(node << 8 | byte)
            if node is None:
                continue
            if node in inner:
                after.append((last, node, held))
            rank = rank_at[node]
            if rank >= 0 and not ended:
                pair = last << 32 | rank
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= 2 * self.max_states:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(last, rank)
                if fits:
                    ended = True
                    after.append((rank, 0, (*held, rank)))
        return after

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if len(self.states) > self.max_states:
            self.restart()
        state, out = self.start, []
        for byte in piece:
            state, emitted = state.get(byte) or self._step(state, byte)
            if emitted:
                out += emitted
        for _, node, held in state.guesses:
            if not node:
                out += held
                break
        return out


def basic_pattern(pattern: str) -> re.Pattern:
    """A split pattern for texts within the basic multilingual plane, with its character classes written as ranges.

    Python's own ``re`` knows no Unicode properties but splits about four
    times as fast as ``regex``, whose reading of each class is taken over.
    """
    plane = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    inside = False

    def ranges(name: str) -> str:
        runs = (run[0] for half in (plane[:0xD800], plane[0xD800:]) for run in regex.finditer(f"{name}+", half))
        return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs)

    def written_out(part: re.Match) -> str:
        nonlocal inside
        if part[0][0] in "[]":
            inside = part[0][0] == "["
            return part[0]
        return ranges(part[0]) if inside else f"[{ranges(part[0])}]"

    return re.compile(re.sub(r"\[|\]|\\p\{\w+\}|\\[sS]", written_out, pattern))


class Encoder:
    """Whole texts to ids, with a memo of pieces that were seen before.

    A full memo becomes the older one, from which pieces still in use return.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_states: int = MAX_STATES):
        self.transducer, self.memo, self.older = Transducer(ranks, max_states), {}, {}
        self.split, self.split_basic = regex.compile(pattern), basic_pattern(pattern)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        pieces = (self.split if BEYOND_BASIC.search(text) else self.split_basic).findall(text)
        ids = [*map(self.memo.get, pieces)]
        for i, known in enumerate(ids):
            if known is None:
                ids[i] = self._encode_new(pieces[i])
        return b"".join(ids)

    def _encode_new(self, piece: str) -> bytes:
        known = self.memo.get(piece)
        if known is None:
            known = self.older.get(piece)
            if known is None:
                ids = self.transducer.encode(piece.encode("utf-8"))
                known = pack(f"<{len(ids)}I", *ids)
            if len(self.memo) >= MAX_PIECES // 2:
                self.memo, self.older = {}, self.memo
            if len(piece) <= 64:
                self.memo[piece] = known
        return known


def decode_stream(ids: Sequence[int], bytes_of: dict[int, bytes], chunk: int = 4096) -> Iterator[str]:
    """Text of a stream of ids in parts; a character whose bytes are not all there yet waits for the next part."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), chunk):
        yield decoder.decode(b"".join(map(bytes_of.__getitem__, ids[at:at + chunk])))
    yield decoder.decode(b"", True)


def _few_at_a_time(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch.slice(at, ROWS_OUT) for batch in batches for at in range(0, len(batch), ROWS_OUT))


def _decode(ids: bytes, bytes_of: dict[int, bytes]) -> str:
    return "".join(decode_stream(np.frombuffer(ids, "<u4").tolist(), bytes_of))


def _encoded(batches: Iterator[pa.Array], coder: Encoder) -> Iterator[list[bytes]]:
    """Ids of the texts, a few texts at a time."""
    # The memos hold many small objects and no cycles: the collector would only walk them over and over.
    gc.disable()
    try:
        for texts in _few_at_a_time(batches):
            yield [coder.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in texts]
    finally:
        coder.transducer.restart()
        gc.enable()


def _read(ranks_file: str) -> bytes:
    with open(ranks_file, "rb") as file:
        return file.read()


def encoder(ranks_file: str, pattern: str = SPLIT_PATTERN,
            max_states: int = MAX_STATES) -> Callable[[Column], Column]:
    """Column function: a text's ids as little-endian unsigned 32-bit integers, one after another.

    ``ranks_file`` is read here, once; its bytes travel with the tasks.  Each
    100,000 remembered states take about 70 MB of a worker.
    """
    lines = _read(ranks_file)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encoded(batches, Encoder(parse_ranks(lines), pattern, max_states)):
            yield pa.array(ids, pa.binary())

    return lambda text: encode(text.cast("binary"))


def decoder(ranks_file: str) -> Callable[[Column], Column]:
    """Column function: the text of ids as ``encoder`` writes them (null: empty)."""
    lines = _read(ranks_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = {rank: token for token, rank in parse_ranks(lines).items()}
        for batch in _few_at_a_time(batches):
            yield pa.array((_decode(ids.as_py() or b"", bytes_of) for ids in batch), pa.string())

    return decode


def round_trip(ranks_file: str, pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """Column function: struct of a text's ``ids``, as ``encoder`` gives them, and ``decoded``, the text they decode to.

    Both come from one Python worker, which takes half the memory of an
    encoder and a decoder one after the other.
    """
    lines = _read(ranks_file)

    @F.arrow_udf("ids binary, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Encoder(parse_ranks(lines), pattern)
        for ids in _encoded(batches, coder):
            decoded = [_decode(one, coder.transducer.bytes_of) for one in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                             ["ids", "decoded"])

    return lambda text: there_and_back(text.cast("binary"))


ship_by_value(__name__)
