"""Token counts of a unigram tokenizer without making its tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming keeps the best score and its number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, functions as F

from valora.shipping import ship_by_value

SPACE = "▁"
#: An unknown character scores this much less than the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker keeps; a full memo starts anew, so that memory stays bounded.
MEMO_SIZE = 500_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Number of tokens of whole texts under a unigram vocabulary.

    Blanks become ``SPACE`` and each one starts a new word; a text gets one in
    front if it has none there.  In each word the path with the highest sum of
    scores wins, and of equal paths into a character the one whose last piece
    is longest.  A character without a piece of its own counts one token for
    each of its UTF-8 bytes if the vocabulary has byte pieces; otherwise a run
    of such characters counts one.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        known = {piece for piece, _ in vocabulary}
        self.by_bytes = all(f"<0x{byte:02X}>" in known for byte in range(256))
        self.memo: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        scores, counts, unknown = [0.0], [0], [False]
        for end, pieces in enumerate(ends):
            best, count, bad, single = float("-inf"), 0, False, False
            for length, score in sorted(pieces, reverse=True):
                start = end + 1 - length
                single = single or length == 1
                if scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
            if not single and scores[end] + self.unknown > best:
                best, bad = scores[end] + self.unknown, True
                more = len(word[end].encode("utf-8", "replace")) if self.by_bytes else int(not unknown[end])
                count = counts[end] + more
            scores.append(best)
            counts.append(count)
            unknown.append(bad)
        return counts[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        total, memo = 0, self.memo
        text = text.replace(" ", SPACE)
        for word in (text[1:] if text[0] == SPACE else text).split(SPACE):
            number = memo.get(word)
            if number is None:
                number = self.count_word(SPACE + word)
                if len(memo) >= MEMO_SIZE:
                    memo.clear()
                if len(word) <= 64:
                    memo[word] = number
            total += number
        return total


def token_count(text: Column, vocabulary: list[tuple[str, float]]) -> Column:
    """Number of tokens of each text (null or empty: 0); bytes that are not UTF-8 are read as U+FFFD."""
    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(vocabulary)
        for texts in batches:
            yield pa.array((counter.count((text.as_py() or b"").decode("utf-8", "replace")) for text in texts),
                           pa.int64())

    return of_texts(text.cast("binary"))


ship_by_value(__name__)
