"""Encoding texts to the pieces of a SentencePiece vocabulary, and back without loss.

The best segmentation is found by a streaming Viterbi search.  No piece is
longer than the vocabulary's longest, so only that many boundaries are alive
at any time; once the window is full and the best paths to all of them pass
through one boundary, everything before it is final and its ids are given out.
Scores are whole numbers and the shorter last piece wins ties, so equal paths
meet and memory is bounded by the window even for long runs of one character.
A short word is searched whole, which gives the same ids in less time.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideframe.llm.likelihood import default_vocabulary

SPACE = "▁"

#: Log frequencies are counted in millionths, so that sums are exact.
SCALE = 1_000_000

#: A space always starts a piece, so a text can be cut before each; words up to
#: MEMO_CHARS are searched whole and remembered, MEMO_WORDS of them in each worker.
_PARTS = re.compile(r" ?[^ ]+| ")
MEMO_CHARS, MEMO_WORDS = 40, 200_000

#: Texts encoded before their ids are handed on.
TEXTS = 1_000


class PieceCodec:
    """Ids of the file's vocabulary; characters without a piece are spelled in byte pieces."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.text_of: dict[int, bytes] = {}
        self.byte_ids = [0] * 256
        self.pieces: dict[str, tuple[int, float]] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.text_of[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.text_of[i] = piece.replace(SPACE, " ").encode()
                if SPACE not in piece[1:]:
                    # The file's scores are merge ranks; Zipf's law makes log frequencies of them.
                    self.pieces[piece.replace(SPACE, " ")] = (i, round(-SCALE * math.log(10 - model.get_score(i))))
        self.longest = max(map(len, self.pieces))
        self.unknown = 2 * min(score for _, score in self.pieces.values())
        self._memo: dict[str, bytes] = {}

    @cached_property
    def begun(self) -> dict[str, tuple[dict, int | None, int]]:
        """All pieces as a tree: by character, how pieces go on, and the id and score of the piece that ends here.

        Made only where texts are encoded.
        """
        root: dict = {}
        for piece, (i, score) in sorted(self.pieces.items()):  # beginnings come first
            node = root
            for c in piece[:-1]:
                node = node.setdefault(c, ({}, None, 0))[0]
            node[piece[-1]] = {}, i, score
        return root

    def _spelled(self, c: str) -> tuple[int, tuple[int, ...]]:
        """Score and ids of a character in byte pieces."""
        raw = c.encode("utf-8", "surrogatepass")
        return self.unknown * len(raw), tuple(self.byte_ids[b] for b in raw)

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids as soon as they are final.

        Boundaries are counted from the last one given out, 0.  ``first`` has
        the first boundary after it on the best path to each boundary, and
        ``alive`` the boundaries from which a piece can still go on, and how.
        """
        best, back, first, alive = [0], [(0, ())], [0], []
        begun, longest = self.begun, self.longest

        def settle(boundary: int) -> list[int]:
            """Give out the path to a boundary and count from there."""
            nonlocal best, back, first, alive
            path, at = [], boundary
            while at:
                at, ids = back[at]
                path.append(ids)
            best = best[boundary:]
            back = [(max(0, at - boundary), ids) for at, ids in back[boundary:]]
            first, alive = [0] * len(best), [(start - boundary, node) for start, node in alive]
            for k in range(1, len(best)):
                first[k] = first[back[k][0]] or k
            return [i for ids in reversed(path) for i in ids]

        for c in characters:
            end = len(best)
            score, origin, ids, going = -math.inf, 0, (), []
            alive.append((end - 1, begun))
            for start, node in alive:
                if c in node:
                    node, piece, gain = node[c]
                    going.append((start, node))
                    if piece is not None and best[start] + gain >= score:
                        score, origin, ids = best[start] + gain, start, (piece,)
            if c not in self.pieces:
                gain, spelled = self._spelled(c)
                if best[-1] + gain >= score:
                    score, origin, ids = best[-1] + gain, end - 1, spelled
            alive = going
            best.append(score)
            back.append((origin, ids))
            first.append(first[origin] or end)
            if end >= longest and all(first[start] == first[end] for start, _ in alive):
                yield from settle(first[end])
        yield from settle(len(best) - 1)

    def word(self, word: str) -> array:
        """All ids of a word at once: those of :meth:`stream`, without looking for boundaries that are final."""
        begun, end = self.begun, len(word)
        best, back = [0] + [-math.inf] * end, [(0, ())] * (end + 1)
        for start, first in enumerate(word):
            here, node, stop = best[start], begun, start
            for c in word[start:]:
                if c not in node:
                    break
                node, piece, gain = node[c]
                stop += 1
                if piece is not None and here + gain >= best[stop]:  # a later start, so a shorter last piece
                    best[stop], back[stop] = here + gain, (start, (piece,))
            if first not in self.pieces:
                gain, spelled = self._spelled(first)
                if here + gain >= best[start + 1]:
                    best[start + 1], back[start + 1] = here + gain, (start, spelled)
        path = []
        while end:
            end, ids = back[end]
            path.append(ids)
        return array("i", [i for ids in reversed(path) for i in ids])

    def encode(self, text: str) -> np.ndarray:
        out = []
        for part in _PARTS.findall(text):
            if (ids := self._memo.get(part)) is None:
                short = len(part) <= MEMO_CHARS
                ids = (self.word(part) if short else array("i", self.stream(part))).tobytes()
                if short and len(self._memo) < MEMO_WORDS:
                    self._memo[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each worker process and file."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; null for a null text, empty for an empty one.

    Repeated rows are encoded each, an empty table gives an empty one, and other columns are ignored.
    """
    path = vocabulary or default_vocabulary()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                own = batch.iloc[at:at + TEXTS]
                yield pd.DataFrame({"doc_id": own["doc_id"], "ids": [
                    None if t is None else piece_codec(path).encode(t) for t in own["text"]]})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>")


def decoded(ids: str | Column, vocabulary: str | None = None) -> Column:
    """The text that a column of piece ids spells; null for null ids."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else piece_codec(path).decode(i.tolist()) for i in column], dtype=object)

    return decode(ids)


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of every row of :func:`encode_texts`; repeated rows are decoded each."""
    return encoded.select("doc_id", decoded("ids", vocabulary).alias("text"))
