"""Byte-level BPE: encode texts into token ids by a finite-state transducer, and decode ids as a stream.

Pair merging looks at a whole piece of text again and again. The transducer
reads it from left to right. It rests on a property of BPE: a row of tokens is
what merging gives exactly if this holds for every two neighbours. So its state
is the last token and the bytes read since, and it may end a token wherever the
last one allows that. It tries the longest token first. If the bytes behind a
place can't be cut into such tokens, it goes back and never ends a token there
again, so each place is left at most once.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from churnlens.llm.words import slices

#: Splits texts into the pieces that are encoded one by one: English endings, words, numbers, signs and blanks.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bounds of the memory that a Python worker uses for steps between tokens and known pieces; it starts anew beyond them.
MOST_STATES = 100_000
MOST_PIECES = 500_000
PIECES_AT_ONCE = 1 << 20
DECODED_AT_ONCE = 1 << 16


class Transducer:
    """Turns the bytes of a piece into token ids, from left to right."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begun = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.together: dict[int, bool] = {}
        self.firsts: dict[int, list] = {}
        self.lasts: dict[int, list] = {-1: []}

    def history(self, token: bytes) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
        """How merging builds up a token: its first parts and its last parts, each with the rank that ends it.

        Always the first pair of lowest rank is merged. If that does not lead
        to the whole token, texts never get it, and both lists are empty.
        """
        parts = [token[i : i + 1] for i in range(len(token))]
        firsts, lasts, never = [], [], len(self.ranks)
        while len(parts) > 1:
            found = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
            low = min(found)
            if low == never:
                return [], []
            i = found.index(low)
            if i == 0:
                firsts.append((low, parts[0]))
            if i == len(parts) - 2:
                lasts.append((low, parts[-1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*firsts, (never, token)], [*lasts, (never, token)]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether merging leaves these two tokens as they are, side by side; ``last`` is -1 at the start.

        It does if the parts that meet between them never form a pair that is
        merged before one of the parts grows on its own side.
        """
        known = self.together.get(last << 32 | token)
        if known is None:
            if len(self.together) > MOST_STATES:
                self.together.clear()
            known = self.together[last << 32 | token] = self._stay_apart(last, token)
        return known

    def _stay_apart(self, last: int, token: int) -> bool:
        if token not in self.firsts:
            self.firsts[token], self.lasts[token] = self.history(self.tokens[token])
        firsts, lasts, i, k = self.firsts[token], self.lasts[last], 0, 0
        if not firsts or not lasts:
            return bool(firsts)
        while True:
            (left_until, left), (right_until, right) = lasts[i], firsts[k]
            rank = self.ranks.get(left + right)
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            if left_until <= right_until:
                i += 1
            else:
                k += 1
            if i == len(lasts) or k == len(firsts):
                return True

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ranks, begun, together = self.ranks, self.begun, self.together
        if piece in ranks:
            return [ranks[piece]]
        ids, starts, closed = [-1], [], set()
        start = end = 0
        while start < len(piece):
            if end == start:
                end += 1
                while end < len(piece) and piece[start : end + 1] in begun:
                    end += 1
            last = ids[-1]
            while end > start:
                token = ranks.get(piece[start:end])
                if token is not None and end not in closed and (together.get(last << 32 | token) or self.may_follow(last, token)):
                    break
                end -= 1
            if end > start:
                ids.append(token)
                starts.append(start)
                start = end
            else:
                # No token fits here: the last one is cut shorter.
                closed.add(start)
                ids.pop()
                start = starts.pop()
        return ids[1:]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Known(dict[str, bytes]):
    """The ids of the pieces met so far, packed; others are encoded when they are looked up."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("i", self.transducer.encode(piece.encode())).tobytes()
        return ids


class Encoder:
    """Splits texts into pieces and remembers the ids of those it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.pattern = regex.compile(pattern)
        self.known = Known(Transducer(ranks))

    def pieces(self, text: str) -> Iterable[Sequence[str]]:
        """The pieces of a text in lists of bounded length."""
        if len(text) <= PIECES_AT_ONCE:
            return [self.pattern.findall(text)]
        return batched((found.group() for found in self.pattern.finditer(text)), PIECES_AT_ONCE)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts = []
        for pieces in self.pieces(text):
            if len(self.known) > MOST_PIECES:
                self.known.clear()
            parts.append(b"".join(map(self.known.__getitem__, pieces)))
        return np.frombuffer(b"".join(parts), np.int32)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This Python worker's encoder, kept from task to task."""
    return Encoder(read_ranks(path))


@lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token id; ids that stand for none are empty."""
    ranks = read_ranks(path)
    out = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def decoded(ids: np.ndarray, tokens: list[bytes]) -> Iterator[str]:
    """The text of token ids in parts.

    A token may end inside a character. The decoder's state then holds the
    character's first bytes until the next tokens complete it. Bytes that are
    no UTF-8 become replacement characters.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), DECODED_AT_ONCE):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[start : start + DECODED_AT_ONCE].tolist())))
    yield decoder.decode(b"", final=True)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the column ``ids``, in place of an earlier one.

    ``ranks`` is the path of the vocabulary, which every executor can read. A
    null or empty text has no ids.
    """
    docs = docs.drop("ids")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in slices(batches):
            ids = pa.array([own.encode(t or "") for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def decode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the text that ``ids`` stand for in the column ``decoded``, in place of an earlier one; null ids give an empty text."""
    docs = docs.drop("decoded")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks)
        for batch in batches:
            column = batch.column("ids")
            texts = ["".join(decoded(column[i].values.to_numpy(), tokens)) if column[i].is_valid else "" for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, StructField("decoded", StringType())]))
