"""Packing documents into training sequences of equal attention cost.

A piece of n tokens costs ``linear * n + quadratic * n * n``: the layers' work
plus attention within the piece.  Pieces are taken in descending order and each
goes to the cheapest sequence that still has room for all of it; only what
fits nowhere whole is cut.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a Python worker remembers, over all its tasks; past it the memory starts anew.
REMEMBERED = 1_500_000
#: Up to here letters are single code points whose lower case is one letter too.
LAST_LETTER = "\u012f"
#: Sequences filled together; the tokens they hold bound a task's memory.
TOGETHER = 256


def pack_documents(
    documents: DataFrame,
    key: str,
    text: str,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack all tokens into sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, ``sequence_id``, ``offset`` in it, and
    ``token_ids`` (little-endian unsigned 32-bit numbers).  Sequences hold at
    most ``capacity`` tokens; each input task leaves at most one sequence partly
    filled.  A null or empty text is the end token alone; repeated rows are
    packed each.  A tokenizer file must lie where every executor can open it.
    """
    rows = documents.select(
        documents[f"`{key}`"].cast("long").alias("doc_id"), F.coalesce(documents[f"`{text}`"], F.lit("")).alias("text")
    ).withColumn("part", F.spark_partition_id().cast("long"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        packer = Packer(capacity, linear, quadratic)
        first = None
        for batch in batches:
            doc_ids, texts, parts = (batch.column(i).to_pylist() for i in range(3))
            first = parts[0] << 32 if first is None and parts else first
            for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                packer.add(doc_id, np.append(ids, np.uint32(end_id)))
                if packer.tokens >= TOGETHER * capacity:
                    yield packer.packed(first, last=False)
        if first is not None and packer.tokens:
            yield packer.packed(first, last=True)

    return rows.mapInArrow(
        pack,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker and vocabulary, so later tasks find words that earlier ones met."""
    return WordEncoder(path)


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and number the others from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + place) for place, byte in enumerate(b for b in range(256) if b not in shown)}


class WordEncoder:
    """A tokenizer for vocabularies whose tokens never cross white space.

    Words recur, so each is tokenized once and remembered.  Where the vocabulary
    lower-cases, plain letters (with a full stop or comma, a word of its own) go
    straight to the merge rules: the other steps would only lower-case them too.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bytes = byte_letters()
        self.known: dict[str, bytes] = {"": b""}
        self.tails = dict(zip(("", ".", ","), self.full(["", ".", ","]), strict=True))
        self.lowers = all(self.letters(word) == self.full([word])[0] for word in ("A", "Word", "unseen", "ÀÉñß"))

    def letters(self, word: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.bytes)
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def full(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def learn(self, words: set[str]) -> None:
        """Remember the ids of all these words."""
        new = {word for word in words if word not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {"": b""}, words
        other = []
        for word in new:
            letters = word.removesuffix(".") if word[-1:] == "." else word.removesuffix(",")
            if self.lowers and letters.isalpha() and max(letters) <= LAST_LETTER:
                self.known[word] = self.letters(letters) + self.tails[word[len(letters) :]]
            else:
                other.append(word)
        self.known.update(zip(other, self.full(other), strict=True))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of every text."""
        for start in range(0, len(texts), 64):
            split = [text.replace("\n", " ").split(" ") for text in texts[start : start + 64]]
            self.learn(set().union(*split))
            for words in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)


class Packer:
    """Collects documents and deals their tokens to sequences."""

    def __init__(self, capacity: int, linear: float, quadratic: float) -> None:
        self.capacity, self.linear, self.quadratic = capacity, linear, quadratic
        self.pieces: list[tuple[int, int, int, np.ndarray]] = []
        self.tokens = self.made = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Cut a document at full sequences; its pieces wait for the next packing."""
        for start in range(0, len(ids), self.capacity):
            self.pieces.append((doc_id, start, len(ids), ids[start : start + self.capacity]))
        self.tokens += len(ids)

    def cost(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length

    def packed(self, first: int, last: bool) -> pa.RecordBatch:
        """Deal the waiting pieces to full sequences; what is over waits on, or fills one more at the end."""
        sequences = -(-self.tokens // self.capacity) if last else self.tokens // self.capacity
        room = np.full(sequences, self.capacity)
        costs, held = np.zeros(sequences), [[] for _ in range(sequences)]
        if last and self.tokens % self.capacity:
            room[-1] = self.tokens % self.capacity
        left = []

        def place(piece: tuple, at: int) -> None:
            held[at].append(piece)
            room[at] -= len(piece[3])
            costs[at] += self.cost(len(piece[3]))

        for piece in sorted(self.pieces, key=lambda piece: -len(piece[3])):
            fits = np.flatnonzero(room >= len(piece[3]))
            if len(fits):
                place(piece, fits[costs[fits].argmin()])
            else:
                left.append(piece)
        self.pieces = []
        for doc_id, start, total, ids in left:
            while len(ids) and (open_ := np.flatnonzero(room)).size:
                at = open_[room[open_].argmax()]
                part = ids[: room[at]]
                place((doc_id, start, total, part), at)
                start, ids = start + len(part), ids[len(part) :]
            if len(ids):
                self.pieces.append((doc_id, start, total, ids))
        self.tokens = sum(len(piece[3]) for piece in self.pieces)
        rows = []
        for number, pieces in enumerate(held, first + self.made):
            offset = 0
            for doc_id, start, total, ids in pieces:
                rows.append((doc_id, start, len(ids), total, number, offset, ids.tobytes()))
                offset += len(ids)
        self.made += sequences
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        columns = list(zip(*rows, strict=True)) or [()] * 7
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())], [*names, "token_ids"])
