"""Tokenize documents and pack them into training sequences by reciprocal-capacity classes."""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldops.llm.texts import map_batches, sliced

CAPACITY = 2048
END_ID = 1  # closes every document
# Classes k = 1 .. CLASSES hold pieces of CAPACITY / (k+1) < length <= CAPACITY / k tokens.
CLASSES = 32
# A piece is cut when its class would pad more than this share of it.
MAX_PADDING = 1 / 32
CACHED_WORDS = 300_000


def _byte_letters() -> dict[int, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if it is visible."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: b for b in seen} | {b: 256 + i for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()
_known_words: dict[str, dict[bytes, bytes]] = {}  # by tokenizer file; outlives a task


class WordTokenizer:
    """Ids of whole texts from a lower-casing tokenizer that never joins text across white space.

    The first CACHED_WORDS distinct words, among them the frequent ones, are tokenized once and
    kept; others are forgotten after each call.  Plain lower-case words go to the tokenizer's
    model at once; all others through its whole chain.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self._whole, self._merge = tokenizer.encode, tokenizer.model.tokenize
        self._known = _known_words.setdefault(path, {})

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text.islower() and is_normalized("NFC", text) and text.lower() == text:
            ids = [t.id for t in self._merge(text if word.isascii() else word.decode("latin-1").translate(_LETTERS))]
        else:
            ids = self._whole(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        known, ids = self._known, self._ids
        for word in words:
            core = word.lower() if word.isascii() else word
            # A comma or stop after a letter is a token of its own.
            mark = core[-1:] if core[-1:] in (b",", b".") and core[-2:-1].isalpha() else b""
            if mark:
                core = core[:-1]
                if mark not in known:
                    known[mark] = ids(mark)
            if core not in known:
                known[core] = ids(core)
            if mark or core != word:
                known[word] = known[core] + known[mark] if mark else known[core]

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [(t or "").encode().split() for t in texts]
        self._learn(set().union(*split) - self._known.keys())
        known = self._known.__getitem__
        end = np.array([END_ID], "<u4").tobytes()
        ids = [np.frombuffer(b"".join(map(known, words)) + end, "<u4") for words in split]
        for _ in range(len(self._known) - CACHED_WORDS):
            self._known.popitem()  # the latest
        return ids


def cut(length: int) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then pieces that fill their class."""
    out = [CAPACITY] * (length // CAPACITY)
    rest = length % CAPACITY
    while rest:
        k = CAPACITY // rest
        if k > CLASSES or CAPACITY // k - rest <= MAX_PADDING * rest:
            return out + [rest]
        out.append(CAPACITY // (k + 1))
        rest -= out[-1]
    return out


class HarmonicPacker:
    """Assigns pieces to sequences; keeps fewer than k open pieces of each class k."""

    def __init__(self, first_sequence: int):
        self.next = first_sequence
        self.open = defaultdict(list)
        self.tail: list[tuple] = []  # short pieces, packed end to end

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        at = 0
        for p in pieces:
            yield *p, self.next, at
            at += p[2]
        self.next += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """``piece`` is (document, start, length); yields placed pieces (..., sequence, offset)."""
        k = CAPACITY // piece[2]
        if k > CLASSES:
            if sum(p[2] for p in self.tail) + piece[2] > CAPACITY:
                yield from self._close(self.tail)
                self.tail = []
            self.tail.append(piece)
            return
        self.open[k].append(piece)
        if len(self.open[k]) == k:
            yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Lay what is left end to end and cut it where a sequence is full."""
        at, placed = 0, []
        for doc, start, length in [p for k in sorted(self.open) for p in self.open[k]] + self.tail:
            while length:
                n = min(length, CAPACITY - at)
                placed.append((doc, start, n))
                start, length, at = start + n, length - n, at + n
                if at == CAPACITY:
                    yield from self._close(placed)
                    at, placed = 0, []
        if placed:
            yield from self._close(placed)
        self.open.clear()
        self.tail = []


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of every document of ``docs``, placed in a sequence of 2048 tokens.

    Columns: doc_id, start (tokens of the document before the piece), length, ids_crc32,
    doc_tokens, sequence_id, offset (place in the sequence, gapless from 0) and ids.
    Documents that do not fill whole sequences are cut into pieces of nearly capacity / k tokens,
    and k such pieces fill a sequence.  Every task packs its own documents, so there is no
    shuffle and a task keeps only the pieces of its unfinished sequences.  Null and empty texts
    are one closing token; repeated rows are packed each; an empty table gives no rows.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, "
              "doc_tokens long, sequence_id long, offset long, ids array<int>")
    types = dict(start=pa.int64(), length=pa.int64(), ids_crc32=pa.int64(), doc_tokens=pa.int64(),
                 sequence_id=pa.int64(), offset=pa.int64(), ids=pa.list_(pa.int32()))

    def run(batches):
        tokens = WordTokenizer(tokenizer_file)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 40)
        id_type = pa.null()

        def rows(placed):
            columns = {name: [] for name in ("doc_id", *types)}
            for (doc_id, ids), start, length, sequence, offset in placed:
                piece = ids[start:start + length]
                for name, value in zip(columns, (doc_id, start, length, zlib.crc32(piece.tobytes()),
                                                 len(ids), sequence, offset, piece.astype(np.int32))):
                    columns[name].append(value)
            arrays = [pa.array(columns.pop("doc_id"), type=id_type)]
            return pa.RecordBatch.from_arrays(
                arrays + [pa.array(v, type=types[n]) for n, v in columns.items()], names=["doc_id", *types])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for part in sliced(batch, "text"):
                placed = []
                for doc in zip(part.column("doc_id").to_pylist(), tokens(part.column("text").to_pylist())):
                    start = 0
                    for length in cut(len(doc[1])):
                        placed += packer.add((doc, start, length))
                        start += length
                yield rows(placed)
        yield rows(packer.finish())

    return map_batches(docs.select("doc_id", "text"), run, schema)
