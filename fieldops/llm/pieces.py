"""Encode texts into the pieces of a SentencePiece BPE model, with the bytes each piece came from.

Normalisation replaces the longest prefix known to the model's compiled character map, again and
again, and notes where in the original each replacement came from.  Pieces are merged from the
normalised text, so their ends lead back to spans of original bytes.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldops.llm.texts import map_texts

SPACE = "▁"  # stands for a space in pieces
# Words of at most SHORT_WORD letters that are kept with their ids for the next texts.
CACHED_WORDS = 300_000
SHORT_WORD = 40

_TAIL = re.compile(b"(?: |%b)*\\Z" % SPACE.encode())

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)  # kinds of pieces in a model file


class CharacterMap:
    """The compiled character map of a model: a double-array trie, then the replacements.

    A unit of the trie holds a label (its low byte; bit 31 marks a value instead), whether a value
    follows (bit 8), and the offset of its children (bits 10 up, shifted by 8 more if bit 9 is set).
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self._values = compiled[4 + size:]
        # ASCII characters that stay as they are unless a longer character follows.
        plain = [c for c in range(128) if self.longest(bytes([c])) is None
                 and not any(self._child(self._child(0, c), d) for d in range(128))]
        self._plain = re.compile(b"[%b]+(?![\x80-\xff])" % b"".join(re.escape(bytes([c])) for c in plain)) if plain else None

    def _child(self, at: int | None, label: int) -> int | None:
        """The unit below ``at`` with this label."""
        if at is None:
            return None
        unit = self._units[at]
        at ^= (unit >> 10) << ((unit & 1 << 9) >> 6) ^ label
        return at if at < len(self._units) and self._units[at] & 0x800000FF == label else None

    def longest(self, text: bytes, start: int = 0) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text`` from ``start`` on."""
        at, found = 0, None
        for i in range(start, len(text)):
            # Labels are never 0: that byte ends a key.
            at = self._child(at, text[i]) if text[i] else None
            if at is None:
                break
            unit = self._units[at]
            if unit >> 8 & 1:
                value = self._units[at ^ (unit >> 10) << ((unit & 1 << 9) >> 6)] & 0x7FFFFFFF
                found = i + 1 - start, value
        return found and (found[0], self._values[found[1]:self._values.index(b"\0", found[1])])

    def replaced(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Consecutive parts of ``text``: their length and what stands for them."""
        at = 0
        while at < len(text):
            if self._plain and (same := self._plain.match(text, at)):
                yield from ((1, same[0][i:i + 1]) for i in range(len(same[0])))
                at = same.end()
                continue
            found = self.longest(text, at)
            if not found:
                n = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                found = n, text[at:at + n]
            yield found
            at += found[0]


class PieceModel:
    """A SentencePiece BPE model with byte fallback, read from its file or its bytes."""

    def __init__(self, model: str | bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto
        if isinstance(model, str):
            with open(model, "rb") as f:
                model = f.read()
        proto = ModelProto.FromString(model)
        kinds = {p.type for p in proto.pieces}
        if proto.trainer_spec.model_type != 2 or BYTE not in kinds or kinds & {USER_DEFINED, UNUSED}:
            raise ValueError("only BPE models with byte fallback and without user-defined or unused pieces are read")
        rules = proto.normalizer_spec
        if not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that write a space as a mark before words are read")
        self.begin, self.end = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        self._map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self._prefix, self._trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self._ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self._costs = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL and len(p.piece) > 1}
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self._control = [i for i, p in enumerate(proto.pieces) if p.type == CONTROL]
        #: Bytes of normalised text that each id covers.
        self.sizes = np.array([len(p.piece.encode()) if p.type == NORMAL else int(p.type == BYTE) for p in proto.pieces])
        self._surface = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
                         else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                         else (proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN else b"") for p in proto.pieces]
        # Words can be encoded apart if no piece reaches from one into the next.
        parts = [p for p in self._ids if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in parts):
            self._words = re.compile("(?s).+")
        elif any("\n" in p for p in parts):
            self._words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        else:
            self._words = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self._known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is cut into pieces, and the original byte offset of each of its bytes.

        One more offset closes the list.
        """
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int64)
        if self._map:
            parts = [*self._map.replaced(data)]
            new = b"".join(n for _, n in parts)
            starts = [0, *accumulate(n for n, _ in parts)]
            origin = np.repeat(starts[:-1], [len(n) for _, n in parts])
            after = starts[-1]
        else:
            new, origin, after = data, np.arange(len(data)), len(data)
        codes = np.frombuffer(new, np.uint8)
        space = codes == 0x20
        if self._trim:
            # Of each run of spaces the first stays; none stay at either end, nor do marks at the last.
            keep = ~space | np.concatenate([[False], ~space[:-1]])
            last = _TAIL.search(new).start()
            if not last:
                return "", np.array([after])
            after = int(origin[last]) if last < len(origin) else after
            keep[last:] = False
            new, origin, space = codes[keep].tobytes(), origin[keep], space[keep]
        origin = np.repeat(origin, np.where(space, len(SPACE.encode()), 1))
        written = new.decode().replace(" ", SPACE)
        if self._prefix:
            written, origin = SPACE + written, np.concatenate([np.repeat(origin[:1], len(SPACE.encode())), origin])
        return written, np.append(origin, after)

    def _merged(self, word: str) -> list[str]:
        """The pieces of one word: the best-scored neighbours are joined first, the leftmost of equals."""
        cost, parts, none = self._costs.get, [*word], float("inf")
        pairs = [cost(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = cost(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = cost(parts[i] + parts[i + 1], none)
        return parts

    def _merged_long(self, word: str) -> list[str]:
        """``_merged`` with a queue, whose time grows hardly faster than the word."""
        costs, parts = self._costs, [*word]
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        queue: list[tuple] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (both := parts[left] + parts[right]) in costs:
                heapq.heappush(queue, (costs[both], left, right, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, both = heapq.heappop(queue)
            # An entry is stale if one of its sides has grown or gone since.
            if not parts[left] or not parts[right] or after[left] != right or parts[left] + parts[right] != both:
                continue
            parts[left], parts[right] = both, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [*filter(None, parts)]

    def _word(self, word: str) -> bytes:
        found = self._known.get(word)
        if found is None:
            short = len(word) <= SHORT_WORD
            out: list[int] = []
            for p in self._merged(word) if short else self._merged_long(word):
                i = self._ids.get(p)
                out += [i] if i is not None else [self._bytes[b] for b in p.encode()]
            found = array("I", out).tobytes()
            if short and len(self._known) < CACHED_WORDS:
                self._known[word] = found
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text`` between begin and end, and their bounds: id i covers the original bytes
        from bounds[i] to bounds[i + 1]."""
        written, origin = self.normalise(text)
        ids = np.frombuffer(b"".join(map(self._word, self._words.findall(written))), "<u4")
        bounds = origin[np.concatenate([[0, 0], np.cumsum(self.sizes[ids]), [len(origin) - 1]])]
        return np.concatenate([[self.begin], ids, [self.end]]).astype("<u4"), bounds

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell; bytes that are not UTF-8 become U+FFFD each."""
        parts = [*map(self._surface.__getitem__, ids.tolist())]
        if self._trim:
            # Up to the first text, each piece loses the mark before its word.
            for i, p in enumerate(parts):
                parts[i] = p.removeprefix(b" ")
                if parts[i]:
                    break
        elif self._prefix:
            first = next((i for i, p in enumerate(parts) if p), 0)
            parts[first:first + 1] = [p.removeprefix(b" ") for p in parts[first:first + 1]]
        # Bytes on both sides of a begin or end id are no character.
        cuts = [0, *np.flatnonzero(np.isin(ids, self._control)), len(parts)]
        return "".join(b"".join(parts[a:b]).decode("utf-8", "one-by-one") for a, b in zip(cuts, cuts[1:]))


codecs.register_error("one-by-one", lambda e: ("�", e.start + 1))

_models: dict[str, PieceModel] = {}  # by file; outlives a task


def _model(path: str) -> PieceModel:
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row of ``docs``, with ``ids`` and ``bounds`` of its whole text.

    ``ids`` are the ids of the pieces as little-endian unsigned 32-bit integers, with the begin and
    end ids.  Id i stands for the bytes of the text from ``bounds[i]`` to ``bounds[i + 1]`` (UTF-8,
    counted from 0).  Null texts are empty: begin and end only.  Each repeated row is encoded; an
    empty table gives no rows; other columns are ignored.  ``model_file`` must exist on every machine.
    """
    def make():
        model = _model(model_file)

        def work(texts):
            found = [model.encode(t or "") for t in texts]
            return {"ids": [i.tobytes() for i, _ in found], "bounds": [b for _, b in found]}
        return work
    return map_texts(docs, make, {"ids": "binary", "bounds": "array<long>"}, keep=keep)


def decode_pieces(rows: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, with the ``decoded`` text of its ``ids``; null ids give none."""
    def make():
        model = _model(model_file)
        return lambda ids: {"decoded": [model.decode(np.frombuffer(i or b"", "<u4")) for i in ids]}
    return map_texts(rows, make, {"decoded": "string"}, keep=keep, text="ids")
