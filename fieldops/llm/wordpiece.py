"""Token counts by greedy longest match, in time linear in the text and without building pieces."""

from __future__ import annotations

import base64
from collections import deque

from pyspark.sql import DataFrame

from fieldops.llm.texts import map_texts

CACHED_WORDS = 1_000_000


class LongestMatch:
    """A vocabulary trie with failure links.

    When no longer match exists at a node, ``pops`` tells how many pieces the text up to it is
    surely cut into, and ``fail`` the node of what remains.  So no character is read twice.
    The 256 single bytes must be pieces; then every word can be cut.
    """

    def __init__(self, pieces: list[bytes]):
        self.next: dict[int, int] = {}  # node * 256 + byte -> node; 0 is the root
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                node = self.next.get(key)
                if node is None:
                    node = self.next[key] = len(is_piece)
                    is_piece.append(False)
            is_piece[node] = True
        if not all(is_piece[self.next.get(b, 0)] for b in range(256)):
            raise ValueError("the vocabulary lacks a single byte")
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.next.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        self.fail, self.pops = [0] * len(is_piece), [0] * len(is_piece)
        todo = deque([0])
        while todo:
            parent = todo.popleft()
            for byte, node in children.get(parent, ()):
                todo.append(node)
                if is_piece[node]:
                    self.pops[node] = 1
                else:
                    count, at = self.pops[parent], self.fail[parent]
                    while (to := self.next.get(at << 8 | byte)) is None:
                        count, at = count + self.pops[at], self.fail[at]
                    self.fail[node], self.pops[node] = to, count

    def count(self, word: bytes) -> int:
        """Number of pieces when the longest piece is cut off again and again."""
        step, fail, pops = self.next.get, self.fail, self.pops
        node = total = 0
        for byte in word:
            while (to := step(node << 8 | byte)) is None:
                total += pops[node]
                node = fail[node]
            node = to
        while node:
            total += pops[node]
            node = fail[node]
        return total


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """(doc_id, n_words, n_tokens, max_word_tokens) of every whole text.

    Words are runs without ASCII white space; each is matched with a space before it.  Null and
    empty texts have none; repeated rows are counted each; an empty table gives no rows.
    """
    def make():
        match = LongestMatch(read_pieces(vocabulary_file)).count
        known: dict[bytes, int] = {}

        def work(texts):
            out = {"n_words": [], "n_tokens": [], "max_word_tokens": []}
            for text in texts:
                words = (text or "").encode().split()
                if len(known) > CACHED_WORDS:
                    known.clear()
                for w in set(words).difference(known):
                    known[w] = match(b" " + w)
                counts = [known[w] for w in words]
                for name, value in zip(out, (len(words), sum(counts), max(counts, default=0))):
                    out[name].append(value)
            return out
        return work

    return map_texts(docs, make, {"n_words": "long", "n_tokens": "long", "max_word_tokens": "long"})
