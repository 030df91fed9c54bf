"""Text quality by compression: which labelled dictionary shortens a text more?"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.texts import map_texts

# Bounds of the labelled sample that is brought to Spark's driver for fitting: labels of each
# kind, and characters of each document: a longer one gives as many pieces, from its beginning, its
# end and two places between that differ from text to text.  Scoring reads every text whole.
SAMPLE_DOCS = 3000
SAMPLE_PIECES, SAMPLE_PIECE_CHARS = 4, 2048

DICTIONARY_BYTES = 65536
# A text is compressed in pieces of this many bytes, so that the dictionaries, not the text's
# own beginning, explain each piece.
PIECE_BYTES = 2048
LEVEL = 3
# A short text says little, so its difference is averaged with this many bytes of a usual text.
USUAL_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of texts labelled 0 and 1, and the logistic curve over the difference."""

    dictionaries: tuple[bytes, bytes] | None
    usual: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def scorer(self):
        """A function from a text to its score, the probability of label 1."""
        if self.dictionaries is None:
            return lambda text: _logistic(self.offset)
        difference = _measure(self.dictionaries, self.usual)
        return lambda text: _logistic(self.slope * difference(text) + self.offset)


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def _pieces(data: bytes) -> list[bytes]:
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _measure(dictionaries: tuple[bytes, bytes], usual: float):
    """(size with the dictionary of label 0 - size with that of label 1) / bytes of the text."""
    low, high = (zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
        write_checksum=False, write_dict_id=False).compress for d in dictionaries)

    def difference(text: str | None) -> float:
        data = (text or "").encode()
        saved = sum(len(low(p)) - len(high(p)) for p in _pieces(data))
        return (saved + usual * USUAL_BYTES) / (len(data) + USUAL_BYTES)
    return difference


def _dictionary(texts: list[str]) -> bytes | None:
    """A zstandard dictionary, or None if there is too little text to build one."""
    samples = [p for t in texts for p in _pieces(t.encode())]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if size >= 256 else None
    except zstandard.ZstdError:
        return None


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the most likely logistic curve, with a slight pull to zero."""
    scale = max(float(np.std(x)), 1e-9)
    a = np.column_stack([x / scale, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2),
                               a.T @ (weight * (y - p)) - 1e-3 * w)
        w += np.clip(step, -2, 2)
    return float(w[0] / scale), float(w[1])


def _sampled_text() -> Column:
    """The text, or pieces from all parts of a long one."""
    last = F.length("text") - SAMPLE_PIECE_CHARS
    middle = [F.pmod(F.hash("text", F.lit(i)), last + 1) for i in range(SAMPLE_PIECES - 2)]
    pieces = [F.substring("text", start + 1, F.lit(SAMPLE_PIECE_CHARS)) for start in (F.lit(0), *middle, last)]
    return F.when(F.length("text") > SAMPLE_PIECES * SAMPLE_PIECE_CHARS, F.concat(*pieces)).otherwise(F.col("text"))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """At most SAMPLE_DOCS texts of each label, picked by a hash of their id, in a fixed order.

    The labels are sampled before they meet the texts, so only chosen texts are moved.
    """
    order = F.xxhash64("doc_id")
    known = labels.filter("doc_id is not null").select("doc_id", "quality").distinct()
    picked = [known.filter(F.col("quality") == label).orderBy(order, "doc_id").limit(SAMPLE_DOCS)
              for label in (0, 1)]
    rows = docs.filter("text <> ''").select("doc_id", _sampled_text().alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "quality", order.alias("h")).collect()
    return [(r.text, r.quality) for r in sorted(rows, key=lambda r: (r.h, r.text))]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of the labelled documents.

    Three texts of four build the two dictionaries; the rest calibrate the score, weighted as
    common as each label is.  Without enough text of both labels, every score is the share of
    label 1 (one half if there are no labels).
    """
    counts = {r.quality: r["count"] for r in labels.filter("quality in (0, 1)").groupBy("quality").count().collect()}
    n = [counts.get(y, 0) + 1 for y in (0, 1)]
    sample = labelled_sample(docs, labels)
    parts = [[t for t, label in sample if label == y] for y in (0, 1)]
    built = [_dictionary([t for i, t in enumerate(part) if i % 4]) for part in parts]
    if None in built:
        return QualityModel(None, offset=float(np.log(n[1] / n[0])))
    rest = [part[::4] for part in parts]
    plain = _measure(tuple(built), 0.0)
    usual = float(np.average([np.median([plain(t) for t in part]) for part in rest], weights=n))
    difference = _measure(tuple(built), usual)
    slope, offset = _fit_logistic(
        np.array([difference(t) for part in rest for t in part]), np.repeat([0, 1], [len(part) for part in rest]),
        np.repeat([n[y] / len(rest[y]) / sum(n) * len(rest[0] + rest[1]) for y in (0, 1)], [len(r) for r in rest]))
    return QualityModel(tuple(built), usual, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1, higher for better text) of every row.

    Whole texts are scored; null and empty texts get the score of a usual text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        score = sent.value.scorer()
        return lambda texts: {"score": [score(t) for t in texts]}

    return map_texts(docs, make, {"score": "double"}, keep=keep)
