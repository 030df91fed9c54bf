"""Language of a text by string kernels: shared n-grams with landmark texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.texts import map_texts

UNKNOWN = "und"
# Bounds of the labelled sample that is brought to Spark's driver for fitting: texts and landmarks of
# a language, and of all together, which many languages share evenly.  Predictions read every text whole.
SAMPLE_PER_LANGUAGE, SAMPLE = 400, 80_000
LANDMARKS_PER_LANGUAGE, LANDMARKS = 32, 6_400

# Texts are compared in segments of this many characters; a text's scores are their mean.
SEGMENT_CHARS = 4096
GRAMS = 3  # n-grams of one to this many characters, blended
HASH_BITS = 14
BATCH_SEGMENTS = 256
RIDGE = 0.1


def _presence(segments: list[np.ndarray]) -> np.ndarray:
    """One row per segment: 1 where a hashed n-gram is present, divided by the row's length."""
    out = np.zeros((len(segments), 1 << HASH_BITS), np.float32)
    for row, chars in zip(out, segments):
        code = np.zeros(len(chars), np.uint32)
        for n in range(min(GRAMS, len(chars))):
            code = code[:len(chars) - n] * np.uint32(0x01000193) ^ chars[n:]
            row[(code * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - HASH_BITS)] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def _segments(text: str) -> list[np.ndarray]:
    """Lower-cased characters, with a space for ASCII characters that are no letters."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    chars = np.where((chars < 97) | (chars > 122) & (chars < 128), np.uint32(32), chars)
    return [chars[i:i + SEGMENT_CHARS] for i in range(0, len(chars), SEGMENT_CHARS)]


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts as n-gram rows, and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, segments: list[np.ndarray]) -> np.ndarray:
        """Probabilities by language for each segment: two matrix products per batch."""
        out = [np.zeros((0, len(self.languages)))]
        for i in range(0, len(segments), BATCH_SEGMENTS):
            kernel = _presence(segments[i:i + BATCH_SEGMENTS]) @ self.landmarks.T
            e = np.exp(5 * np.clip(kernel @ self.weights, -2, 2))
            out.append(e / e.sum(axis=1, keepdims=True))
        return np.concatenate(out)

    def predict(self, texts: list[str | None]) -> dict[str, list]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        parts, owner = [], []
        for i, text in enumerate(texts):
            if self.languages and text and any(map(str.isalpha, text)):
                own = _segments(text)
                parts += own
                owner += [i] * len(own)
        if parts:
            sizes = np.array([len(p) for p in parts], float)
            each = self.scores(parts) * sizes[:, None]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            mean = np.add.reduceat(each, first) / np.add.reduceat(sizes, first)[:, None]
            for i, row in zip(np.array(owner)[first].tolist(), mean):
                names[i], scores[i] = self.languages[int(row.argmax())], float(min(1.0, row.max()))
        return {"lang_pred": names, "score": scores}


def fit_language(docs: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the rows with a text and a ``lang``.

    Nyström's method replaces the kernel between all pairs of texts by the kernel with a few
    landmarks; kernel ridge regression then separates each language from the rest.  Every
    language is learned, each from one segment, from anywhere in the text, of the sampled rows.
    Repeated rows are sampled together.  Without rows, nothing can be predicted but ``und``.
    """
    known = docs.filter("lang is not null and text <> ''")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 1 << HASH_BITS), np.float32), np.zeros((0, 0)))
    parts = 1_000_000
    each = max(2, min(SAMPLE_PER_LANGUAGE, SAMPLE // len(counts)))
    marks = max(1, min(LANDMARKS_PER_LANGUAGE, LANDMARKS // len(counts)))
    start = F.pmod(F.hash("text"), F.greatest(F.length("text") - SEGMENT_CHARS, F.lit(0)) + 1) + 1
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(parts, each * parts // n + 1))])
    rows = known.withColumn("h", F.xxhash64("text")).filter(
        F.pmod("h", F.lit(parts)) < F.get(F.array(F.try_element_at(share, F.col("lang"))), F.lit(0))).select(
        "lang", F.substring("text", start, F.lit(SEGMENT_CHARS)).alias("text"), "h").orderBy("h", "text").limit(
        2 * each * len(counts)).collect()
    languages = sorted({r.lang for r in rows})
    x = _presence([_segments(r.text)[0] for r in rows])
    y = np.array([languages.index(r.lang) for r in rows])
    chosen = np.concatenate([np.flatnonzero(y == k)[:marks] for k in range(len(languages))])
    landmarks = x[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = (x @ landmarks.T) @ root
    target = np.where(y[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Each language weighs the same, however many rows it has.
    weight = (1 / np.bincount(y)[y])[:, None] * len(y) / len(languages)
    ridge = np.linalg.solve(features.T @ (weight * features) + RIDGE * np.eye(features.shape[1]),
                            features.T @ (weight * target))
    return LanguageModel(languages, landmarks, (root @ ridge).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Null texts and texts without a letter are ``und`` with score 0.  Repeated rows are all
    returned; an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: sent.value.predict, {"lang_pred": "string", "score": "double"}, keep=keep)
