"""Text quality rules: repetition counts and n-gram perplexity bands by language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from fieldops.llm.texts import ARROW_TYPES, map_batches, sliced
from fieldops.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
SYMBOLS = "#*$%&|<>"

# The model reads n-grams of this many bytes of UTF-8, each kept as one number.
ORDER = 5
# Texts are scored in blocks of about this size, which ask for each of their n-grams once.
BLOCK_BYTES = 32 << 20
# A text is rejected if it lies below its language's lower quartile, or above the upper one, by
# more than this many times their distance, which counts as LEAST_SPREAD at least.
BELOW, ABOVE = 5.0, 3.0
LEAST_SPREAD = 0.12


def _mask(n: int) -> int:
    """The bits of an n-gram's last ``n`` bytes."""
    return (1 << 8 * n) - 1


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of ORDER bytes, and how many each text has (its bytes).

    Zero bytes stand before every text, so its first bytes have a context too.
    """
    data = [(t or "").encode() for t in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    pad = b"\0" * (ORDER - 1)
    raw = np.frombuffer(b"".join(x for d in data for x in (pad, d)), np.uint8).astype(np.int64)
    codes = raw[ORDER - 1:].copy()
    for i in range(1, ORDER):
        codes |= raw[ORDER - 1 - i:len(raw) - i] << 8 * i
    inside = np.ones(len(codes), bool)
    begin = np.cumsum(sizes + ORDER - 1) - sizes
    for i in range(1, ORDER):
        at = begin - i - (ORDER - 1)
        inside[at[at >= 0]] = False
    return codes[inside], sizes


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", compression_level=6))) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def split_blocks(docs: DataFrame) -> DataFrame:
    """All rows in blocks: compressed in ``part``, or a ``gram`` and how often (``n``) its block has it.

    A block's number depends on the task that reads it, so the result must be written before use.
    """
    schema = pa.schema([("block", pa.int64()), ("gram", pa.int64()), ("n", pa.int64()), ("part", pa.binary())])

    def rows(block, gram, n, part):
        size = max(len(gram), len(part))
        none = pa.nulls(size)
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(size, block)), *(pa.array(x, f.type) if len(x) else none.cast(f.type)
                                              for x, f in zip((gram, n, part), list(schema)[1:]))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in sliced(batch, "text"):
                if size > BLOCK_BYTES:
                    yield rows(block, grams, counts, [])
                    block, size, grams, counts = block + 1, 0, grams[:0], counts[:0]
                yield rows(block, [], [], [_packed(part)])
                codes, sizes = _grams(part.column("text").to_pylist())
                size += int(sizes.sum())
                codes.sort()
                first = np.flatnonzero(np.diff(codes, prepend=-1))
                both = np.concatenate([grams, codes[first]])
                n = np.concatenate([counts, np.diff(first, append=len(codes))])
                grams, place = np.unique(both, return_inverse=True)
                counts = np.bincount(place, n, len(grams)).astype(np.int64)
        yield rows(block, grams, counts, [])
    return map_batches(docs, run, "block long, gram long, n long, part binary")


def _discounts(level: DataFrame) -> list[float]:
    """What n-grams seen once, twice and more often give away, from the counts of counts."""
    times = {r.n: r["count"] for r in level.filter("n <= 4").groupBy("n").count().collect()}
    c = [max(1, times.get(i, 0)) for i in range(1, 5)]
    y = c[0] / (c[0] + 2 * c[1])
    return [min(max(i - (i + 1) * y * c[i] / c[i - 1], 0.1), 0.9 * i) for i in (1, 2, 3)]


def fit_perplexity(grams: DataFrame) -> DataFrame:
    """(gram, p): probability of each n-gram's last byte after the others.

    An interpolated modified Kneser-Ney model of the counts ``n`` in ``grams``.  It has a row for
    every different n-gram and stays distributed.
    """
    levels = [materialize(grams.groupBy("gram").agg(F.sum("n").alias("n")), "grams")]
    for n in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts as often as different bytes stand before it.
        shorter = F.col("gram").bitwiseAND(F.lit(_mask(n))).alias("gram")
        levels.append(materialize(levels[-1].groupBy(shorter).agg(F.count("*").alias("n")), "grams"))
    model = grams.sparkSession.range(1).select(F.col("id").alias("gram"), F.lit(1 / 256).alias("p"))
    context = Window.partitionBy(F.shiftright("gram", 8))
    for n, level in enumerate(reversed(levels)):
        once, twice, more = _discounts(level)
        discount = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        model = level.select(
            "gram", F.col("gram").bitwiseAND(F.lit(_mask(n))).alias("shorter"), (F.col("n") - discount).alias("own"),
            F.sum(discount).over(context).alias("given"), F.sum("n").over(context).alias("total")).join(
            model.select(F.col("gram").alias("shorter"), F.col("p").alias("shorter_p")), "shorter").select(
            "gram", ((F.col("own") + F.col("given") * F.col("shorter_p")) / F.col("total")).alias("p"))
    return model


def repetition(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text."""
    text = text or ""
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    repeated = 0
    if len(words) > REPEAT_WORDS:
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
        n = len(ids) - REPEAT_WORDS + 1
        window = ids[:n].copy()
        for i in range(1, REPEAT_WORDS):
            window = np.unique(window, return_inverse=True)[1] * len(number) + ids[i:n + i]
        _, place, times = np.unique(window, return_inverse=True, return_counts=True)
        start = np.flatnonzero(times[place] > 1)
        covered = np.zeros(len(ids), bool)
        for i in range(REPEAT_WORDS):
            covered[start + i] = True
        repeated = int(covered.sum())
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_texts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """``keep`` columns, repetition counts and log_perplexity of every row.

    ``log_perplexity`` is that of a word, by a model of all texts; null for a text without words.
    """
    docs = docs.select(*keep, "text")
    blocks = materialize(split_blocks(docs), "blocks", bucket_by="block")
    grams = blocks.filter("gram is not null").select("block", "gram", "n")
    known = grams.join(fit_perplexity(grams), "gram").select(F.col("block").alias("asked_by"), "gram", "p")
    fields = dict.fromkeys(MEASURES, "long") | {"log_perplexity": "double"}

    def score(parts: pa.Table, known: pa.Table) -> pa.Table:
        grams, p = (known.column(c).to_numpy() for c in ("gram", "p"))
        order = np.argsort(grams)
        grams, cost = grams[order], -np.log(p[order])
        done = []
        for part in parts.column("part"):
            rows = pa.ipc.open_stream(part.as_buffer()).read_all()
            texts = rows.column("text").to_pylist()
            codes, sizes = _grams(texts)
            values = cost[np.searchsorted(grams, codes)]
            new = dict(zip(MEASURES, zip(*map(repetition, texts))))
            new["log_perplexity"] = [values[end - size:end].sum() / words if words else None
                                     for end, size, words in zip(np.cumsum(sizes), sizes, new["n_words"])]
            done.append(pa.table([*(rows.column(k) for k in keep),
                                  *(pa.array(new[f], ARROW_TYPES[t]) for f, t in fields.items())], [*keep, *fields]))
        return pa.concat_tables(done)

    schema = StructType([docs.schema[k] for k in keep]
                        + [StructField(f, _parse_datatype_string(t)) for f, t in fields.items()])
    return blocks.filter("part is not null").select("block", "part").groupBy("block").cogroup(
        known.groupBy("asked_by")).applyInArrow(score, schema)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, repetition counts, base_failed, log_perplexity, kept.

    ``base_failed`` marks texts of fewer than 50 words, or with over half of their words in
    repeated three-word windows.  Of the others, a text is rejected if its perplexity lies far
    above or below what is usual among such texts of its ``lang`` (rows without one are a group
    of their own).  What is usual is judged by different texts, so copies don't narrow it; a text
    whose copies make up most of a small corpus is itself unusually well predicted.  Null and empty
    texts fail; repeated rows are all returned; an empty table gives no rows.
    """
    rows = materialize(measure_texts(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).withColumn(
        "lang", F.coalesce("lang", F.lit(""))), "measures")
    low, high = F.col("q")[0], F.col("q")[1]
    spread = F.greatest(high - low, F.lit(LEAST_SPREAD))
    # Written, so that Spark knows how small this table is when it chooses the join.
    bands = materialize(rows.filter("not base_failed").select("lang", "log_perplexity").distinct().groupBy("lang").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 1000).alias("q")).select(
        "lang", (low - BELOW * spread).alias("lowest"), (high + ABOVE * spread).alias("highest")), "bands")
    usual = F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    return rows.join(bands, "lang", "left").select(
        "doc_id", *MEASURES, "base_failed", "log_perplexity",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))
