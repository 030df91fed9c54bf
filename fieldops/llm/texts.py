"""Arrow helpers shared by the corpus operators: run a Python function over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# Arrow types of the result columns the operators declare.
ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

# A batch is cut so that one slice holds at most about this many bytes of text, or one text.
SLICE_BYTES = 1 << 20


# Most bytes and rows that Spark hands to a Python worker at a time.  Texts are long, so its default
# of ten thousand rows would hold a large part of an executor's memory on both sides.
BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
              "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def map_batches(rows: DataFrame, run: Callable, schema) -> DataFrame:
    """``rows.mapInArrow`` in batches that suit whole texts."""
    for name, value in BATCH_CONF.items():
        rows.sparkSession.conf.set(name, value)
    return rows.mapInArrow(run, schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id="doc_id"):
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def sliced(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch holding at most ``most`` bytes of text, or one row."""
    total = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = size = 0
    for i, n in enumerate(total):
        if size + n > most and i > start:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list], dict]], fields: dict[str, str],
              keep: tuple[str, ...] = ("doc_id",), text: str = "text",
              given: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns of every row, followed by new columns computed from its whole text.

    ``make`` runs once per task and returns a function from a list of texts (null as None), and
    the values of the ``given`` columns, to a dict with one list or array per new column;
    ``fields`` gives their types.  Other columns of ``docs`` are not read, so their names cannot
    clash with the new ones.
    """
    rows = docs.select(*dict.fromkeys((*keep, *given, text)))
    schema = StructType([rows.schema[k] for k in keep]
                        + [StructField(n, _parse_datatype_string(t)) for n, t in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in sliced(batch, text):
                new = work(*(part.column(k).to_pylist() for k in (text, *given)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(k) for k in keep]
                    + [pa.array(new[n], type=ARROW_TYPES[t]) for n, t in fields.items()],
                    names=[*keep, *fields])

    return map_batches(rows, run, schema)


def boxed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every column but the text packed into one column ``row``.

    An operator that returns whole documents can then add columns under any name.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.struct(*rest).alias("row") if rest else F.struct(F.lit(0)).alias("row"), text)


def unboxed(rows: DataFrame, like: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``like`` again; ``n_chars``, if there is one, follows the new text."""
    out = [F.col(text) if c == text else F.col("row")[c].alias(c) for c in like.columns]
    if "n_chars" in like.columns:
        kind = like.schema["n_chars"].dataType
        out[like.columns.index("n_chars")] = F.length(text).cast(kind).alias("n_chars")
    return rows.select(*out)
