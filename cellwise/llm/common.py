"""Helpers shared by the corpus operators: table access, staged tables, samples, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.session import run_folder, table_path

#: Columns of the documents table, in order; filtering operators return exactly these.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


#: What frees the memory that a module's functions keep in a Python worker from task to task.
FORGET: dict[str, Callable[[], None]] = {}


def read_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The documents table, or some of its columns."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return docs.select(*columns) if columns else docs


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can read, so neither a lost executor
    nor a second use of the table repeats the work above it.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def is_held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document is kept away from learning (false for a null id)."""
    return F.coalesce(crc_remainder(doc_id, modulus) == remainder, F.lit(False))


def is_training(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document may be learned from (false for a null id)."""
    return F.coalesce(crc_remainder(doc_id, modulus) != remainder, F.lit(False))


def hash_sample(df: DataFrame, key: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, chosen by a hash of ``key``; all if fewer."""
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000))
                    < int(1_000_000 * rows / total))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column,
                    max_rows: int) -> DataFrame:
    """(text, label) of about ``max_rows`` labelled documents for which ``training`` holds.

    Labels that are null or contradict each other are left out. The chosen ids, bounded by
    ``max_rows``, are broadcast, so no text is shuffled.
    """
    usable = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & training)
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
              .where("label = _most").drop("_most"))
    chosen = hash_sample(usable, "doc_id", max_rows, usable.count())
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def map_texts(df: DataFrame, schema: str, function: Callable[[list], dict[str, Sequence]],
              binary: bool = False, keep_text: bool = False) -> DataFrame:
    """Append columns computed from ``text``, which is dropped unless ``keep_text``; every other
    column is kept, but one with the name of an appended column is replaced.

    ``function`` gets the texts of one slice (str, or UTF-8 bytes if ``binary``; null is empty)
    and returns a list for each column of ``schema``. A slice holds a few million characters
    at most, or one longer text, so that memory doesn't follow the size of Arrow's batches.
    What functions of other modules keep in the Python worker is freed first (see ``FORGET``).
    """
    added = T._parse_datatype_string(schema)
    kinds = {f.name: f.dataType for f in added.fields}
    kept = [f for f in df.schema.fields if f.name not in kinds and (keep_text or f.name != "text")]
    names = [f.name for f in kept]
    df = df.select("text", *(n for n in names if n != "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for module, forget in FORGET.items():
            if module != function.__module__:
                forget()
        arrow = {n: to_arrow_type(k) for n, k in kinds.items()}
        for batch in batches:
            for at, texts in text_slices(batch.column(batch.schema.get_field_index("text")), binary):
                own = batch.slice(at, len(texts))
                made = function(texts)
                yield pa.RecordBatch.from_arrays(
                    [own.column(own.schema.get_field_index(n)) for n in names]
                    + [pa.array(made[n], type=arrow[n]) for n in kinds], [*names, *kinds])

    return df.mapInArrow(run, T.StructType([*kept, *added.fields]))


def count_texts(df: DataFrame, schema: str, function: Callable[[list], dict[str, Sequence]],
                binary: bool = False) -> DataFrame:
    """Rows of any number made from each slice of ``df.text``, such as partial counts.

    ``function`` gets the texts as in ``map_texts`` and returns columns of one length.
    """
    kinds = T._parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in batches:
            for _, texts in text_slices(batch.column(0), binary):
                made = function(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], type=to_arrow_type(f.dataType)) for f in kinds.fields], kinds.names)

    return df.select("text").mapInArrow(run, kinds)


def text_slices(column: pa.Array, binary: bool = False,
                limit: int = 4_000_000) -> Iterator[tuple[int, list]]:
    """(first row, texts) of consecutive slices with about ``limit`` characters at most."""
    if binary:
        column = column.cast(pa.binary())
    empty = b"" if binary else ""
    texts, at, size = [], 0, 0
    for value in column:
        text = value.as_py()
        text = empty if text is None else text
        if texts and size + len(text) > limit:
            yield at, texts
            at, texts, size = at + len(texts), [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield at, texts
