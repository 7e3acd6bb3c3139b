"""Scans in order of a key's rows, however many rows one key has.

Rows are sorted over the whole table and cut into the pieces that the tasks wrote. Windows run within a
key's piece; what one piece has to tell the next lies in a table with one row per key and piece. No task
therefore holds more of a busy key than one piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.session import run_folder

PIECE, AT = "_piece", "_at"


def in_pieces(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``df`` sorted by ``keys`` and ``order``, stored, with the place and the piece of each row.

    The table is stored because a range shuffle samples its input: run again, it may cut elsewhere."""
    path = f"{run_folder(df.sparkSession, 'ordered')}/rows"
    (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
     .withColumn(AT, F.monotonically_increasing_id()).write.parquet(path))
    return df.sparkSession.read.parquet(path).withColumn(PIECE, F.shiftright(AT, 33))


def within(keys: Sequence[str]):
    """The rows of a key's piece in order."""
    return Window.partitionBy(*keys, PIECE).orderBy(AT)


def across(keys: Sequence[str]):
    """A key's pieces in order."""
    return Window.partitionBy(*keys).orderBy(PIECE)


def with_piece_values(rows: DataFrame, keys: Sequence[str], pieces: DataFrame) -> DataFrame:
    """Join each row with the values that ``pieces`` has for its key and piece (null keys match)."""
    names = [*keys, PIECE]
    renamed = pieces.select(*[F.col(n).alias(f"_r{i}") for i, n in enumerate(names)],
                            *[c for c in pieces.columns if c not in names])
    same = F.lit(True)
    for i, n in enumerate(names):
        same = same & F.col(n).eqNullSafe(F.col(f"_r{i}"))
    return rows.join(renamed, same).drop(*[f"_r{i}" for i in range(len(names))])


def with_previous(rows: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``value`` of the key's row before (null for its first row) to rows from :func:`in_pieces`."""
    rows = rows.withColumn("_own", value)
    last = rows.groupBy(*keys, PIECE).agg(F.max_by("_own", AT).alias("_last"))
    before = last.withColumn("_before", F.lag("_last").over(across(keys))).drop("_last")
    first = F.row_number().over(within(keys)) == 1
    found = rows.withColumn("_first", first).withColumn("_lag", F.lag("_own").over(within(keys)))
    return with_piece_values(found, keys, before).withColumn(
        name, F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_lag"))).drop("_own", "_first", "_lag", "_before")


def with_last_known(rows: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add the last non-null ``value`` among the key's rows up to each row."""
    rows = rows.withColumn("_known", F.last(value, ignorenulls=True).over(
        within(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last = rows.groupBy(*keys, PIECE).agg(F.max_by("_known", AT).alias("_last"))
    before = last.withColumn("_before", F.last("_last", ignorenulls=True).over(
        across(keys).rowsBetween(Window.unboundedPreceding, -1))).drop("_last")
    return with_piece_values(rows, keys, before).withColumn(
        name, F.coalesce("_known", "_before")).drop("_known", "_before")
