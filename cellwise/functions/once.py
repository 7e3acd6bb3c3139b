"""Keep expensive per-row parsing from being evaluated twice.

Catalyst pushes a filter down through projections by substituting each column with the
expression that defines it. For a filter on a parsed field (say, "rejected reason is NULL")
that copies the whole JSON parse into the filter, below any repartition, and the projection
above then parses every row a second time.

Passing the parsed columns through a one-element generator stops that: a filter on a
generator's output cannot move below the generator, so everything under it is computed once
per row, in parallel after any repartition, and filters apply to the finished columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, computed: Sequence[str]) -> DataFrame:
    """The same rows, with the ``computed`` columns evaluated once per row before any filter
    applied above. Other columns pass alongside the generator, so filters on them still
    reach the scan and unused ones are still pruned from it."""
    passed = [c for c in df.columns if c not in computed]
    return df.select(*passed, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))
