"""An upsert sink for micro-batches: append what changed, merge when reading.

Parquet has no MERGE. Each micro-batch therefore appends its rows, deletions included, in a
folder of its own, so its cost follows the batch and not the table. Readers take the newest row
of each key. From time to time the rows that are current are written out as a new base, and
only later changes are merged from then on.

A batch's folder counts once Spark has marked it complete. A replayed batch that is complete is
skipped and one that isn't is written anew, so the sink stays right when Structured Streaming
delivers a batch twice.

Layout under ``path``:

- ``changes/version=<batch>``  rows of one micro-batch with ``_deleted``
- ``base/version=<batch>``     all rows that were current after that batch
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.sources.fs import list_batches

DELETED, VERSION = "_deleted", "version"


def evaluated(batch: DataFrame) -> DataFrame:
    """Persist a micro-batch and compute every partition once.

    The upsert may run several actions on the batch; persisting keeps the stateful operators
    upstream from running again, and computing all partitions lets their state commit even
    when the batch turns out to be a replay that is skipped.
    """
    batch = batch.persist()
    batch.count()
    return batch


class VersionedTable:
    """A table upserted by key in micro-batches; every ``merge_every`` batches it gets a new base."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], merge_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.merge_every = merge_every

    def _versions(self) -> tuple[int | None, list[int]]:
        """The newest base, if any, and the changes since."""
        base = max(list_batches(self.spark, f"{self.path}/base", VERSION), default=None)
        return base, list_batches(self.spark, f"{self.path}/changes", VERSION, after=-1 if base is None else base)

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first batch."""
        version, changes = self._versions()
        base = None if version is None else self.spark.read.parquet(f"{self.path}/base/{VERSION}={version}")
        if not changes:
            return base
        folder = f"{self.path}/changes"
        rows = self.spark.read.option("basePath", folder).parquet(*[f"{folder}/{VERSION}={v}" for v in changes])
        whole = F.struct(*[c for c in rows.columns if c != VERSION])
        newest = rows.groupBy(*self.keys).agg(F.max_by(whole, VERSION).alias("_row")).select("_row.*")
        current = newest.where(~F.col(DELETED)).drop(DELETED)
        if base is None:
            return current
        # Changes are few beside the base, which isn't shuffled while they are small enough to broadcast.
        changed = newest.select(*[F.col(k).alias(f"_changed_{k}") for k in self.keys])
        same = F.lit(True)
        for k in self.keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_changed_{k}"))
        return base.join(changed, same, "left_anti").unionByName(current)

    def upsert(self, rows: DataFrame, batch_id: int, delete_flag: str | None = None) -> None:
        """Replace rows by key with ``rows``, which have each key once; keys flagged in ``delete_flag`` are removed."""
        base, changes = self._versions()
        if batch_id in changes or (base is not None and batch_id <= base):
            return
        if delete_flag is None:
            rows = rows.withColumn(DELETED, F.lit(False))
        else:
            rows = rows.withColumnRenamed(delete_flag, DELETED)
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/{VERSION}={batch_id}")
        if len(changes) + 1 >= self.merge_every:
            self.read().write.mode("overwrite").parquet(f"{self.path}/base/{VERSION}={batch_id}")
