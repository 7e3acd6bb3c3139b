"""What one step remembers in a Python worker is freed when the worker turns to another step."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import types as T

from cellwise.llm import bpe
from cellwise.llm.common import map_texts


class OneWorker:
    """A table of one text whose functions all run in this process, as in one Python worker."""

    schema = T.StructType([T.StructField("text", T.StringType())])

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return [row for batch in function(iter([pa.RecordBatch.from_pydict({"text": ["some words"]})])) for row in batch.to_pylist()]


def test_other_steps_free_the_encoder(spark):
    def remembered(texts: list[str]) -> dict[str, list]:
        return {"n": [bpe.encoder.cache_info().currsize] * len(texts)}

    bpe.encoder(bpe.read_vocabulary())
    remembered.__module__ = bpe.__name__
    assert map_texts(OneWorker(), "n long", remembered) == [{"n": 1}]
    remembered.__module__ = __name__
    assert map_texts(OneWorker(), "n long", remembered) == [{"n": 0}]
