"""Score the quality of documents with boosted trees over statistics of their whole texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.boosting import Trees, fit_trees
from cellwise.llm.common import is_held_out, is_training, labelled_sample, map_texts, read_documents
from cellwise.session import table_path

#: Bytes that are counted together.
GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".", b",",
          b";:", b"!", b"?", b"|", b"#$%&*", b"@/\\_", b"+-=<>^~`", b"\"'", b"()[]{}"]
GROUP_OF = np.full(256, len(GROUPS), dtype=np.uint8)
for _number, _group in enumerate(GROUPS):
    GROUP_OF[list(_group)] = _number


def statistics(text: str) -> list[float]:
    """Lengths, repetition, and how often each group of characters occurs."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.bincount(GROUP_OF[data], minlength=len(GROUPS) + 1)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n, m = max(len(words), 1), max(len(lines), 1)
    letters = max(counts[0] + counts[1], 1)
    return [np.log1p(len(words)), len(text) / n, len(set(words)) / n, len(set(words)) / n**0.8,
            len(words) / m, len(set(lines)) / m, counts[1] / letters, *(counts / n)]


def text_statistics(texts: list[str]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], dtype=np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, training, max_rows: int = 20_000) -> Trees:
    """Trees fitted to ``labels.quality`` of about ``max_rows`` documents for which ``training``
    holds; their statistics, not their texts, come to the driver."""
    sample = labelled_sample(docs, labels, "quality", training, max_rows)
    table = map_texts(sample, "row array<double>", lambda texts: {"row": list(text_statistics(texts))}).toPandas()
    rows = np.stack(table["row"]) if len(table) else np.empty((0, text_statistics([""]).shape[1]))
    order = np.lexsort(rows.T) if len(rows) else []
    return fit_trees(rows[order], table["label"].to_numpy(np.float64)[order])


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` without text, with ``score``, the probability of good quality, and ``predicted``.

    A null text is scored as an empty one. Other columns and repeated rows pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    scored = map_texts(docs, "score double",
                       lambda texts: {"score": shared.value.predict(text_statistics(texts))})
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones that aren't held out."""
    docs = read_documents(spark, base_dir, "doc_id", "text")
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    trees = fit_quality(docs, labels, is_training(F.col("doc_id"), 3, 1))
    return score_quality(docs, trees).select(
        "doc_id", is_held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", "predicted")
