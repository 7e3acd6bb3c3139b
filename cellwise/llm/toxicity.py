"""Find toxic passages and score documents by them.

Words score by their log-odds between toxic and other documents, smoothed by a Dirichlet prior
that follows the words' overall frequencies; words without a significant difference count slightly
against. One linear scan finds all maximal-scoring segments of a text. As the best segment of a
long clean text scores higher by chance, segments are weighed by their extreme-value distribution
over clean texts, and a logistic curve turns what is left of a text's segments into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.common import (
    is_held_out,
    is_training,
    labelled_sample,
    map_texts,
    read_documents,
    stage_table,
)
from cellwise.session import table_path

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def log_odds(toxic: np.ndarray, other: np.ndarray, totals: tuple[float, float],
             prior_words: float = 500.0) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each word between two classes, and their significance in standard deviations
    (the signed root of the likelihood-ratio statistic, which also holds for counts of 0)."""
    share = totals[0] / sum(totals)
    prior = prior_words * (toxic + other) / sum(totals)
    odds = np.log((toxic + prior * share) / totals[0]) - np.log((other + prior * (1 - share)) / totals[1])
    both = toxic + other
    ratio = sum(np.where(n > 0, n * np.log(np.maximum(n, 1) / np.maximum(both * p, 1e-12)), 0)
                for n, p in ((toxic, share), (other, 1 - share)))
    return odds, np.sign(odds) * np.sqrt(np.maximum(2 * ratio, 0))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), in linear time.

    Each positive score opens a segment. It is joined with an earlier one as long as that starts
    from a lower running total and ends below the new one's, so the union scores more than both.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low = i, before
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= total:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, i + 1, low, total))
    return [(a, b, high - low) for a, b, low, high in found]


@dataclass
class ToxicityModel:
    words: dict[str, float]   # score of each word with a significant difference
    other: float              # score of all other words
    decay: float              # of the extreme-value distribution of clean segments' scores
    rate: float               # expected clean segments a word, at score 0
    curve: tuple[float, float] = (0.0, 1.0)

    def segments(self, text: str) -> list[tuple[int, int, float]]:
        """Toxic passages: first word, end, and score above what chance gives in such a text."""
        words = words_of(text)
        if self.words.keys().isdisjoint(words):
            return []
        scores = [self.words.get(w, self.other) for w in words]
        chance = np.log(max(self.rate * len(words), 1e-9))
        return [(a, b, x) for a, b, s in maximal_segments(scores) if (x := self.decay * s - chance) > 0]

    def evidence(self, text: str) -> float:
        return float(np.log1p(sum(x for _, _, x in self.segments(text))))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.curve[0] - self.curve[1] * self.evidence(text))))


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope (not below 0) of a logistic regression with one feature, by Newton's method."""
    rows, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-rows @ weights))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.eye(2) * 1e-2
        weights = weights + np.clip(np.linalg.solve(curve, rows.T @ (y - chance) - 1e-2 * weights), -2, 2)
    return float(weights[0]), float(max(weights[1], 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column, max_rows: int = 20_000,
                 least_deviations: float = 4.0) -> ToxicityModel:
    """Model of ``labels.toxic`` from about ``max_rows`` documents for which ``training`` holds."""
    sample = stage_table(labelled_sample(docs, labels, "toxic", training, max_rows), "toxicity_sample")

    known = F.expr("if(label = 1, n, 0)"), F.expr("if(label = 1, 0, n)")

    def count(frames):
        for frame in frames:
            for label, texts in frame.groupby("label")["text"]:
                n = Counter(chain.from_iterable(set(words_of(t)) for t in texts))
                yield pd.DataFrame({"word": list(n), "label": int(label), "n": list(n.values())})

    documents = (sample.mapInPandas(count, "word string, label int, n long").groupBy("word").agg(
        F.sum(known[0]).alias("toxic"), F.sum(known[1]).alias("other")))
    documents = stage_table(documents, "toxicity_words")
    totals = tuple(float(x or 0) for x in documents.agg(F.sum("toxic"), F.sum("other")).first())
    if not all(totals):
        return ToxicityModel({}, -0.1, 1.0, 1.0, (3.0 if totals[0] else -3.0, 0.0))
    likely = documents.where((F.col("toxic") >= 3) & (
        F.col("toxic") / totals[0] > 3 * F.col("other") / totals[1])).select("word").toPandas()
    suspects = docs.sparkSession.sparkContext.broadcast(frozenset(likely["word"]))

    def pairs(frames):
        for frame in frames:
            found = {(w, v, int(label)) for t, label in zip(frame["text"], frame["label"], strict=True)
                     for v, w in pairwise(["", *words_of(t)]) if w in suspects.value}
            yield pd.DataFrame(list(found), columns=["word", "before", "label"])

    # Near copies repeat words in the same places. A word therefore counts once for each word
    # that it follows, so that it takes many different texts to make a word toxic.
    counts = (sample.mapInPandas(pairs, "word string, before string, label int").distinct()
              .withColumn("n", F.lit(1)).groupBy("word")
              .agg(F.sum(known[0]).alias("toxic"), F.sum(known[1]).alias("other")).orderBy("word").toPandas())
    toxic, other = counts["toxic"].to_numpy(float), counts["other"].to_numpy(float)
    odds, deviations = log_odds(toxic, other, totals)
    telling = deviations > least_deviations
    words = dict(zip(counts["word"][telling], odds[telling].tolist(), strict=True))
    # Clean texts must lose on average, so that chance segments stay short.
    share = (other[telling] + 0.5) / totals[1]
    loss = -max(2 * float(share @ odds[telling]), 0.02)
    low, high = 0.0, 20.0  # the decay solves sum(p * exp(decay * score)) = 1 over clean words
    for _ in range(60):
        middle = (low + high) / 2
        mean = share @ np.exp(middle * odds[telling]) + (1 - share.sum()) * np.exp(middle * loss)
        low, high = (middle, high) if mean < 1 else (low, middle)
    model = ToxicityModel(words, loss, max(low, 1e-3), float(max(share.sum(), 1e-6)))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = map_texts(sample, "evidence double",
                      lambda texts: {"evidence": [shared.value.evidence(t) for t in texts]}).toPandas()
    model.curve = logistic_curve(found["evidence"].to_numpy(), found["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without text, with ``score``, the probability that the text is toxic,
    ``predicted``, and ``passages``: first word, end and weight of each toxic passage.

    Null texts are scored as empty ones, which have no passage. Other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> dict[str, list]:
        found = [shared.value.segments(t) for t in texts]
        start, slope = shared.value.curve
        evidence = np.log1p([sum(x for _, _, x in f) for f in found])
        return {"score": 1 / (1 + np.exp(-start - slope * evidence)),
                "passages": [[{"first": a, "end": b, "weight": x} for a, b, x in f] for f in found]}

    return (map_texts(docs, "score double, passages array<struct<first: int, end: int, weight: double>>", score)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labelled ones that aren't held out."""
    docs = read_documents(spark, base_dir, "doc_id", "text")
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    model = fit_toxicity(docs, labels, is_training(F.col("doc_id"), 5, 0))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")
