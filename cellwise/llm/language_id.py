"""Predict the language of documents with character language models.

Each language has an interpolated Kneser-Ney model of its letters, given the three before. Texts
are folded to lower-case letters, with one separator for all that stands between words. The
language under which a text has the lowest cross-entropy per letter is predicted. Texts that are
improbable in every language, by a limit taken from documents kept out of the counts, are rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.common import (
    hash_sample,
    is_held_out,
    is_training,
    map_texts,
    read_documents,
    stage_table,
)

ORDER = 4
UNKNOWN = "und"
#: Odd multipliers that hash the last letter, the one before it, and so on.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
PREFIX_BITS = 20


@lru_cache(maxsize=1)
def folding() -> np.ndarray:
    """For each code point, that of its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letters(text: str) -> np.ndarray:
    """The text's folded letters after ORDER - 1 separators; each run of others is one separator."""
    codes = folding()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    codes = codes[(codes != 0) | np.append(True, codes[:-1] != 0)[:len(codes)]]
    return np.concatenate([np.zeros(ORDER - 1, dtype=np.uint32), codes])


def keys(columns: list[np.ndarray]) -> np.ndarray:
    """Hashes of n-grams; ``columns`` are their letters, the last one first."""
    out = columns[0] * MIX[0]
    for column, factor in zip(columns[1:], MIX[1:], strict=False):
        out = out + column * factor
    return out


def grams(codes: np.ndarray) -> list[np.ndarray]:
    """The letters of each n-gram of the highest order, the last letter first."""
    wide = codes.astype(np.uint64)
    return [wide[ORDER - 1 - i:len(wide) - i] for i in range(ORDER)]


class HashTable:
    """Sorted hashes with a row of values each (one for each language)."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]
        self.first = np.minimum(np.searchsorted(
            self.hashes, np.arange(1 << PREFIX_BITS, dtype=np.uint64) << np.uint64(64 - PREFIX_BITS)),
            len(hashes) - 1).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each hash, and whether it is there. The hash's first bits lead to a row, which
        is the right one but for a few that are searched for."""
        rows = self.first[(wanted >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)]
        found = self.hashes[rows] == wanted
        if len(rest := np.flatnonzero(~found)):
            rows[rest] = np.minimum(np.searchsorted(self.hashes, wanted[rest]), len(self.hashes) - 1)
            found[rest] = self.hashes[rows[rest]] == wanted[rest]
        return rows, found


@dataclass
class LanguageModels:
    languages: list[str]
    levels: list[tuple[HashTable, HashTable]]  # by order: shares of n-grams, weights of what is below
    floor: np.ndarray                          # probability of a letter never seen
    top: HashTable | None = None               # log-probabilities of all n-grams seen in any language
    limit: float = math.inf                    # cross-entropy from which long texts are rejected

    def probabilities(self, columns: list[np.ndarray]) -> np.ndarray:
        """Interpolated probability of each n-gram's last letter, in each language."""
        out = np.broadcast_to(self.floor, (len(columns[0]), len(self.languages)))
        for n, (shares, weights) in enumerate(self.levels, 1):
            row, there = weights.find(keys(columns[1:n]) if n > 1 else np.zeros(len(columns[0]), np.uint64))
            out = np.where(there[:, None], weights.values[row], 1.0) * out
            row, there = shares.find(keys(columns[:n]))
            out = out + np.where(there[:, None], shares.values[row], 0.0)
        return out

    def cross_entropies(self, text: str, step: int = 250_000) -> tuple[int, np.ndarray]:
        """Number of letters and separators, and nats for each of them in each language."""
        codes = letters(text)
        total, n = np.zeros(len(self.languages)), len(codes) - ORDER + 1
        if not codes.any():
            return 0, total
        for at in range(0, n, step):
            columns = grams(codes[at:at + step + ORDER - 1])
            rows, found = self.top.find(keys(columns))
            if found.all():
                total += self.top.values[rows].sum(axis=0, dtype=np.float64)
            else:
                total += self.top.values[rows[found]].sum(axis=0, dtype=np.float64)
                total += np.log(self.probabilities([c[~found] for c in columns])).sum(axis=0)
        return n, -total / n

    def predict(self, text: str) -> tuple[str, float, float, bool]:
        """Language, its share among the languages' likelihoods, cross-entropy, and acceptance."""
        n, nats = self.cross_entropies(text)
        if not n:
            return UNKNOWN, 0.0, math.nan, False
        best = int(nats.argmin())
        share = 1 / np.exp((nats[best] - nats) * min(n, 100)).sum()
        return self.languages[best], float(share), float(nats[best]), bool(nats[best] < self.limit + 8 / math.sqrt(n))


def kneser_ney(counts: pd.DataFrame, languages: list[str]) -> LanguageModels:
    """Models from counts of n-grams: columns lang, l3, l2, l1, l0 (letters, the last is l0), n."""
    size = len(languages)
    number = {lang: i for i, lang in enumerate(languages)}
    names = [f"l{i}" for i in range(ORDER)]
    counts = counts.assign(lang=counts["lang"].map(number))
    levels, below = [], None
    for n in range(ORDER, 0, -1):
        # The highest order counts occurrences, those below count the distinct letters before.
        own = (counts.groupby(["lang", *names[:n]], as_index=False)["n"].sum() if n == ORDER else
               below.groupby(["lang", *names[:n]], as_index=False).size().rename(columns={"size": "n"}))
        below = own
        once, twice = (np.bincount(own["lang"][own["n"] == k], minlength=size) for k in (1, 2))
        discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.9)[own["lang"]]
        context = ["lang", *names[1:n]]
        total = own.groupby(context)["n"].transform("sum")
        own = own.assign(share=(own["n"] - discount) / total, weight=discount / total)
        weights = own.groupby(context, as_index=False)["weight"].sum()
        levels.append(tuple(as_table(frame, columns, value, size) for frame, columns, value in
                            ((own, names[:n], "share"), (weights, names[1:n], "weight"))))
    seen = counts.groupby("lang")["l0"].nunique().reindex(range(size), fill_value=0).to_numpy()
    models = LanguageModels(languages, levels[::-1], 1.0 / (seen + 1000.0))
    distinct = counts[names].drop_duplicates()
    columns = [distinct[name].to_numpy(np.uint64) for name in names]
    models.top = HashTable(keys(columns), np.log(models.probabilities(columns)).astype(np.float32))
    return models


def as_table(frame: pd.DataFrame, columns: list[str], value: str, size: int) -> HashTable:
    """Values by n-gram and language; 0 for a missing share, 1 for the weight of a missing context."""
    hashes = (keys([frame[c].to_numpy(np.uint64) for c in columns]) if columns
              else np.zeros(len(frame), np.uint64))
    distinct, row = np.unique(hashes, return_inverse=True)
    values = np.full((len(distinct), size), 1.0 if value == "weight" else 0.0)
    values[row, frame["lang"].to_numpy()] = frame[value].to_numpy()
    return HashTable(distinct, values)


def fit(docs: DataFrame, training: Column, max_documents: int = 2_000) -> LanguageModels:
    """Models of every non-null ``lang`` among the documents for which ``training`` holds.

    About ``max_documents`` whole documents of each language are used, chosen by a hash of the
    id. Nine tenths give the n-gram counts, which Spark sums; the rest calibrate the rejection.
    """
    labelled = docs.where(training & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([], [], np.empty(0))
    chosen = None
    for lang, size in sorted(sizes.items()):
        own = hash_sample(labelled.where(F.col("lang") == lang), "doc_id", max_documents, size)
        chosen = own if chosen is None else chosen.unionByName(own)
    chosen = stage_table(chosen.withColumn("check", F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0),
                         "language_sample")

    def count(frames):
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                columns = grams(letters(text or ""))
                _, at, n = np.unique(keys(columns), return_index=True, return_counts=True)
                yield pd.DataFrame({"lang": lang, **{f"l{i}": c[at].astype(np.int32)
                                                     for i, c in enumerate(columns)}, "n": n})

    names = [f"l{i}" for i in range(ORDER)]
    counts = (chosen.where("not check").mapInPandas(
        count, "lang string, " + ", ".join(f"{n} int" for n in names) + ", n long")
        .groupBy("lang", *names).agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return LanguageModels([], [], np.empty(0))
    models = kneser_ney(counts, sorted(counts["lang"].unique()))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    worst = map_texts(chosen.where("check and length(text) > 200").select("text"), "nats double",
                      lambda texts: {"nats": [shared.value.predict(t)[2] for t in texts]})
    highest = worst.where("not isnan(nats)").agg(F.max("nats")).first()[0]
    models.limit = (highest if highest is not None else 4.0) + 0.5
    return models


def predict_languages(docs: DataFrame, models: LanguageModels, keep_text: bool = False) -> DataFrame:
    """``docs``, without text unless ``keep_text``, with lang_pred, score, cross_entropy (nats a letter) and accepted.

    A text that is null or has no letter, or any text if no language was learned, is ``und``
    with score 0 and isn't accepted. Whole texts are read. Other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(texts: list[str]) -> dict[str, list]:
        own = shared.value
        found = [own.predict(t) if own.languages else (UNKNOWN, 0.0, math.nan, False) for t in texts]
        return dict(zip(("lang_pred", "score", "cross_entropy", "accepted"),
                        map(list, zip(*found, strict=True)), strict=True))

    return map_texts(docs, "lang_pred string, score double, cross_entropy double, accepted boolean", predict, keep_text=keep_text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the documents that aren't held out."""
    docs = read_documents(spark, base_dir, "doc_id", "lang", "text")
    models = fit(docs, is_training(F.col("doc_id"), 4, 2))
    return (predict_languages(docs.select("doc_id", "text"), models)
            .select("doc_id", is_held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score"))


def known_language_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text isn't accepted as any language of the table's own labels."""
    models = fit(docs, F.lit(True))
    return predict_languages(docs, models, keep_text=True).where("accepted").select(*docs.columns)
