"""Mix sources to target weights: how often each part of each document enters the training mix.

The words of a source, document after document, are packed into blocks of fixed length. The mix
is a sequence of output shards with a fixed number of slots, each of which takes one block. The
numbers of slots that a shard gives to each source are drawn at random such that the shards add
up to the sources' targets (multinomial draws, given their totals). A source's n-th slot takes
the block at place n of a pseudorandom permutation of its blocks, a new one for each pass, so
blocks repeat only after all others were used. Slots and documents meet in a join by block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.common import DOCUMENT_COLUMNS, read_documents, stage_table

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Words in a block, slots in an output shard, most uses of a block, and the random seed.

    Small blocks follow the targets closely; a source's words miss its target by a block or so.
    ``weights`` are given to the sources in order of their names, null last, over and over.
    """

    block_words: int = 128
    shard_slots: int = 4096
    most_uses: int = 3
    weights: tuple[float, ...] = (1, 2, 3)
    seed: int = 17


def target_words(sizes: list[int], weights: list[float], most_uses: int) -> list[float]:
    """Words that each source gives: shares of all words by weight, at most ``most_uses`` times
    its size; what is above is shared again by weight among the others until none is above."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        above = {i for i in open_ if left * weights[i] / total > most_uses * sizes[i]}
        for i in above or open_:
            targets[i] = float(most_uses * sizes[i]) if above else left * weights[i] / total
        if not above:
            break
        left -= sum(targets[i] for i in above)
        open_ -= above
    return targets


def source_targets(sized: DataFrame, settings: MixSettings) -> list[dict]:
    """One entry per source: source, size, target, blocks and slots. Sources are few."""
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    weights = [settings.weights[i % len(settings.weights)] for i in range(len(found))]
    targets = target_words([r["size"] for r in found], weights, settings.most_uses)
    entries = []
    for i, (row, target) in enumerate(zip(found, targets, strict=True)):
        blocks = -(-row["size"] // settings.block_words)
        slots = min(round(target / row["size"] * blocks), settings.most_uses * blocks) if blocks else 0
        entries.append({"source_no": i, "source": row["source"], "source_size": row["size"],
                        "target": target, "blocks": blocks, "slots": slots})
    return entries


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``index`` in a pseudorandom permutation of range(size): a four-round Feistel
    network over the next power of four, repeated for results outside the range."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shard_counts(first: int, last: int, shards: int, slots: np.ndarray, shard_slots: int,
                 seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, slots of each source before it, slots of each source in it) for first <= shard < last.

    All shards together are halved again and again. Each half draws its slots without
    replacement from those of the whole, by a seed of its own, so any task can work out its own
    shards and all agree.
    """
    stack = [(0, shards, np.zeros_like(slots), slots)]
    while stack:
        low, high, before, counts = stack.pop()
        if high <= first or low >= last:
            continue
        if high - low == 1:
            yield low, before, counts
            continue
        middle = (low + high) // 2
        part = min((middle - low) * shard_slots, int(counts.sum()))
        if counts.sum() < 10**9:
            left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
                counts, part, method="marginals")
        else:  # so many draws are as good as their expectation, rounded to the same sum
            ends = np.cumsum(counts)
            left = np.diff([ends_ * part // int(ends[-1]) for ends_ in [0, *map(int, ends)]])
        stack += [(middle, high, before + left, counts - left), (low, middle, before, left)]


def draw_slots(spark: SparkSession, sources: list[dict], settings: MixSettings) -> DataFrame:
    """The mix: one row (shard, source_no, block) for each slot."""
    slots = np.array([s["slots"] for s in sources], dtype=np.int64)
    blocks = [s["blocks"] for s in sources]
    shards = max(1, -(-int(slots.sum()) // settings.shard_slots))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            for shard, before, counts in shard_counts(
                    int(frame["id"].min()), int(frame["id"].max()) + 1, shards, slots,
                    settings.shard_slots, settings.seed):
                for no in np.flatnonzero(counts):
                    places = np.arange(before[no], before[no] + counts[no])
                    for lap in np.unique(places // blocks[no]):
                        at = places[places // blocks[no] == lap] % blocks[no]
                        block = permuted(at, blocks[no], settings.seed + 1000003 * int(no) + int(lap))
                        yield pd.DataFrame({"shard": shard, "source_no": int(no), "block": block})

    return spark.range(shards).mapInPandas(draw, "shard long, source_no int, block long")


def lay_out(sized: DataFrame, rows_in_bucket: int = 2_000) -> DataFrame:
    """Add ``start``, the number of the source's words before the document.

    Documents are ordered by a hash of their ids. Sums run within buckets of bounded size first
    and then over the buckets' totals, so that a large source isn't one task's work.
    """
    buckets = max(1, sized.count() // rows_in_bucket)
    placed = sized.withColumn("_order", F.xxhash64("doc_id", "size")).withColumn(
        "_bucket", F.pmod("_order", F.lit(buckets)))
    totals = placed.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_sum"))
    offsets = totals.withColumn("_before", F.sum("_sum").over(
        Window.partitionBy("source_no").orderBy("_bucket")) - F.col("_sum")).drop("_sum")
    inside = Window.partitionBy("source_no", "_bucket").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("_within", F.sum("size").over(inside) - F.col("size"))
            .join(offsets, ["source_no", "_bucket"])
            .withColumn("start", F.col("_before") + F.col("_within"))
            .drop("_order", "_bucket", "_before", "_within"))


def block_uses(laid: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """For each document with words (source_no, start): ``taken`` words, and ``uses``, how often
    the mix takes each of the blocks that the document lies in, in order."""
    uses = slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("n"))
    end = F.col("start") + F.col("size")
    pieces = laid.where("size > 0").select(
        "source_no", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words),
                             F.floor((end - 1) / block_words))).alias("block"))
    words = (F.least("end", (F.col("block") + 1) * block_words)
             - F.greatest("start", F.col("block") * block_words))
    return (pieces.join(uses, ["source_no", "block"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .groupBy("source_no", "start")
            .agg(F.sum(words * F.col("n")).alias("taken"),
                 F.transform(F.array_sort(F.collect_list(F.struct("block", "n"))),
                             lambda x: x["n"].cast("int")).alias("uses")))


def with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of the text."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """``docs`` with size, source_size, target, start, taken and uses.

    ``docs`` holds doc_id, source and either text or size; text is only carried along if given.
    ``size`` counts the words of the text (0 if null). ``taken`` says how many words of the
    document the mix holds, repeats counted, and is never above ``most_uses`` times its size.
    A null source is a source of its own. Repeated rows and ids count as documents of their
    own. Reruns over the same rows give the same mix. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = docs if "size" in docs.columns else with_size(docs)
    sources = source_targets(sized, settings)
    table = spark.createDataFrame(
        [(s["source_no"], s["source"], s["source_size"], s["target"]) for s in sources],
        "source_no int, _source string, source_size long, target double")
    numbered = sized.join(table, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    laid = stage_table(lay_out(numbered), "documents_in_order")
    slots = stage_table(draw_slots(spark, sources, settings), "slots")
    uses = block_uses(laid, slots, settings.block_words)
    return (laid.withColumn("_at", F.when(F.col("size") > 0, F.col("start")))
            .join(uses.withColumnRenamed("start", "_at"), ["source_no", "_at"], "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")).drop("_at", "source_no"))


def words_taken(text: str, start: int, uses: list[int], copy: int, block_words: int) -> str:
    """The parts of a text that lie in blocks used at least ``copy`` times."""
    if min(uses) >= copy:
        return text
    begins = [m.start() for m in re.finditer(WORD, text)] + [len(text)]
    first, parts = start // block_words, []
    for i, n in enumerate(uses):
        if n >= copy:
            low = max((first + i) * block_words - start, 0)
            high = min((first + i + 1) * block_words - start, len(begins) - 1)
            parts.append(text[0 if low == 0 else begins[low]:begins[high]])
    return "".join(parts)


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix as documents: a row for each document and time that the mix takes it, with the
    words taken that time. Documents without words aren't part of a mix of words."""
    taken = mix(with_size(docs.select(*DOCUMENT_COLUMNS)), settings).where("taken > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.array_max("uses"))))
    block_words = settings.block_words

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [words_taken(*row, block_words) for row in
                             zip(frame["text"], frame["start"], frame["uses"], frame["copy"], strict=True)]
            yield frame[DOCUMENT_COLUMNS]

    return (taken.select(*DOCUMENT_COLUMNS, "start", "uses", "copy")
            .mapInPandas(cut, docs.select(*DOCUMENT_COLUMNS).schema)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document its words, its source's words and target, and the words in the mix."""
    sized = with_size(read_documents(spark, base_dir, "doc_id", "source", "text")).drop("text")
    return mix(sized).select(
        "doc_id", "size", "source_size", "target", "taken")
