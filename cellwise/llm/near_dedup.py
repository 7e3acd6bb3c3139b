"""Near duplicates: groups of documents whose texts are alike, by weighted min-hashing.

A text is a weighted set of shingles (five words in a row); a shingle weighs its count times the
mean inverse document frequency of its words. Improved consistent weighted sampling draws samples
that two sets share with a probability of their weighted Jaccard similarity. Texts that agree in
all samples of a band meet in a bucket, where each is compared with one representative. Where some
differ from it, the bucket's texts are compared with each other if they share one of their rare shingles.
Pairs count only if their exact similarity reaches the threshold, and groups are the connected
components. Equal texts are one node throughout, whatever the number of their copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.common import count_texts, map_texts, read_documents, stage_table

WORDS, BANDS, ROWS = 5, 16, 4
SAMPLES = BANDS * ROWS
IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_random = np.random.default_rng(20)
POWERS = _random.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)
PLACES = _random.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
DRAWS = _random.integers(1, 2**63, SAMPLES, dtype=np.uint64)[:, None] | np.uint64(1)
#: Quantiles of the gamma distribution with shape 2, at 2**12 even steps.
_grid = np.linspace(0, 40, 400_000)
GAMMA = np.interp((np.arange(2**12) + 0.5) / 2**12, 1 - (1 + _grid) * np.exp(-_grid), _grid).astype(np.float32)
LOG_GAMMA, INVERSE = np.log(GAMMA), 1 / GAMMA
SHIFTS = np.arange(2**8, dtype=np.float32) / 2**8


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the text's words: runs of letters and digits, lower-cased."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = IS_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return mixed(np.add.reduceat((data[inside] + np.uint64(1)) * POWERS[place & 1023], first))


@dataclass
class WordWeights:
    """Inverse document frequencies of words, by their slots."""

    levels: np.ndarray
    weights: np.ndarray  # by level

    def of(self, words: np.ndarray) -> np.ndarray:
        return self.weights[self.levels[words % np.uint64(len(self.levels))]]

    def shingles(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct shingles in order, and their weights. A text of fewer than five
        words has one shingle, one without words has none."""
        words = word_hashes(text)
        n = max(len(words) - WORDS + 1, min(len(words), 1))
        size = min(len(words), WORDS)
        if not n:
            return words, np.empty(0, dtype=np.float32)
        weights = self.of(words)
        found = mixed(sum(words[i:i + n] * PLACES[i] for i in range(size)))
        mean = sum(weights[i:i + n] for i in range(size)) / np.float32(size)
        found, first, counts = np.unique(found, return_index=True, return_counts=True)
        return found, (mean[first] * counts).astype(np.float32)


def slot_levels(texts: DataFrame, hashes: Callable[[str], np.ndarray], slots: int = 2**22) -> np.ndarray:
    """In how many texts each slot's hashes occur, as a level: 0 for none or one, then
    eight levels for each doubling.

    Hashes are dealt over ``slots`` of one byte each, which the tasks fill in. All hashes are counted,
    and what reaches the driver has the same size for any corpus.
    """
    def count(values: list[str]) -> dict[str, np.ndarray]:
        found = np.concatenate([np.unique(hashes(t)) for t in values]) % np.uint64(slots)
        slot, n = np.unique(found, return_counts=True)
        return {"slot": slot.astype(np.int32), "n": n}

    block = 2**16

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for found in batch["found"]:
                levels, own = np.zeros(block, dtype=np.uint8), found.values
                levels[own.field("slot").to_numpy() % block] = np.ceil(8 * np.log2(own.field("n").to_numpy()))
                packed.append(levels.tobytes())
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array(packed, pa.binary())], ["block", "levels"])

    counts = count_texts(texts, "slot int, n long", count).groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
    blocks = counts.groupBy(F.floor(F.col("slot") / block).alias("block")).agg(F.collect_list(F.struct("slot", "n")).alias("found"))
    levels = np.zeros(slots, dtype=np.uint8)
    for row in blocks.mapInArrow(pack, "block long, levels binary").collect():
        levels[row["block"] * block:(row["block"] + 1) * block] = np.frombuffer(row["levels"], dtype=np.uint8)
    return levels


def word_weights(docs: DataFrame) -> WordWeights:
    """Weights from the number of documents that hold each word, counted over all documents."""
    return WordWeights(slot_levels(docs, word_hashes), np.log1p(docs.count() / 2 ** (np.arange(256) / 8)).astype(np.float32))


def looked_up(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``table[places]``. All places exist, and numpy is twice as fast if it needn't report others."""
    return table.take(places, mode="clip")


def band_keys(shingles: np.ndarray, weights: np.ndarray, step: int = 512) -> np.ndarray:
    """One hash for each band of consistent weighted samples; none for an empty set.

    A product of the shingle and a sample's factor gives the three random numbers that the
    shingle has for the sample: 12 bits each choose the gamma variates, 8 the uniform one.
    """
    if not len(shingles):
        return np.empty(0, dtype=np.int64)
    best = np.full(SAMPLES, np.inf, dtype=np.float32)
    chosen = np.zeros(SAMPLES, dtype=np.uint64)
    each = np.arange(SAMPLES)
    log_weights = np.log(weights)
    for at in range(0, len(shingles), step):
        own = shingles[at:at + step]
        bits = ((own * DRAWS) >> np.uint64(32)).view(np.int64)
        r = bits >> 20
        shift = looked_up(SHIFTS, bits & 0xFF)
        level = np.floor(log_weights[at:at + step] * looked_up(INVERSE, r) + shift)
        value = looked_up(LOG_GAMMA, (bits >> 8) & 0xFFF) - looked_up(GAMMA, r) * (level - shift + 1)
        least = value.argmin(axis=1)
        found = value[each, least]
        sample = mixed(own[least] + level[each, least].astype(np.int64).astype(np.uint64) * POWERS[0])
        chosen = np.where(found < best, sample, chosen)
        best = np.minimum(found, best)
    return mixed((chosen.reshape(BANDS, ROWS) * POWERS[1:ROWS + 1]).sum(axis=1)).view(np.int64)


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted sets; 1 if both are empty."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(one[1][i], other[1][j]).sum())
    total = float(one[1].sum()) + float(other[1].sum()) - shared
    return shared / total if total else 1.0


def joined(one: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join of two tables that grow with the corpus.

    Spark judges stored tables by the size of their files, where repeated digests take little room. It
    would broadcast tables many times as large, which pass through the driver's memory.
    """
    return one.join(other.hint("merge"), on, how)


def compare(pairs: DataFrame, texts: DataFrame, weights, rep_rows: int = 500) -> DataFrame:
    """``pairs`` (node, rep) with their exact similarity. A representative of many nodes is
    copied, once for each ``rep_rows`` of them, so that its pairs are spread over tasks."""
    copies = pairs.groupBy("rep").agg(F.ceil(F.count(F.lit(1)) / rep_rows).alias("copies"))
    sides = joined(joined(pairs, copies, "rep").withColumn("copy", F.pmod(F.xxhash64("node"), F.col("copies"))).drop("copies"),
                   texts.withColumnRenamed("text", "node_text"), "node")
    reps = (joined(copies, texts.select(F.col("node").alias("rep"), F.col("text").alias("rep_text")), "rep")
            .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = lru_cache(maxsize=8)(weights.value.shingles)
        for frame in frames:
            found = [similarity(own(a), own(b)) for a, b in
                     zip(frame["node_text"], frame["rep_text"], strict=True)]
            yield frame[["node", "rep"]].assign(similarity=found)

    return joined(sides, reps, ["rep", "copy"]).select("node", "rep", "node_text", "rep_text").mapInPandas(
        measure, "node string, rep string, similarity double")


def compare_within(members: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Links (node, rep) inside small buckets, whose nodes are all compared with each other unless
    they are connected already. Buckets with the same nodes are compared once."""
    def link(frame: pd.DataFrame) -> pd.DataFrame:
        nodes = frame["node"].tolist()
        found, own = zip(*(weights.value.shingles(t) for t in frame["text"]), strict=True)
        ends = np.cumsum([len(f) for f in found])
        starts = ends - [len(f) for f in found]
        distinct, place = np.unique(np.concatenate(found), return_inverse=True)
        own = np.concatenate(own).astype(float)
        sums = np.add.reduceat(own, starts)
        group, links = pd.factorize(frame["root"])[0], []
        for i in range(1, len(nodes)):
            if (group[:i] == group[i]).all():
                continue
            one = np.zeros(len(distinct))
            one[place[starts[i]:ends[i]]] = own[starts[i]:ends[i]]
            shared = np.add.reduceat(np.minimum(own[:starts[i]], one[place[:starts[i]]]), starts[:i])
            for j in np.flatnonzero(shared >= threshold * (sums[:i] + sums[i] - shared)):
                if group[i] != group[j]:
                    links.append((nodes[i], nodes[j]))
                    group[group == group[i]] = group[j]
        return pd.DataFrame(links, columns=["node", "rep"])

    buckets = (members.groupBy("bucket").agg(F.array_sort(F.collect_set(F.struct("node", "root"))).alias("nodes"))
               .select("nodes").distinct())
    return (joined(buckets.select(F.xxhash64("nodes").alias("same"), F.inline("nodes")), texts, "node")
            .groupBy("same").applyInPandas(link, "node string, rep string"))


def rare_shingle_buckets(texts: DataFrame, weights, threshold: float) -> DataFrame:
    """(bucket, node): texts whose similarity reaches ``threshold`` share a bucket.

    Shingles are put in one order, those in few texts first. Of two sets that reach the threshold,
    the lighter one has a shingle of the other among those that make up the first
    ``(1 - threshold) / (1 + threshold)`` of its weight, and the heavier one has it in its first
    ``1 - threshold``. Only these shingles are buckets, one for each class of similar weights, so
    a passage in many texts brings none together unless they hold little else. The number of texts
    is known for slots of shingles only: any order gives whole results.
    """
    table = texts.sparkSession.sparkContext.broadcast(slot_levels(texts, lambda t: weights.value.shingles(t)[0]))

    def first_shingles(text: str) -> tuple[np.ndarray, int, float]:
        found, own = weights.value.shingles(text)
        n, total = table.value[found % np.uint64(len(table.value))], own.sum(dtype=float)
        order = np.lexsort((found, n))
        before = (np.cumsum(own[order], dtype=float) - own[order]) / total - 1e-6
        order, before = order[n[order] > 0], before[n[order] > 0]
        leads = int((before <= (1 - threshold) / (1 + threshold)).sum())
        return found[order[before <= 1 - threshold]].view(np.int64), leads, total

    rows = map_texts(texts.select("node", "text"), "buckets array<long>, leads int, weight double", lambda values: dict(
        zip(("buckets", "leads", "weight"), zip(*map(first_shingles, values), strict=True), strict=True)))
    size = F.floor(F.log("weight") / -math.log(threshold))
    found = (rows.select("node", "weight", "leads", F.posexplode("buckets").alias("at", "shingle"))
             .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("below"))
             .select(F.xxhash64("shingle", size - F.col("below")).alias("bucket"), "node",
                     F.expr("below = 0 and at < leads").alias("lead")))
    led = found.groupBy("bucket").agg(F.max("lead").alias("led"), F.count(F.lit(1)).alias("n")).where("led and n > 1")
    return joined(found, led, "bucket", "left_semi").select("bucket", "node")


def unconnected(members: DataFrame, links: DataFrame | None, name: str) -> DataFrame:
    """``members`` of the buckets that ``links`` leave in several components, with ``root`` (the own
    component), ``main`` (the bucket's largest) and ``size`` (the bucket's nodes)."""
    members = members.drop("root", "main", "size")
    if links is not None:
        members = joined(members, components(links), "node", "left")
    members = members.withColumn("root", F.coalesce("root", "node") if links is not None else F.col("node"))
    buckets = (members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket")
               .agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.sum("n").alias("size"),
                    F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts"))
    return stage_table(joined(members, buckets, "bucket"), name)


def linked_nodes(members: DataFrame, texts: DataFrame, weights, threshold: float, small: int = 100) -> DataFrame:
    """Verified links (node, rep) of the nodes that share a bucket: ``members`` (bucket, node).

    Each bucket's nodes are compared with its smallest one, which settles large groups of copies.
    The nodes of buckets where some differ from it meet again in buckets of rare shingles, which are
    compared in full, ``small`` nodes at a time: large buckets are dealt out twice, each time anew.
    What then is still outside a bucket's largest component is compared with all of the bucket.
    A bucket whose nodes are connected needs no more comparisons.
    """
    reps = members.groupBy("bucket").agg(F.min("node").alias("rep"))
    members = stage_table(joined(members, reps, "bucket"), "bucket_reps")
    found = stage_table(compare(members.where("node != rep").select("node", "rep").distinct(), texts, weights), "compared")
    links = found.where(F.col("similarity") >= threshold).select("node", "rep")
    far = found.where(F.col("similarity") < threshold).select("rep").distinct()
    apart = joined(members, far, "rep", "left_semi").select("node").distinct()
    members = stage_table(rare_shingle_buckets(joined(texts, apart, "node", "left_semi"), weights, threshold), "rare_shingles")
    blocks = F.ceil(F.col("size") / small)
    for turn in range(2):
        members = unconnected(members, links, f"members_{turn}")
        part = F.pmod(F.xxhash64("node", F.lit(turn)), blocks)
        links = links.unionByName(stage_table(compare_within(
            members.select(F.xxhash64("bucket", part).alias("bucket"), "node", "root"), texts, weights, threshold), f"within_{turn}"))
        members = members.where(F.col("size") > small)
    members = unconnected(members, links, "members_2")
    outside = members.where("root != main")
    rows = outside.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / small).alias("rows"))
    row, column = (F.pmod(F.xxhash64("node", F.lit(i)), F.col(n)) for i, n in ((2, "rows"), (3, "columns")))
    both = joined(members, rows, "bucket").withColumn("columns", blocks)
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))
    pieces = both.select("bucket", "node", "root", each.alias("row"), column.alias("column")).unionByName(
        both.where("root != main").select("bucket", "node", "root", row.alias("row"), F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column")))
    return links.unionByName(stage_table(compare_within(
        pieces.select(F.xxhash64("bucket", "row", "column").alias("bucket"), "node", "root"), texts, weights, threshold), "within_2"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots, the smallest nodes of their components.

    In turns, each node hands the smallest node it knows to its smaller and then to its larger
    neighbours, until nothing changes. Only minima are aggregated, so a large component is no
    large group, and each turn's links are stored.
    """
    edges = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, turn = None, 0
    while True:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = joined(edges, least, "a").where("b != m").select(
            F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.toDF("a", "b")).distinct()
        small = stage_table(small, f"links_{turn}")
        both = small.unionByName(small.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        state = least.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "m").cast("decimal(38,0)"))).first()
        if state == before:
            return small.toDF("node", "root")
        edges = joined(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        before, turn = state, turn + 1


def find_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, node, group_id, group_size, kept) for every row of ``docs``.

    ``node`` is the text's digest, group_id the smallest doc_id in the group (null if all are
    null), and ``kept`` marks it. Null texts count as empty; texts without a word are only like
    equal ones. Repeated rows are members of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    weights = spark.sparkContext.broadcast(word_weights(docs))
    body = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", F.md5(body.cast("binary")).alias("node"), body.alias("text"))
    signed = stage_table(map_texts(marked, "bands array<long>", lambda texts: {
        "bands": [band_keys(*weights.value.shingles(t)) for t in texts]}), "signatures")
    members = signed.select("node", F.posexplode("bands").alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), "node").distinct()
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    members = stage_table(joined(members, shared.where("first < last"), "bucket", "left_semi"), "bucket_members")
    texts = stage_table(joined(marked.select("node", "text"), members.select("node").distinct(), "node", "left_semi")
                        .dropDuplicates(["node"]), "bucket_texts")
    roots = components(linked_nodes(members, texts, weights, threshold))
    grouped = joined(signed.select("doc_id", "node"), roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    groups = grouped.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return joined(grouped, groups, "root").drop("root").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id."""
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    kept = (find_groups(docs, threshold).where("kept")
            .select(F.col("node").alias("_node"), key.alias("_key")).distinct())
    own = docs.withColumns({"_node": F.md5(F.coalesce("text", F.lit("")).cast("binary")), "_key": key})
    return (joined(own, kept, ["_node", "_key"], "left_semi")
            .dropDuplicates(["_node", "_key"]).drop("_node", "_key"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document its group of near duplicates, the group's size, and whether it stays."""
    return find_groups(read_documents(spark, base_dir, "doc_id", "text")).drop("node")
