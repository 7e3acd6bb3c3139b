"""Score documents with a log-bilinear neural language model.

The model predicts a token from the one before it. Every frequent token that was seen twice or more
has two vectors of its own, one for what follows it and one for what it follows. The softmax has two
levels: first the token's class, then the token within it. Classes of tokens with like neighbours
are found from the same counts. All other tokens share one entry, in which a token's probability
follows its count. Vectors are trained by noise-contrastive estimation on the counts of all
neighbouring tokens in all training documents, so the whole corpus is learned from.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.common import (
    count_texts,
    is_held_out,
    is_training,
    map_texts,
    read_documents,
    stage_table,
    text_slices,
)

END = b""  # the token after a text's last word; words are never empty


def tokens_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end."""
    return [*text.lower().split(), END]


@dataclass
class TokenPairs:
    """Vectors of all tokens; the last stands for those without their own."""
    after_class: np.ndarray   # by token: the class that its followers within a class depend on
    own_class: np.ndarray     # by token: the class it is predicted in
    context: np.ndarray       # by token, times ``classes``: which class follows
    classes: np.ndarray
    token: np.ndarray         # by token, times ``contexts``: which token of the class follows
    contexts: np.ndarray
    context_norm: np.ndarray  # by token
    token_norm: np.ndarray    # by class before and class of the token

    def logs(self, before: np.ndarray, after: np.ndarray, limit: int = 50_000) -> np.ndarray:
        """log10 probability of each token after the one before it."""
        found = np.empty(len(after))
        for at in range(0, len(after), limit):
            b, a = before[at:at + limit], after[at:at + limit]
            k, c = self.after_class[b], self.own_class[a]
            found[at:at + limit] = (np.einsum("ij,ij->i", self.context[b], self.classes[c]) - self.context_norm[b]
                                    + np.einsum("ij,ij->i", self.token[a], self.contexts[k]) - self.token_norm[k, c])
        return found / np.log(10)


@dataclass
class LanguageModel:
    numbers: dict[bytes, int]   # of frequent tokens, by falling count; END is 0
    log_counts: np.ndarray      # log10(count + 1) by number, 0 at the end for tokens without one
    pairs: TokenPairs
    tokens: int                 # in the training documents
    distinct: int
    other_total: int            # count + 1 over the tokens without vectors, and 1 for unseen ones

    def entries(self, numbers: np.ndarray) -> np.ndarray:
        other = len(self.pairs.own_class) - 1
        return np.where((numbers < 0) | (numbers > other), other, numbers)


def token_pairs(docs: DataFrame, numbers: dict[bytes, int], own: int) -> DataFrame:
    """(before, after, n): how often each token follows each other one (the end stands before the
    first token). Tokens from number ``own`` on are one."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(texts: list[bytes]) -> dict[str, np.ndarray]:
        find = shared.value.get
        found = np.minimum([0] + [find(w, own) for t in texts for w in tokens_of(t)], own)
        pairs, n = np.unique(found[:-1] * (own + 1) + found[1:], return_counts=True)
        return {"before": (pairs // (own + 1)).astype(np.int32), "after": (pairs % (own + 1)).astype(np.int32), "n": n}

    found = stage_table(summed(count_texts(docs, "before int, after int, n long", count, binary=True)), "token_pairs")
    shared.unpersist()
    return found


def summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("before", "after").agg(F.sum("n").alias("n"))


def in_classes(pairs: DataFrame, side: str, classes: np.ndarray) -> DataFrame:
    """``pairs`` with the tokens of one side replaced by their classes, and summed."""
    table = pa.table({side: np.arange(len(classes), dtype=np.int32), "_class": classes.astype(np.int32)})
    return summed(pairs.join(F.broadcast(pairs.sparkSession.createDataFrame(table)), side).withColumn(side, F.col("_class")))


def by_token(pairs: DataFrame, side: str, tokens: int, classes: int, width: int,
             function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``width`` numbers for each token of ``side``, made from its counts with the other side's classes.

    ``function`` gets some tokens and a row of counts for each. Tokens without pairs get zeros.
    """
    other = "after" if side == "before" else "before"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                own, found = batch.column(0)[at:at + 1024], batch.column(1)[at:at + 1024]
                counts, cells = np.zeros((len(own), classes), dtype=np.float32), found.flatten()
                rows = np.repeat(np.arange(len(own)), pc.list_value_length(found).to_numpy())
                counts[rows, cells.field(other).to_numpy()] = cells.field("n").to_numpy()
                made = function(own.to_numpy(), counts).astype(np.float32)
                yield pa.RecordBatch.from_arrays([own, pa.array([r.tobytes() for r in made], pa.binary())], ["token", "made"])

    found = (pairs.groupBy(side).agg(F.collect_list(F.struct(other, "n")).alias("found"))
             .mapInArrow(run, "token int, made binary").toArrow())
    made = np.zeros((tokens, width), dtype=np.float32)
    for batch in found.to_batches():
        made[batch.column(0).to_numpy()] = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, width)
    return made


def table_of(pairs: DataFrame, rows: int, columns: int) -> np.ndarray:
    found, counts = pairs.toArrow(), np.zeros((rows, columns))
    counts[found["before"].to_numpy(), found["after"].to_numpy()] = found["n"].to_numpy()
    return counts


def split(points: np.ndarray, weights: np.ndarray, classes: int) -> np.ndarray:
    """The class of each point: the class that varies most is halved at its mean until there are enough."""
    found, last = np.zeros(len(points), dtype=np.int32), 0
    weights = weights.astype(np.float32)

    def cell(number: int, members: np.ndarray) -> tuple:
        own, weight = points[members], weights[members]
        own -= weight @ own / weight.sum()
        values, axes = np.linalg.eigh((own * weight[:, None]).T @ own)
        return -values[-1], number, members, own @ axes[:, -1] > 0

    cells = [cell(0, np.arange(len(points)))]
    while last < classes - 1 and cells:
        _, number, members, upper = heapq.heappop(cells)
        if upper.any() and not upper.all():
            last += 1
            found[members[upper]] = last
            heapq.heappush(cells, cell(number, members[~upper]))
            heapq.heappush(cells, cell(last, members[upper]))
    return found


def like_neighbours(pairs: DataFrame, n: np.ndarray, classes: int, size: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Classes of tokens with like followers, and of tokens that follow like ones.

    Neighbours are compared by how far the most frequent tokens stand near them more often than chance.
    """
    after, before = (summed(pairs.withColumn(side, F.least(side, F.lit(classes - 1)))).persist() for side in ("after", "before"))
    counts = table_of(summed(after.withColumn("before", F.least("before", F.lit(classes - 1)))), classes, classes)
    total, found = max(counts.sum(), 1), []
    left, right = ((counts.sum(axis=i) + 0.5) / (total + 0.5 * classes) for i in (1, 0))
    axes = np.linalg.svd((counts / total - np.outer(left, right)) / np.sqrt(np.outer(left, right)))
    for side, table, plain, turn in (("before", after, right, axes[2][:size].T), ("after", before, left, axes[0][:, :size])):
        turn = turn / np.sqrt(plain)[:, None]

        def place(_: np.ndarray, own: np.ndarray, plain: np.ndarray = plain, turn: np.ndarray = turn) -> np.ndarray:
            seen = own.sum(axis=1, keepdims=True)
            return (own - seen * plain) @ turn / (seen + 10)

        found.append(split(by_token(table, side, len(n), classes, turn.shape[1], place), n + 0.5, classes))
        table.unpersist()
    return found[0], found[1]


def train(counts: np.ndarray, size: int = 24, noise: float = 10.0, steps: int = 250,
          rate: float = 0.03, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(contexts, tokens, bias) from pair counts: a log-bilinear model trained against ``noise``
    samples from the tokens' overall distribution for each real one.

    As pairs are counted, each step takes the expectation over all of them and over all noise.
    """
    classes, total = len(counts), counts.sum()
    random = np.random.default_rng(seed)
    plain = (counts.sum(axis=0) + 0.5) / (total + 0.5 * classes)
    if not total:
        return np.zeros((classes, size)), np.zeros((classes, size)), np.log(plain)
    real = counts / total
    false = noise * real.sum(axis=1, keepdims=True) * plain
    weights = {"context": random.normal(0, 0.1, (classes, size)), "turn": np.eye(size),
               "token": random.normal(0, 0.1, (classes, size)), "bias": np.log(plain)}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        turned = weights["context"] @ weights["turn"]
        odds = turned @ weights["token"].T + weights["bias"] - np.log(noise * plain)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        error = real * (1 - chance) - false * chance
        back = error @ weights["token"]
        slopes = {"context": back @ weights["turn"].T, "turn": weights["context"].T @ back,
                  "token": error.T @ turned, "bias": error.sum(axis=0)}
        for k, slope in slopes.items():
            mean[k] += 0.1 * (slope - mean[k])
            spread[k] += 0.01 * (slope**2 - spread[k])
            weights[k] += (rate * mean[k] / (1 - 0.9**step)
                           / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7))
    return weights["context"] @ weights["turn"], weights["token"], weights["bias"]


def own_vectors(real: np.ndarray, false: np.ndarray, basis: np.ndarray, offset: np.ndarray,
                prior: float = 4.0, steps: int = 8) -> np.ndarray:
    """For each row the vector whose products with ``basis``, added to ``offset``, best tell the
    ``real`` counts from ``false`` ones (Newton's method). ``prior`` holds rows with few counts near zero."""
    size = basis.shape[1]
    squares = (basis[:, :, None] * basis[:, None, :]).reshape(len(basis), -1)
    found, moving = np.zeros((len(real), size), dtype=np.float32), np.arange(len(real))
    for _ in range(steps):
        true, noise, own = real[moving], false[moving], found[moving]
        chance = 1 / (1 + np.exp(-np.clip(own @ basis.T + offset[moving], -30, 30)))
        slope = (true * (1 - chance) - noise * chance) @ basis - prior * own
        bend = ((true + noise) * chance * (1 - chance)) @ squares
        step = np.linalg.solve(bend.reshape(-1, size, size) + prior * np.eye(size), slope[:, :, None].astype(float))[:, :, 0]
        length = np.linalg.norm(step, axis=1)
        found[moving] += (step / np.maximum(1, length)[:, None]).astype(np.float32)
        moving = moving[length > 0.01]
    return found


def log_total(scores: np.ndarray) -> np.ndarray:
    top = scores.max(axis=1)
    return top + np.log(np.exp(scores - top[:, None]).sum(axis=1))


def fit_pairs(pairs: DataFrame, n: np.ndarray, classes: int, noise: float = 10.0) -> TokenPairs:
    """Vectors of the tokens with counts ``n``. Spark's tasks fit each token's own ones from its
    counts with all classes; only these and tables of classes reach the driver."""
    classes = min(classes, len(n))
    after_class, own_class = like_neighbours(pairs, n, classes)
    followers, leaders = in_classes(pairs, "after", own_class), in_classes(pairs, "before", after_class)
    counts = table_of(in_classes(leaders, "after", own_class), classes, classes)
    contexts, tokens, bias = (x.astype(np.float32) for x in train(counts, noise=noise))
    plain = ((counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * classes)).astype(np.float32)
    share = (n + 0.5) / np.bincount(own_class, n + 0.5, classes)[own_class]
    wide = np.hstack([contexts, np.ones((classes, 1), dtype=np.float32)])
    between = counts.astype(np.float32)

    def follow(own: np.ndarray, real: np.ndarray) -> np.ndarray:
        start = contexts[after_class[own]] @ tokens.T + bias - np.log(noise * plain)
        found = own_vectors(real, noise * real.sum(axis=1, keepdims=True) * plain, tokens, start)
        return wide[after_class[own]] + np.pad(found, ((0, 0), (0, 1)))

    def lead(own: np.ndarray, real: np.ndarray) -> np.ndarray:
        false = noise * between[:, own_class[own]].T * share[own, None].astype(np.float32)
        return own_vectors(real, false, wide, np.full_like(real, -np.log(noise)))

    size = wide.shape[1]
    context = by_token(followers, "before", len(n), classes, size, follow)
    unseen = np.flatnonzero(context[:, -1] == 0)
    context[unseen] = wide[after_class[unseen]]
    token = by_token(leaders, "after", len(n), classes, size, lead)
    token[:, -1] += np.log(share)
    tokens = np.hstack([tokens, bias[:, None]])
    norm = np.concatenate([log_total(context[i:i + 1000] @ tokens.T) for i in range(0, len(n), 1000)])
    inside, order = np.zeros((classes, classes)), np.argsort(own_class)
    for part in (order[i:i + 1000] for i in range(0, len(n), 1000)):
        found, first = np.unique(own_class[part], return_index=True)
        inside[:, found] += np.add.reduceat(np.exp((wide @ token[part].T).astype(float)), first, axis=1)
    return TokenPairs(after_class, own_class, context, tokens, token, wide, norm, np.log(np.maximum(inside, 1e-300)))


def fit(docs: DataFrame, classes: int = 512, frequent: int = 200_000) -> tuple[LanguageModel, DataFrame]:
    """The model, and the counts (token, n) of all tokens of ``docs``.

    ``frequent`` tokens are sent to all tasks; the counts of the others stay in the table.
    """
    def count(texts: list[bytes]) -> dict[str, list]:
        n = Counter()
        for text in texts:
            n.update(tokens_of(text))
        return {"token": list(n), "n": list(n.values())}

    counts = stage_table(count_texts(docs, "token binary, n long", count, binary=True)
                         .groupBy("token").agg(F.sum("n").alias("n")), "token_counts")
    distinct, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.where(F.length("token") > 0).orderBy(F.desc("n"), "token").limit(frequent).toArrow()
    ends = counts.where(F.length("token") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n = np.append(ends, top["n"].to_numpy()).astype(np.int64)
    numbers = {END: 0} | {w: i for i, w in enumerate(top["token"].to_pylist(), 1)}
    own = n[:1 + int((n[1:] > 1).sum())]
    others = tokens - int(own.sum())
    pairs = fit_pairs(token_pairs(docs, numbers, len(own)), np.append(own, others), classes)
    return LanguageModel(numbers, np.append(np.log10(n + 1.0), 0.0), pairs, tokens, distinct,
                         others + distinct - int((own > 0).sum()) + 1), counts


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``docs`` without text, with n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of single
    tokens with add-one smoothing, and ``n_known`` counts tokens seen in training. A null text
    is an empty one: only its end is a token. Other columns and repeated rows pass through.
    Rare tokens are looked up by a join with ``counts``, all others in the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_tokens", "n_frequent", "n_other", "own_logs", "other_logs", "pair_score", "rare"]

    def measure(texts: list[bytes]) -> dict[str, list]:
        own, rows = shared.value, []
        find, last = own.numbers.get, len(own.pairs.own_class) - 1
        for text in texts:
            words = tokens_of(text)
            numbers = np.array([find(w, -1) for w in words])
            entries, logs = own.entries(numbers), own.log_counts[numbers]
            inside = entries < last
            rare = [words[i] for i in np.flatnonzero(numbers < 0).tolist()]
            known = int((logs > 0).sum())
            before = np.concatenate([[0], entries[:-1]])
            rows.append((len(words), known, int((~inside).sum()), float(logs[inside].sum()),
                         float(logs[~inside].sum()), float(own.pairs.logs(before, entries).sum()), rare))
        return dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))

    measured = stage_table(map_texts(
        docs.withColumn("_row", F.monotonically_increasing_id()),
        "n_tokens long, n_frequent long, n_other long, own_logs double, other_logs double, "
        "pair_score double, rare array<binary>", measure, binary=True), "measured_documents")
    rare = (measured.select("_row", F.explode("rare").alias("token")).join(counts, "token")
            .groupBy("_row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    n_rare, rare_logs = F.coalesce("n_rare", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    others = F.col("other_logs") + rare_logs
    return (measured.drop("rare").join(rare, "_row", "left").withColumns({
        "n_known": F.col("n_frequent") + n_rare,
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": F.col("own_logs") + others
        - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1)),
        "score": F.col("pair_score") + others - F.col("n_other") * float(np.log10(model.other_total)),
    }).drop("_row", "n_frequent", "n_other", "own_logs", "other_logs", "pair_score", "n_rare", "rare_logs"))


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score all of ``docs`` by a model of those for which ``training`` holds."""
    model, counts = fit(docs.where(training))
    return score(docs, model, counts)


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of each document, learned from those that aren't held out."""
    doc_id = F.col("doc_id")
    scored = score_documents(read_documents(spark, base_dir, "doc_id", "text"), is_training(doc_id, 7, 2))
    return scored.select(doc_id, is_held_out(doc_id, 7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
