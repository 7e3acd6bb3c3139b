"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwise.llm import (
    bpe,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    near_dedup,
    pii,
    quality,
    toxicity,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, stem: str = "") -> str:
    draw = random.Random(seed)
    return " ".join(stem + "".join(draw.choices("aeiklmnorst", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls in every column, an empty text, repeated rows and a long text."""
    base = words(1, 200)
    texts = [base, base.upper(), base.replace(base.split()[90], "changed", 1), words(2, 150), words(3, 4),
             "", None, "é" + words(4, 9000), "ÀB", "àb", words(2, 150)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id " + words(5, 30), "en", "s1", 1)], DOCS).cache()


def test_exact_copies(docs):
    found = {(r["doc_id"], r["text_n"]): r for r in exact_dedup.find_copies(docs).withColumn(
        "text_n", F.lit(0)).collect()}
    assert found[0, 0]["keep_id"] == 1 and found[0, 0]["group_size"] == 2 and not found[0, 0]["kept"]
    assert found[5, 0]["keep_id"] == 6  # null counts as empty
    assert found[8, 0]["keep_id"] == 8  # only A-Z are lower-cased
    assert found[3, 0]["keep_id"] == 10 and found[3, 0]["group_size"] == 3
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 9


def test_exact_copies_with_colliding_digests(docs):
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    weak = exact_dedup.find_copies(docs, lambda text: F.length(text) % 2)
    assert sorted(map(str, weak.select(columns).collect())) == sorted(
        map(str, exact_dedup.find_copies(docs).select(columns).collect()))


def test_near_copies(docs):
    found = {r["doc_id"]: r for r in near_dedup.find_groups(docs).collect()}
    assert {found[i]["group_id"] for i in (0, 1, 2)} == {0}
    assert found[3]["group_id"] == found[10]["group_id"] == 3
    assert found[4]["group_size"] == found[7]["group_size"] == 1
    assert near_dedup.drop_near_copies(docs).columns == docs.columns


def test_buckets_are_not_broadcast(spark):
    """Buckets grow with the corpus, so they meet their texts by a shuffle even where few are expected."""
    texts = spark.createDataFrame([(f"n{i}", words(40, 60)) for i in range(4)], "node string, text string")
    members = spark.createDataFrame([(1, f"n{i}", f"n{i}") for i in range(4)], "bucket long, node string, root string")
    weights = spark.sparkContext.broadcast(near_dedup.word_weights(texts))
    links = near_dedup.compare_within(members, texts, weights, 0.8)
    assert len(links.collect()) == 3
    assert "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_copies_equal_brute_force(spark):
    """Variants of one made-up text that are alike only in part, and others that share a passage with it."""
    draw, base, passage = random.Random(8), words(20, 120).split(), words(21, 60)
    texts = [f"{passage} {words(1000 + i, 15)}" for i in range(150)]
    for i in range(250):
        own = list(base)
        for at in draw.sample(range(len(own)), draw.randint(1, 5)):
            own[at] = f"new{i}x{at}"
        texts.append(" ".join(own))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = near_dedup.word_weights(rows)
    sets, group = [weights.shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_dedup.similarity(sets[i], sets[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    found = {r["doc_id"]: r["group_id"] for r in near_dedup.find_groups(rows).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_weighted_samples_follow_similarity():
    draw = np.random.default_rng(4)
    equal = []
    for _ in range(200):
        one = np.unique(draw.integers(0, 2**63, 300, dtype=np.uint64))
        other = np.unique(np.concatenate([one[:266], draw.integers(0, 2**63, 34, dtype=np.uint64)]))
        both = near_dedup.similarity((one, np.ones(len(one))), (other, np.ones(len(other))))
        keys = [near_dedup.band_keys(x, np.full(len(x), 2, np.float32)) for x in (one, other)]
        equal.append((keys[0] == keys[1]).mean() - both**near_dedup.ROWS)
    assert abs(np.mean(equal)) < 0.05


def test_mix_keeps_targets_and_limits(docs):
    settings = mixing.MixSettings(block_words=8)
    rows = mixing.mix(docs.select("doc_id", "source", "text"), settings).drop("text").collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 16
    mixed = mixing.mixed_documents(docs, settings)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(r["taken"] for r in rows)


def test_targets_and_permutations():
    assert mixing.target_words([10, 100, 100], [3, 1, 1], 3) == [30, 90, 90]
    assert mixing.target_words([0, 0], [1, 2], 3) == [0, 0]
    for size in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 5)) == list(range(size))


def test_bpe_equals_the_library():
    encoder = bpe.ChunkEncoder(bpe.read_vocabulary(), most_words=50, most_chars=500)
    draw = random.Random(5)
    pieces = ["a", "the", " ", "  ", "\n\n", "\t", "'s", "é", "中", "\xa0", "<|endoftext|>", "12", ".", "\x1c", "x" * 60, "\r\n"]
    for text in ["", *("".join(draw.choices(pieces, k=draw.randint(1, 150))) for _ in range(500))]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == (",".join(map(str, ids)),
                                        encoder.tokenizer.decode(ids, skip_special_tokens=False))


def test_certain_personal_data_by_plain_patterns():
    judge = pii.fitted_judge()
    draw = random.Random(2)
    pieces = ["@", "a", "b.c", ".", "com", "_", "-", "+", "1", "22", " ", "(", ")", "x@y.z", "10.0.0.1", "+1 (559) 555-3817"]
    for text in ("".join(draw.choices(pieces, k=20)) for _ in range(3000)):
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[:2] for s in pii.certain_spans(text) if s[2] == 0] == mails
    assert judge.accepted("call me at (559) 555-3817 please", []) == [(11, 25, 3)]
    assert judge.accepted("version 2024-05-06 1234", []) == []


@pytest.mark.parametrize(("text", "kind"), [
    *((t, 3) for t in ("01 23 45 67 89", "030 12345678", "0171 2345678", "089/123456", "5595553817", "(559) 555-3817")),
    *((t, 1) for t in ("fe80::1", "2001:db8::1", "2001:db8:85a3::8a2e:370:7334", "2001:db8:1:2:3:4:5:6"))])
def test_common_formats_of_personal_data(text, kind):
    """The numbers and addresses are made up."""
    before = "please call " if kind == 3 else "login from "
    assert pii.fitted_judge().accepted(f"{before}{text} today", []) == [(len(before), len(before) + len(text), kind)]


@pytest.mark.parametrize("text", ["order 5595553817", "from 2010-2015", "date 2024-05-06", "total 1.234.567", "at 12:34:56", "face::bed"])
def test_look_alikes_are_no_personal_data(text):
    assert pii.fitted_judge().accepted(f"the {text} was", []) == []


def test_maximal_segments():
    def slow(scores, low, high):
        sums = [(sum(scores[i:j]), -i, -j) for i in range(low, high) for j in range(i + 1, high + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        _, i, j = max(sums)
        return [*slow(scores, low, -i), (-i, -j), *slow(scores, -j, high)]

    draw = random.Random(3)
    for _ in range(300):
        scores = [draw.uniform(-3, 2) for _ in range(draw.randint(0, 12))]
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == slow(scores, 0, len(scores))


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-3, 3, 6).astype(float).tolist()) for i in range(120)]
    odd = [(500, None), (501, [float("nan")] * 6), (502, [None] * 6), (None, [1.0] * 6), rows[0]]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5, 30, 2).collect()
    want = [(q, k, i, s) for q, x in rows if q % 50 == 0 for k, (s, i) in enumerate(
        sorted(((int(np.dot(x, y) * 65536), i) for i, y in rows if i != q), key=lambda p: (-p[0], p[1]))[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    languages = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert languages.agg(F.avg(F.expr("double(lang = lang_pred)"))).first()[0] > 0.97
    for scored, label in ((quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")):
        right = scored(spark, folder).where("held_out").join(labels, "doc_id")
        assert right.agg(F.avg(F.expr(f"double({label} = predicted)"))).first()[0] > 0.95
    better = language_model.document_probabilities(spark, folder).where("held_out")
    assert better.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_rare_words_have_vectors_of_their_own(spark):
    """Each of 1,500 equally rare words is always followed by the same one of two marks."""
    draw = random.Random(4)
    names = [f"w{i}" for i in range(1500)]
    texts = [" ".join(f"{names[i]} {'even' if i % 2 == 0 else 'odd'}" for i in draw.sample(range(1500), 1500)) for _ in range(12)]
    table = spark.createDataFrame([(i, t, "en", "s1", 1) for i, t in enumerate(texts)], DOCS)
    model, _ = language_model.fit(table)
    number = lambda *found: np.array([model.numbers[w.encode()] for w in found])
    right = model.pairs.logs(number(*names), number(*(["even", "odd"] * 750)))
    assert np.mean(right > np.log10(0.8)) > 0.95
    entries = np.arange(len(model.pairs.own_class))
    for before in (0, *number("w3", "odd")):
        assert abs(np.sum(10 ** model.pairs.logs(np.full_like(entries, before), entries)) - 1) < 1e-3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    for made in (exact_dedup.drop_copies(empty), near_dedup.drop_near_copies(empty), mixing.mixed_documents(empty),
                 language_id.known_language_documents(empty), bpe.encode_documents(empty),
                 language_model.score_documents(empty, F.lit(True))):
        assert made.count() == 0


def test_many_addresses_in_one_text_take_little_time():
    """The addresses are made up. What the trees add overlaps nothing else."""
    text = " ".join(f"10.0.{i % 250}.{i % 199} call (030) {12345678 + i};" for i in range(8000))
    certain, start = pii.certain_spans(text), time.perf_counter()
    added = sorted(pii.fitted_judge().accepted(text, certain))
    assert time.perf_counter() - start < 30
    assert len(added) > 4000 and all(a[1] <= b[0] for a, b in zip(added, added[1:]))
    assert not {i for a, b, _ in added for i in range(a, b)} & {i for a, b, _ in certain for i in range(a, b)}
