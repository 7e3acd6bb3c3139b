"""Words spelled alike against a search over all single edits. The words are made up for the tests."""

from __future__ import annotations

import random

from cellwise.llm import spelling


def test_forms_equal_brute_force(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))): 2 ** draw.randint(0, 8) for _ in range(700)} | {"far$off": 1}
    letters = sorted(set("".join(words)))
    near = {}
    for w in words:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edited = {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in ["", *letters]}
        near[w] = sorted((edited - {w}) & words.keys(), key=lambda v: (-words[v], v))
    forms = {w: n[0] if n and words[n[0]] >= 2 * words[w] else None for w, n in near.items()}

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    table = spark.createDataFrame([(w, n, "other") for w, n in words.items()], "word string, n long, root string")
    found = {r["word"]: tuple(r) for r in spelling.spelling_forms(table).collect()}
    assert found == {w: (w, forms[w], root(w), words[w], len(near[w]), words.get(forms[w])) for w in words}


def test_words_are_whole_runs_of_letters(spark):
    rows = [("Straße, STRASSE strasse2straße",), ("ÉCOLE école Éco1e",), (None,), ("",), ("one two",)]
    found = spelling.count_words(spark.createDataFrame(rows, "text string"), least_length=4, least_count=1).collect()
    assert {r["word"]: r["n"] for r in found} == {"straße": 2, "strasse": 2, "École": 1, "école": 1}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_forms(empty).count() == 0
    assert spelling.count_words(spark.createDataFrame([], "text string")).count() == 0
