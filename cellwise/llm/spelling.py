"""Group words that are spelled alike: those one inserted, deleted or replaced letter apart.

Each word is marked with an end and turned: ``word$``, ``ord$w``, ``rd$wo`` and so on. A turned word
ends in the letter before its start, so words that differ in that letter alone are equal up to it, and
a word that lacks the letter is equal as a whole. Sorted by what comes before the last letter, all
such words lie together. A group holds one word for each letter of the alphabet at most. Its words are
told how many others there are and which is the most frequent, so no pairs are made.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.llm.common import count_texts, stage_table


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): the words of ``docs.text``, A-Z lower-cased, with their number over all texts.

    A word is a whole run of the letters A-Z, a-z and U+00C0 to U+00FF. Shorter words than
    ``least_length`` and rarer ones than ``least_count`` are left out. Null and empty texts have none.
    """
    word = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(texts: list[bytes]) -> dict[str, list]:
        n = Counter()
        for text in texts:
            n.update(word.findall(text.lower().decode("utf-8", "replace")))
        return {"word": list(n), "n": list(n.values())}

    return (count_texts(docs, "word string, n long", count, binary=True)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def turned_words(words: DataFrame) -> DataFrame:
    """(start, whole, single, word, less) for every turn of each word.

    ``start`` is the turned word without its last letter, or, where ``whole``, with it. A letter that
    repeats the one before it can be left out in several places; only the first one is ``single``.
    ``less`` is the negative of n, so that the least (less, word) is the most frequent word.
    """
    turns = words.select("word", (-F.col("n")).alias("less"), F.explode(F.expr("sequence(0, length(word))")).alias("i"))
    turns = turns.select("word", "less", "i", F.expr("concat(substring(word, i + 1), '$', left(word, i))").alias("turned"))
    start = F.explode(F.expr(
        "if(i = 0, array(named_struct('start', turned, 'whole', true)), array(named_struct('start', turned, 'whole', true),"
        " named_struct('start', left(turned, length(turned) - 1), 'whole', false)))")).alias("at")
    single = F.expr("i < 2 or substring(word, i, 1) != substring(word, i - 1, 1)").alias("single")
    return turns.select(start, single, "word", "less").select("at.start", "at.whole", "single", "word", "less")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of the words of ``words`` (word, n) that have others near them.

    ``n_near`` is their number, ``best`` the one with the largest n, the first in code-point order
    among equals, as (less, word) with the negative of its n.
    """
    entry = F.struct("less", "word", "single")
    groups = turned_words(words).groupBy("start").agg(
        F.array_sort(F.collect_list(F.when(~F.col("whole"), entry))).alias("changed"),
        F.first(F.when(F.col("whole"), F.struct("less", "word")), ignorenulls=True).alias("lacking"))
    groups = groups.where("size(changed) > 1 or (lacking is not null and size(changed) > 0)").withColumn(
        "singles", F.filter("changed", lambda x: x["single"]))
    # In ``changed`` all are near each other; the word that lacks the letter is near the single ones.
    told = F.expr("""inline(concat(
        transform(changed, (x, i) -> named_struct(
            'word', x.word,
            'near', size(changed) - 1 + int(x.single and lacking is not null),
            'best', least(get(transform(changed, y -> named_struct('less', y.less, 'word', y.word)), if(i = 0, 1, 0)),
                          if(x.single, lacking, null)))),
        if(lacking is null, array(), array(named_struct(
            'word', lacking.word,
            'near', size(singles),
            'best', named_struct('less', get(singles, 0).less, 'word', get(singles, 0).word))))))""")
    return (groups.select(told).where("near > 0").groupBy("word")
            .agg(F.sum("near").cast("long").alias("n_near"), F.min("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): the end of the chain of forms. In each turn
    all words take over the root of their root, so a chain of any length ends after few turns."""
    found, turn = stage_table(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms_0"), 0
    while not found.where("moved").isEmpty():
        turn += 1
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = stage_table(found.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), f"forms_{turn}")
    return found.drop("moved")


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n); words are distinct.

    A word's ``form`` is the most frequent of the words near it, if that is at least ``times`` (two or
    more, so that chains end) as frequent as the word itself; else it is null. ``root`` is the last word
    that the forms lead to, the word itself if it has none. An empty table gives an empty result.
    """
    words = stage_table(words.select("word", "n"), "words")
    better = -F.col("best.less") >= times * F.col("n")
    found = stage_table(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("best.word")).alias("form"), F.when(better, -F.col("best.less")).alias("form_n")), "near_words")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
