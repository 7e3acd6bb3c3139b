"""Rank-based byte encoding against the tiktoken library, and back. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from cellwise.llm import ranked_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["a", "the", " ", "  ", "\n", "\n\n", "\t", "'s", "'", "'re", "'ll", "'v", "é", "中", "\xa0", "<|endoftext|>",
          "12", ".", "\x1c", "x" * 60, "\r\n", "²", " ", "😀", "D"]


@pytest.fixture(scope="module")
def library():
    own = ranked_bpe.encoder(ranked_bpe.read_ranks())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def texts(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(n)]


def test_ids_equal_the_library(library):
    own = ranked_bpe.encoder(ranked_bpe.read_ranks())
    long = "ab" * 30_000 + " " + "é1!" * 5_000 + " " * 3_000
    for made in [[long, "", long[:999]], [""], *(texts(i, i) for i in range(1, 30))]:
        for text, ids in zip(made, own.encode(made), strict=True):
            assert ids.tolist() == library.encode_ordinary(text)
            ends = own.token_ends(ids)
            assert own.decode(ids, ends) == text.encode()
            assert own.decode(ids[2:5], ends[2:5]) == library.decode_bytes(ids[2:5].tolist())


def test_states_are_the_same_for_any_width():
    split = ranked_bpe.Splitter(ranked_bpe.character_kinds())
    moves = np.random.default_rng(1).integers(0, 10, 5000).astype(np.uint16)
    assert (split.states(moves, 7) == split.states(moves, 10_000)).all()


def test_encoded_documents(spark, library):
    rows = [(i, t, 5) for i, t in enumerate([None, "", *texts(50, 20)])]
    table = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, ids int")
    found = ranked_bpe.encode_documents(table).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        text = rows[row["doc_id"]][1] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert (row["ends"] or [0])[-1] == len(text.encode())
    assert ranked_bpe.encode_documents(table.limit(0)).count() == 0
