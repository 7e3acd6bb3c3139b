"""Encode documents with byte-level BPE ranks, and decode the ids again.

Texts are first split into pieces: words, numbers, runs of other characters (each with a space
before it), endings such as ``'ll``, and white space. An automaton over classes of characters says
where pieces start. Each character is a function from the automaton's state before it to the state
after it. As such functions can be joined in any grouping, a whole slice of texts is split at once:
rows of characters are joined column by column, then the rows' results, and the states follow. Each
distinct piece is merged once, by rank, and remembered. The end of each token in the text is kept,
so that any run of tokens can be laid back in its place.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cellwise.llm.common import map_texts, read_documents

RANKS = "byte_bpe_50k.tiktoken"
# Classes of characters. White space is a LEAD (a space before something else), a GAP (another one
# before something else) or BLANK. An apostrophe that can start an ending has a class by its length.
LETTER, NUMBER, OTHER, BLANK, LEAD, GAP, SHORT, LONG = range(8)
# Two more functions of states: one changes nothing, one starts a new text.
SAME, FRESH = 8, 9
# States: what the character before belongs to. ONE and TWO are the letters that an ending still needs.
NOTHING, LETTERS, NUMBERS, OTHERS, LED, BLANKS, ONE, TWO = range(8)
NO_RANK = 2**32
RUNS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS}


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind``, and whether a piece starts with it."""
    if state in (ONE, TWO):
        return (NOTHING if state == ONE else ONE), False
    if kind in RUNS:
        return RUNS[kind], state not in (RUNS[kind], LED)
    if kind in (SHORT, LONG):
        return (OTHERS, False) if state in (OTHERS, LED) else (ONE if kind == SHORT else TWO, True)
    return {BLANK: BLANKS, LEAD: LED, GAP: NOTHING}[kind], (kind, state) != (BLANK, BLANKS)


def joined_moves() -> tuple[np.ndarray, np.ndarray]:
    """All functions of states that characters can make together, as rows, and the number of each
    two's combination. The classes come first, then SAME and FRESH."""
    moves = [tuple(step(s, kind)[0] for s in range(8)) for kind in range(8)] + [tuple(range(8)), (NOTHING,) * 8]
    numbers = {move: i for i, move in enumerate(moves)}
    moves, table = list(numbers), {}
    for i, _ in enumerate(moves):  # grows while it is read
        for j in range(len(moves)):
            for a, b in ((i, j), (j, i)):
                both = tuple(moves[b][s] for s in moves[a])
                if both not in numbers:
                    numbers[both] = len(moves)
                    moves.append(both)
                table[a, b] = numbers[both]
    size = len(moves)
    return np.array(moves, dtype=np.uint8), np.array([[table[a, b] for b in range(size)] for a in range(size)], np.uint16)


STARTS = np.array([[step(s, kind)[1] for kind in range(8)] for s in range(8)])


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for each code point, by the Unicode tables of tiktoken."""
    import tiktoken

    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, own in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        split = tiktoken.Encoding("kind", pat_str=own, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        kinds[np.frombuffer(bytes(split.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)] = kind
    return kinds


class Splitter:
    def __init__(self, kinds: np.ndarray):
        self.kinds = kinds
        self.moves, self.joined = joined_moves()

    def states(self, moves: np.ndarray, width: int = 256) -> np.ndarray:
        """The state before each of ``moves``, which are functions by number."""
        if len(moves) <= width:
            found = [NOTHING]
            for move in moves[:-1].tolist():
                found.append(int(self.moves[move, found[-1]]))
            return np.array(found[:len(moves)], dtype=np.uint8)
        rows = -(-len(moves) // width)
        table = np.full(rows * width, SAME, dtype=np.uint16)
        table[:len(moves)] = moves
        table = np.ascontiguousarray(table.reshape(rows, width).T)
        total = table[0]
        for column in table[1:]:
            total = self.joined[total, column]
        found, state = np.empty_like(table), self.states(total, width)
        for i, column in enumerate(table):
            found[i] = state
            state = self.moves[column, state]
        return found.T.reshape(-1)[:len(moves)]

    def starts(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Places in ``codes`` where a piece starts. ``first`` are the places where texts start."""
        kinds, last = self.kinds[codes], np.append(first[1:], len(codes)) - 1
        after, second = np.append(codes[1:], 0), np.append(codes[2:], [0, 0])[:len(codes)]
        after[last] = second[last] = 0
        second[last[last > 0] - 1] = 0
        solid = np.append(kinds[1:] != BLANK, False)
        solid[last] = False
        before_solid = (kinds == BLANK) & solid
        kinds[before_solid] = np.where(codes[before_solid] == ord(" "), LEAD, GAP)
        marks = np.flatnonzero(codes == ord("'"))
        kinds[marks[np.isin(after[marks], [ord(c) for c in "stmd"])]] = SHORT
        for a, b in ("re", "ve", "ll"):
            kinds[marks[(after[marks] == ord(a)) & (second[marks] == ord(b))]] = LONG
        moves = kinds.astype(np.uint16)
        moves[first] = self.joined[FRESH, kinds[first]]
        states = self.states(moves)
        states[first] = NOTHING
        return np.flatnonzero(STARTS[states, kinds])


class RankedEncoder(dict):
    """Ids of pieces, as little-endian 32-bit integers; those not yet known are merged when asked for."""

    def __init__(self, ranks: dict[bytes, int], kinds: np.ndarray, most_pieces: int = 1_000_000):
        super().__init__()
        self.ranks, self.most_pieces, self.splitter = ranks, most_pieces, Splitter(kinds)
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)

    def __missing__(self, piece: bytes) -> bytes:
        found = self[piece] = np.array(self.merge(piece), dtype="<u4").tobytes()
        return found

    def merge(self, piece: bytes) -> list[int]:
        """Joins the neighbours with the lowest rank, the first of equals, until none has one."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, rank = len(piece), self.ranks.get
        if size < 100:
            parts = [piece[i:i + 1] for i in range(size)]
            found = [rank(piece[i:i + 2], NO_RANK) for i in range(size - 1)]
            while found and (least := min(found)) < NO_RANK:
                i = found.index(least)
                parts[i] += parts.pop(i + 1)
                del found[i]
                if i < len(found):
                    found[i] = rank(parts[i] + parts[i + 1], NO_RANK)
                if i:
                    found[i - 1] = rank(parts[i - 1] + parts[i], NO_RANK)
            return [self.ranks[p] for p in parts]
        # Long pieces: the same, with the lowest rank found by a heap.
        ends, before = list(range(1, size + 1)), list(range(-1, size))  # by the start of each part
        waiting = [(r, i, i + 2) for i in range(size - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapify(waiting)
        while waiting:
            _, start, end = heappop(waiting)
            middle = ends[start]
            if not middle or middle >= size or ends[middle] != end:
                continue  # one of the two has been joined to another
            ends[start], ends[middle], before[end] = end, 0, start
            sides = [(start, ends[end])] if end < size else []
            if start:
                sides.append((before[start], end))
            for a, b in sides:
                if (r := rank(piece[a:b])) is not None:
                    heappush(waiting, (r, a, b))
        return [self.ranks[piece[i:end]] for i, end in enumerate(ends) if end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self) > self.most_pieces:
            self.clear()
        whole = "".join(texts)
        if not whole:
            return [np.empty(0, dtype="<u4")] * len(texts)
        codes, data = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32), whole.encode()
        ends = np.cumsum([len(t) for t in texts])
        first = np.unique(np.append(0, ends[:-1]))
        starts = self.splitter.starts(codes, first[first < len(codes)])
        cuts = starts
        if len(data) > len(codes):
            sizes = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            cuts = (np.cumsum(sizes) - sizes)[starts]
        found = [self[data[a:b]] for a, b in pairwise([*cuts.tolist(), len(data)])]
        rows = [0, *np.searchsorted(starts, ends).tolist()]
        return [np.frombuffer(b"".join(found[a:b]), dtype="<u4") for a, b in pairwise(rows)]

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the text, in bytes."""
        return np.cumsum(self.sizes[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of consecutive tokens, each laid at its place in the text."""
        if not len(ids):
            return b""
        sizes = self.sizes[ids]
        start = ends[0] - sizes[0]
        return self.bytes[np.repeat(self.places[ids] - (ends - sizes - start), sizes) + np.arange(ends[-1] - start)].tobytes()


def read_ranks(path: str | None = None) -> bytes:
    """The rank file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> RankedEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return RankedEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())},
                         character_kinds())


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` without text, with ids (array of int) and ends, where each token ends in the
    text's UTF-8 bytes.

    Texts of any length are encoded whole. A null or empty text has no ids. The text of a special
    token is ordinary text. Other columns and repeated rows pass through; a column named ids or ends
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(texts: list[str]) -> dict[str, list]:
        own = encoder(shared.value)
        found = own.encode(texts)
        return {"ids": [i.astype(np.int32) for i in found], "ends": [own.token_ends(i) for i in found]}

    return map_texts(docs, "ids array<int>, ends array<long>", encode)


def encoding_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` without text, with n_tokens and SHA-256 digests of the ids (as little-endian 32-bit
    integers) and of the bytes decoded from them. Rows are treated as in ``encode_documents``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(texts: list[str]) -> dict[str, list]:
        own = encoder(shared.value)
        found = own.encode(texts)
        return {"n_tokens": [len(i) for i in found],
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in found],
                "decoded_sha256": [hashlib.sha256(own.decode(i, own.token_ends(i))).hexdigest() for i in found]}

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", encode)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the number of its tokens and digests of its ids and decoded text."""
    return encoding_digests(read_documents(spark, base_dir, "doc_id", "text"))
