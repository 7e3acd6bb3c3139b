"""Encode documents with a byte-level BPE vocabulary and decode them again.

Texts are cut into chunks where a rolling hash of the last characters says so, so that copies and
shared passages give the same chunks wherever they stand, and a chunk that was encoded before is
looked up. A cut may fall inside a token. The text around each cut is therefore encoded again, as
one piece that grows to both sides until it ends where the tokenizer always splits. There the
piece agrees with both of its chunks, and the parts' ids, one after the other, are those of the
whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cellwise.llm.common import FORGET, map_texts, read_documents

VOCABULARY = "byte_bpe_50k.json"
# Byte-level BPE never joins a character that isn't white space with white space after it.
SPLIT = re.compile(r"(?<=[^\t-\r ])(?=[\t-\r ])")
WORD = re.compile(r"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
# Characters that some definitions of white space hold and others don't.
UNCLEAR = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff]")
WINDOW = 8
FACTORS = np.array([pow(2654435761, i + 1, 2**32) for i in range(WINDOW)], dtype=np.uint32)


def hash_cuts(text: str, mask: int = 0x1FF) -> np.ndarray:
    """Places where the hash of the ``WINDOW`` characters before has no bit of ``mask``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    n = len(codes) - WINDOW
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    rolled = codes[:n] * FACTORS[0]
    for i in range(1, WINDOW):
        rolled += codes[i:i + n] * FACTORS[i]
    return np.flatnonzero((rolled >> np.uint32(15)) & np.uint32(mask) == 0) + WINDOW


def parts(text: str) -> list[str]:
    """The text's chunks and, between them, the pieces around the cuts."""
    found, at = [], 0
    for cut in hash_cuts(text).tolist():
        if cut <= at:
            continue  # inside the last piece
        low = max(text.rfind(" ", at, cut), text.rfind("\n", at, cut))
        while low > at and text[low - 1] in "\t\n\v\f\r ":
            low -= 1
        high = SPLIT.search(text, max(cut, 1))
        high = high.start() if high else len(text)
        if low > at:
            found.append(text[at:low])
        found.append(text[max(low, at):high])
        at = high
    if at < len(text):
        found.append(text[at:])
    return found


class ChunkEncoder:
    """Encodes texts to comma-joined ids, remembering chunks and words up to a bounded size.

    What is remembered changes the time that encoding takes, never its result.
    """

    def __init__(self, vocabulary: str, most_words: int = 600_000, most_chars: int = 8_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most_words, self.most_chars = most_words, most_chars
        self.words: dict[str, str] = {}
        self.chunks: dict[str, str] = {}
        self.chars = 0
        self.changed: dict[str, str] = {}  # words that decoding doesn't give back as they were

    def learn(self, words: set[str]) -> None:
        fresh = list(words)
        for word, encoded in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False),
                                 strict=True):
            ids = encoded.ids
            self.words[word] = ",".join(map(str, ids))
            if (back := self.tokenizer.decode(ids, skip_special_tokens=False)) != word:
                self.changed[word] = back

    def encode(self, text: str) -> tuple[str, str]:
        """(ids joined by commas, text decoded from them)."""
        if not text:
            return "", ""
        if UNCLEAR.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return ",".join(map(str, ids)), self.tokenizer.decode(ids, skip_special_tokens=False)
        if len(self.words) > self.most_words:
            self.words, self.changed = {}, {}
        if self.chars > self.most_chars:
            self.chunks, self.chars = {}, 0
        found = parts(text)
        split = {p: WORD.findall(p) for p in found if p not in self.chunks}
        if missing := {w for words in split.values() for w in words if w not in self.words}:
            self.learn(missing)
        for part, words in split.items():
            self.chunks[part] = ",".join([self.words[w] for w in words])
            self.chars += len(part)
        ids = ",".join([self.chunks[p] for p in found])
        if not self.changed:
            return ids, text
        self.learn({w for w in WORD.findall(text) if w not in self.words})
        return ids, "".join([self.changed.get(w, w) for w in WORD.findall(text)])


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> ChunkEncoder:
    """One encoder for each Python worker, kept from task to task until the worker turns to other work."""
    return ChunkEncoder(vocabulary)


FORGET[__name__] = encoder.cache_clear


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer's JSON; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, keep_text: bool = False) -> DataFrame:
    """``docs``, without text unless ``keep_text``, with n_tokens, ids (array of int) and decoded text.

    Texts of any length are encoded whole. A null or empty text has no ids and decodes to an
    empty text. The text of a special token becomes that token, as in the tokenizers library.
    Other columns, repeated rows and null ids pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(texts: list[str]) -> dict[str, list]:
        own = encoder(shared.value)
        found = [own.encode(t) for t in texts]
        ids = [np.array(i.split(","), dtype=np.int32) if i else np.empty(0, np.int32) for i, _ in found]
        return {"n_tokens": [len(i) for i in ids], "ids": ids, "decoded": [d for _, d in found]}

    return map_texts(docs, "n_tokens long, ids array<int>, decoded string", encode, keep_text=keep_text)


def encoding_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` without text, with n_tokens and SHA-256 digests of the joined ids and decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(texts: list[str]) -> dict[str, list]:
        own = encoder(shared.value)
        found = [own.encode(t) for t in texts]
        return {"n_tokens": [i.count(",") + 1 if i else 0 for i, _ in found],
                "ids_sha256": [sha256_hex(i) for i, _ in found],
                "decoded_sha256": [sha256_hex(d) for _, d in found]}

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", encode)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the number of its tokens and digests of its ids and decoded text."""
    return encoding_digests(read_documents(spark, base_dir, "doc_id", "text"))
