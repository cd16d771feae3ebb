"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file.

A text is split by a pattern, and each match is encoded by itself. A sequence of tokens is
what merging by rank would give exactly if each two neighbours are. So a match is covered
from left to right with the longest tokens that start there, and a token that may not follow
its left neighbour gives way to a shorter one, or the neighbour does. A position from which
the rest could not be covered is not reached twice, so the time grows with the match's length.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import types
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table

# The split pattern that the vocabulary files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern's \s has it.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pieces of text that end where a match of PATTERN ends, so each can be split by itself: a word
# before a plain mark or white space, other text up to white space, and white space.
CHUNK = re.compile(rf" ?[^\W_]++(?=[\s,.!?;:]|$)| ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
LETTER_OR_SPACE = frozenset(" abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
MOST_KEPT = 250_000  # entries of each of a process's memories
LONGEST_KEPT = 40  # characters of a remembered piece of text


class BytePairs:
    """Encoder and decoder for one vocabulary, given as the text of its file: a token in base64 and its rank a line.

    Tokens are handled as Latin-1 text, one character a byte, because the automaton reads text.
    """

    def __init__(self, vocabulary: str) -> None:
        pairs = [line.split() for line in vocabulary.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        # For each text that some token starts with, the longest token that it starts with itself.
        self.within = {"": ""}
        for token in sorted(self.ranks):
            for n in range(1, len(token) + 1):
                part = token[:n]
                self.within.setdefault(part, part if part in self.ranks else self.within[part[:-1]])
        self.reach = max(map(len, self.ranks))
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.split = regex.compile(PATTERN)
        self.after: dict[tuple[str, str], str] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Tokens of a short text by the definition: the pair of lowest rank is merged first, the leftmost of equals."""
        parts, none = list(text), len(self.ranks)
        ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            around = parts[max(at - 1, 0) : at + 2]
            ranks[max(at - 1, 0) : at + 2] = [self.ranks.get(a + b, none) for a, b in zip(around, around[1:])]
        return parts

    def fitting(self, left: str, token: str) -> str:
        """The longest token that ``token`` starts with and that may follow ``left``: merging the text of both gives both."""
        if len(self.after) >= MOST_KEPT:
            self.after.clear()
        right = token
        while right and self.merge(left + right) != [left, right]:
            right = self.within[right[:-1]]
        self.after[left, token] = right
        return right

    def cover(self, text: str) -> list[str]:
        """The tokens of one match of the split pattern."""
        if text in self.ranks:
            return [text]
        within, after, reach, longest_prefix = self.within, self.after, self.reach, self.automaton.longest_prefix
        parts: list[str] = []
        dead: set[int] = set()  # positions from which the rest cannot be covered
        at, size, left = 0, len(text), ""
        while at < size:
            ahead = text[at : at + reach]
            token = within[ahead[: longest_prefix(ahead)]]  # the longest token that starts here
            while True:
                if left and token:
                    known = after.get((left, token))
                    token = self.fitting(left, token) if known is None else known
                if token and at + len(token) not in dead:
                    parts.append(token)
                    at += len(token)
                    left = token
                    break
                if not token:  # the left neighbour gives way
                    dead.add(at)
                    token = parts.pop()
                    at -= len(token)
                    left = parts[-1] if parts else ""
                token = within[token[:-1]]
        return parts

    def encode_chunk(self, chunk: str) -> bytes:
        ids = self.earlier.get(chunk)
        if ids is None:
            matches = [chunk] if chunk[1:].isalpha() and chunk[0] in LETTER_OR_SPACE else self.split.findall(chunk)
            ids = b"".join([self.ids[t] for m in matches for t in self.cover(m.encode().decode("latin-1"))])
        if len(chunk) <= LONGEST_KEPT:
            if len(self.known) >= MOST_KEPT:  # what is still in use moves over from the earlier memory
                self.known, self.earlier = {}, self.known
            self.known[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit numbers; none for a null text."""
        return b"".join([self.known.get(c) or self.encode_chunk(c) for c in CHUNK.findall(text or "")])


def kept_encoder(vocabulary: str) -> BytePairs:
    """The encoder for ``vocabulary``, kept between the tasks of one worker process."""
    shared = vars(sys.modules.setdefault("strata_byte_pairs", types.ModuleType("strata_byte_pairs")))
    if vocabulary not in shared:
        shared[vocabulary] = BytePairs(vocabulary)
    return shared[vocabulary]


def encode_texts(text: Column | str, vocabulary: str) -> Column:
    """The token ids of each text as an array of integers, empty for null and empty texts.

    ``vocabulary`` is the text of the rank file. Strings of special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_encoder(vocabulary)
        for texts in batches:
            made = [encoder.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0] + [len(m) // 4 for m in made])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(made), "<i4")))

    return ids(text)


def decode_ids(ids: str, vocabulary: str) -> Column:
    """The bytes that each array of token ids stands for; null for a null array. An unknown id is an error."""
    tokens = {int(rank): base64.b64decode(token).hex() for token, rank in (line.split() for line in vocabulary.splitlines())}
    # One text that Spark splits while planning, as a literal for each token would make the plan large.
    spelled = F.split(F.lit(",".join(tokens.get(n, "") for n in range(max(tokens) + 1))), ",")
    unknown = F.raise_error(F.lit("token id without a token")).cast("string")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.coalesce(F.nullif(F.get(spelled, i), F.lit("")), unknown)), ""))


def multilingual_vocabulary() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_text()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every document: its ids, and the text they give back."""
    vocabulary = multilingual_vocabulary()
    docs = table(spark, folder, "documents").select("doc_id", encode_texts("text", vocabulary).alias("ids"))
    both = docs.select("doc_id", "ids", decode_ids("ids", vocabulary).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
