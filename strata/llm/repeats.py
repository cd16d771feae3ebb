"""Removing passages that an earlier document already contains, byte for byte.

Every string of ``length`` bytes has a signature: the least hash among its shorter substrings.
Equal strings have equal signatures, and neighbouring strings mostly share theirs, so a text
becomes a short list of stretches with one signature each. Stretches with the same bytes are settled by
their digests. Those that share only a signature are compared in an enhanced suffix array,
whose common-prefix intervals give every maximal repeat with all its occurrences.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table

PART = 20  # bytes hashed for a signature
FIRST, COPY, MIXED = 0, 1, 2  # what is known of a stretch: nothing earlier, wholly repeated, to be compared
NO_ID = (1 << 63) - 1

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def stretches(data: np.ndarray, length: int, part: int, scale: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """``signature, digest, start, size`` of each stretch of a text.

    A stretch holds the strings that start in ``start .. start + size - 1`` and digests all their bytes.
    """
    strings, width = len(data) - length + 1, length - part + 1
    if strings < 1:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * scale[0][: len(data)], dtype=np.uint64)))
    least = mixed((sums[part:] - sums[:-part]) * scale[1][: len(data) - part + 1])
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    size = np.diff(np.append(start, strings))
    if size.max() > width:  # a repeating pattern keeps one signature for long
        pieces = -(-size // width)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, size = np.repeat(start, pieces) + nth * width, np.minimum(np.repeat(size, pieces) - nth * width, width)
    end = start + size + length - 1
    digest = mixed((sums[end] - sums[start]) * scale[1][start] + size.astype(np.uint64) * MIX)
    return mixed(least[start]), digest, start, size  # least values are small; mixing spreads them again


def repeat_groups(texts: list[bytes], least: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``length, text numbers, positions`` of every maximal repeat of at least ``least`` bytes.

    The suffixes are sorted, and the lengths of their common prefixes scanned with a stack: each
    interval is a repeated string with all its occurrences. It is maximal to the right by
    construction, and reported only if its occurrences differ in the byte before them, or one
    has none. Suffixes whose first ``least`` bytes are unique are left out beforehand.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - least + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (ends - sizes)[owner] + nth
    words = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | data[k : len(data) - 7 + k]
    hashed = np.zeros(len(at), np.uint64)
    for k in [*range(0, least - 8, 8), least - 8]:
        hashed = mixed(hashed * MIX + words[at + k])
    _, place, many = np.unique(hashed, return_inverse=True, return_counts=True)
    keep = many[place] > 1
    owner, nth, at = owner[keep], nth[keep], at[keep]
    if not len(at):
        return []

    left = ends[owner] - at  # bytes to the end of the text
    longest = int(left.max())

    def column(k: int) -> np.ndarray:
        """Eight bytes of each suffix from its k-th on; bytes past the text's end are 0."""
        rest = np.clip(left - k, 0, 8)
        found = words[np.minimum(at + k, len(words) - 1)]
        return np.where(rest > 0, found >> (8 * (8 - np.maximum(rest, 1))).astype(np.uint64) << (8 * (8 - np.maximum(rest, 1))).astype(np.uint64), 0)

    columns = [column(k) for k in range(0, longest, 8)]
    order = np.lexsort(columns[::-1])
    owner, nth, at, left = owner[order], nth[order], at[order], left[order]
    common = np.zeros(len(order) - 1, np.int64)
    same = np.ones(len(order) - 1, bool)
    for values in columns:
        values = values[order]
        differ = values[1:] ^ values[:-1]
        equal = sum((differ >> np.uint64(8 * (7 - k)) == 0).astype(np.int64) for k in range(8))
        common += np.where(same, equal, 0)
        same &= differ == 0
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    before = np.where(nth > 0, data[at - 1], -1 - np.arange(len(at)))  # a text's start is unlike any byte

    groups, stack = [], []  # open intervals: common length, first suffix, the byte before all of them or None
    for n, (length, byte) in enumerate(zip([*common.tolist(), 0], before.tolist())):
        # `byte` precedes suffix n, `length` is what suffixes n and n + 1 share.
        first, shared = n, byte
        if stack and stack[-1][2] != byte:
            stack[-1][2] = None
        while stack and stack[-1][0] > length:
            size, first, shared = stack.pop()
            if shared is None:
                groups.append((size, owner[first : n + 1], nth[first : n + 1]))
            if stack and stack[-1][2] != shared:
                stack[-1][2] = None
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append([length, first, shared])
    return groups


def _texts(docs: pd.DataFrame) -> pd.DataFrame:
    docs = docs.assign(data=[(t or "").encode() for t in docs["text"]])
    return docs.sort_values(["doc_id", "text"], kind="stable", ignore_index=True)


class _Block:
    """The stretches of a block of documents, and its classes of equal stretches in signature order."""

    def __init__(self, docs: pd.DataFrame, length: int) -> None:
        self.docs = _texts(docs)
        scale = powers(max(map(len, self.docs["data"]), default=0) + 1)
        found = [stretches(np.frombuffer(d, np.uint8), length, PART, scale) for d in self.docs["data"]]
        signature, digest, self.start, self.size = (np.concatenate(c) for c in zip(*found))
        self.row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        self.doc = self.docs["doc_id"].to_numpy()[self.row]
        # One key sorts faster than two. Should it mix two classes, they are split, which does no harm.
        order = np.argsort((signature & ~np.uint64(0xFFFFFF)) | (digest >> np.uint64(40)))
        s, d = signature[order], digest[order]
        new = np.flatnonzero(np.concatenate(([True], (s[1:] != s[:-1]) | (d[1:] != d[:-1])))[: len(s)])
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
        self.signature, self.digest = s[new], d[new]
        self.first = np.minimum.reduceat(self.doc[order], new) if len(new) else self.doc


def _share(signatures: np.ndarray, parts: int) -> np.ndarray:
    return ((signatures >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def without_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``: each text without its repeated passages.

    A byte is removed if a string of ``length`` bytes around it also occurs in a document with a
    smaller id. ``kept`` holds the remaining bytes. Null texts are empty; documents without an id
    count as last, and rows that share an id don't affect each other. Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    blocks = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
    by_block = rows.groupBy("block")
    asked = "bucket long, block long, signature binary, digest binary, first binary"
    told = "block long, bucket long, state binary"
    found = "block long, bucket long, doc_id long, start binary, size binary, data binary"
    cuts = "block long, doc_id binary, start binary, size binary"

    def ask(key, batch: pd.DataFrame) -> pd.DataFrame:
        own = _Block(batch, length)
        edges = np.searchsorted(_share(own.signature, blocks), np.arange(blocks + 1))
        made = [
            (n, key[0], *(x[a:b].tobytes() for x in (own.signature, own.digest, own.first)))
            for n, (a, b) in enumerate(zip(edges[:-1], edges[1:]))
            if a < b
        ]
        return pd.DataFrame(made, columns=["bucket", "block", "signature", "digest", "first"])

    def tell(batch: pd.DataFrame) -> pd.DataFrame:
        sizes = [len(x) // 8 for x in batch["signature"]]
        signature, digest, first = (
            np.frombuffer(b"".join(batch[c]), t) for c, t in (("signature", np.uint64), ("digest", np.uint64), ("first", np.int64))
        )
        order = np.lexsort((digest, signature))
        s, d, f = signature[order], digest[order], first[order]
        new_signature = np.concatenate(([True], s[1:] != s[:-1]))
        new = new_signature | np.concatenate(([True], d[1:] != d[:-1]))
        group, kind = np.cumsum(new_signature) - 1, np.cumsum(new) - 1
        alone = np.bincount(group, new) == 1
        state = np.empty(len(order), np.uint8)
        state[order] = np.where(f > np.minimum.reduceat(f, np.flatnonzero(new))[kind], COPY, np.where(alone[group], FIRST, MIXED))
        parts = np.split(state, np.cumsum(sizes)[:-1])
        return pd.DataFrame({"block": batch["block"], "bucket": batch["bucket"], "state": [x.tobytes() for x in parts]})

    def states(own: _Block, answers: pd.DataFrame) -> np.ndarray:
        """Of each stretch; inside the block, all but the first document's are copies."""
        known = np.frombuffer(b"".join(answers.sort_values("bucket")["state"]), np.uint8)
        return np.where(own.doc > own.first[own.kind], COPY, known[own.kind]) if len(known) else np.zeros(0, np.uint8)

    def show(key, batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = _Block(batch, length)
        open_ones = np.flatnonzero(states(own, answers) == MIXED)
        bucket = _share(own.signature[own.kind[open_ones]], blocks)
        data = own.docs["data"].tolist()
        order = np.lexsort((open_ones, own.row[open_ones], bucket))
        open_ones, bucket = open_ones[order], bucket[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(bucket) != 0) | (np.diff(own.row[open_ones]) != 0)))[: len(order)])
        made = []
        for a, b in zip(new, np.append(new[1:], len(order))):
            some, row = open_ones[a:b], own.row[open_ones[a]]
            start, size = own.start[some], own.size[some]
            parts = b"".join([data[row][x : x + n + length - 1] for x, n in zip(start.tolist(), size.tolist())])
            made.append((key[0], bucket[a], own.doc[some[0]], start.astype(np.int64).tobytes(), size.astype(np.uint8).tobytes(), parts))
        return pd.DataFrame(made, columns=["block", "bucket", "doc_id", "start", "size", "data"])

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        size = [np.frombuffer(x, np.uint8).astype(np.int64) for x in batch["size"]]
        times = [len(x) for x in size]
        start = np.frombuffer(b"".join(batch["start"]), np.int64)
        doc, block = np.repeat(batch["doc_id"].to_numpy(), times), np.repeat(batch["block"].to_numpy(), times)
        texts = []
        for data, own in zip(batch["data"], size):
            ends = np.cumsum(own + length - 1).tolist()
            texts += [data[a:b] for a, b in zip([0, *ends], ends)]
        gone = [np.zeros((4, 0), np.int64)]
        for size_of, owner, at in repeat_groups(texts, length):
            docs_of = doc[owner]
            late = docs_of > docs_of.min()
            if late.any():
                owner = owner[late]
                gone.append(np.stack((block[owner], docs_of[late], start[owner] + at[late], np.full(len(owner), size_of))))
        gone = np.concatenate(gone, axis=1)
        gone = gone[:, np.argsort(gone[0], kind="stable")]
        ids, edges = np.unique(gone[0], return_index=True)
        made = [(n, *(x.tobytes() for x in part[1:])) for n, part in zip(ids, np.split(gone, edges[1:], axis=1))]
        return pd.DataFrame(made, columns=["block", "doc_id", "start", "size"])

    def cut(key, batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = _Block(batch, length)
        copies = np.flatnonzero(states(own, answers[answers["state"].notna()]) == COPY)
        more = answers[answers["start"].notna()]
        doc, start, size = (np.frombuffer(b"".join(more[c]), np.int64) for c in ("doc_id", "start", "size"))
        order = np.argsort(doc, kind="stable")
        doc, start, size = doc[order], start[order], size[order]
        edges = np.searchsorted(own.row[copies], np.arange(len(own.docs) + 1))
        made = []
        for row, (doc_id, data) in enumerate(zip(own.docs["doc_id"], own.docs["data"])):
            some = copies[edges[row] : edges[row + 1]]
            a, b = np.searchsorted(doc, [doc_id, doc_id + 1] if doc_id < NO_ID else [doc_id, doc_id])
            step = np.zeros(len(data) + 1, np.int32)
            np.add.at(step, np.concatenate((own.start[some], start[a:b])), 1)
            np.add.at(step, np.concatenate((own.start[some] + own.size[some] + length - 1, start[a:b] + size[a:b])), -1)
            gone = np.cumsum(step[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            made.append((None if doc_id == NO_ID else doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        out = pd.DataFrame(made, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        return out.astype({"doc_id": "Int64"})

    answers = by_block.applyInPandas(ask, asked).groupBy("bucket").applyInPandas(tell, told)
    compared = by_block.cogroup(answers.groupBy("block")).applyInPandas(show, found).groupBy("bucket").applyInPandas(compare, cuts)
    known = answers.unionByName(compared, allowMissingColumns=True)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return by_block.cogroup(known.groupBy("block")).applyInPandas(cut, result)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one has."""
    return without_repeats(table(spark, folder, "documents")).drop("kept")
