"""Near-duplicate detection on 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.jobs.tables import table
from strata.llm.components import connected_components
from strata.llm.staging import staged

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
LANES = np.uint64(0x0101010101010101)


def simhash(text: str | None, width: int = 3) -> int:
    """The fingerprint of one text; 0 when it has no words."""
    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(words) - width + 1)]
    ends = ends[min(width, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    # Eight one-byte counters share a word, so at most 255 hashes are added at a time.
    rows = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    rows.reshape(-1)[: len(hashes)] = hashes
    value = 0
    for bit in range(8):
        lanes = ((rows >> np.uint64(bit)) & LANES).sum(axis=1, dtype=np.uint64)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(counts * 2 > len(hashes)):
            value |= 1 << (8 * int(byte) + bit)
    return value


def fingerprint_column(text, width: int = 3):
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, width) for t in texts], np.uint64).view(np.int64))

    return of(text)


def ball(width: int, radius: int) -> list[int]:
    """Every mask of ``width`` bits with at most ``radius`` of them set."""
    masks = [0]
    for _ in range(radius):
        masks = sorted({m | 1 << bit for m in masks for bit in range(width)} | set(masks))
    return masks


def close_fingerprints(prints: DataFrame, column: str, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """``left, right`` for each pair of distinct fingerprints that differ in at most ``max_bits`` bits.

    Two such fingerprints agree to within ``max_bits // segments`` bits in at least one segment.
    Every fingerprint is filed under each of its segments, and looked up under each value
    within that distance; whole fingerprints are then compared.
    """
    width = 64 // segments
    value = F.col(column)
    parts = [F.shiftrightunsigned(value, width * k).bitwiseAND(F.lit((1 << width) - 1)) for k in range(segments)]
    masks = F.array(*[F.lit(m).cast("long") for m in ball(width, max_bits // segments)])
    known = prints.where(value.isNotNull()).select(column).distinct()
    filed = known.select(value.alias("left"), F.posexplode(F.array(*parts)).alias("segment", "key"))
    probes = filed.select(
        F.col("left").alias("right"), "segment", F.explode(F.transform(masks, lambda m: F.col("key").bitwiseXOR(m))).alias("key")
    )
    near = F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_bits
    # Spark takes the probes for as small as the fingerprints they come from, and would broadcast them.
    pairs = filed.hint("merge").join(probes, ["segment", "key"])
    return pairs.where((F.col("left") < F.col("right")) & near).select("left", "right")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach. A null or wordless text has
    fingerprint 0 and is linked like any other. Equal fingerprints are one node, so a group
    of copies costs one comparison however large it is. Other columns are ignored.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), width).alias("print"))
    prints = staged(prints, "fingerprints", batch_rows=1_000)
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    classes = staged(classes, "fingerprint-classes")
    groups = staged(connected_components(close_fingerprints(classes, "print", max_bits), "left", "right"), "fingerprint-groups")
    member = classes.join(groups.withColumnRenamed("node", "print"), "print")
    names = member.groupBy("component").agg(F.min("first").alias("lowest"))
    linked = member.join(names, "component").select("print", "lowest")
    named = classes.join(linked, "print", "left").select("print", F.coalesce("lowest", "first").alias("component_id"))
    named = staged(named, "fingerprint-names")
    return prints.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))
