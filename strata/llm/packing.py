"""Packing tokenised documents into training sequences of a fixed length.

The packing is planned on the histogram of lengths, whose size depends only on the
sequence length. Documents then take the planned slots by their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.jobs.tables import table
from strata.llm.staging import release_memory, staged
from strata.llm.subwords import Subwords

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, nth long"
SLOTS = "length long, first_rank long, end_rank long, each long, first_sequence long, offset long"


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: runs of equal sequences take runs of equal lengths.

    Each slot run ``(length, first_rank, end_rank, each, first_sequence, offset)`` puts the
    pieces of one length with those ranks into successive sequences, ``each`` per sequence,
    from ``offset`` on. A sequence holds fewer than ``sqrt(2 * capacity)`` different lengths and
    each length splits at most two runs, so the plan's size has a bound that ``capacity`` sets.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    slots, opened = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        for free in [*sorted(r for r in room if r >= length), None]:
            if not left:
                break
            if free is None:  # nothing open fits: open as many sequences as the rest needs
                free = capacity
                need = -(-left // (capacity // length))
                room[free].append((opened, need))
                opened += need
            each, rest = free // length, []
            for first, many in room.pop(free):
                full = min(many, left // each)
                runs = [(first, full, each)] if full else []
                if full < many and left > full * each:
                    runs.append((first + full, 1, left - full * each))
                for start, sequences, per in runs:
                    slots.append((length, rank, rank + sequences * per, per, start, capacity - free))
                    room[free - per * length].append((start, sequences))
                    rank, left = rank + sequences * per, left - sequences * per
                used = sum(r[1] for r in runs)
                if used < many:
                    rest.append((first + used, many - used))
            if rest:
                room[free].extend(rest)
    return slots


def cut_texts(batches: Iterable[pd.DataFrame], tokenizer: str, capacity: int, end: int, block: int) -> Iterator[pd.DataFrame]:
    """Pieces of the texts of one task, whose number is ``block``. Nothing stays in memory afterwards."""
    subwords, seen = Subwords(tokenizer), defaultdict(int)
    last = np.array([end], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch["doc_id"], subwords.encode(batch["text"])):
            ids += last
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                length = len(part) // 4
                rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), block, seen[length]))
                seen[length] += 1
        made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"])
        yield made.astype({"doc_id": "Int64"})


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` token ids, numbered within the task that made them and their length."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from cut_texts(batches, tokenizer, capacity, end, TaskContext.get().partitionId())
        release_memory()

    return docs.mapInPandas(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row per piece of a document.

    A document is its token ids and then ``end``; only documents longer than ``capacity`` are
    cut. Null and empty texts are a single ``end``. ``tokenizer`` is the tokenizer's file, read
    on the driver. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = staged(cut_documents(rows, Path(tokenizer).read_text(), capacity, end), "packing-pieces", batch_rows=1_000)
    counts = staged(pieces.groupBy("length", "block").agg(F.count("*").alias("many")), "packing-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("many").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(plan_slots(histogram, capacity), SLOTS)
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = staged(counts.select("length", "block", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before")), "packing-ranks")
    ranked = pieces.join(before, ["length", "block"]).withColumn("rank", F.col("before") + F.col("nth"))
    place = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
            (F.col("offset") + (place % F.col("each")) * F.col("length")).alias("offset"),
        )
    )


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), word_tokenizer())
