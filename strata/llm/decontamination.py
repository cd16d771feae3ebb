"""Finding benchmark items that leaked into training documents.

The items form a small inverted index with BM25 weights. Each passage of each document
queries it with block-max WAND, which skips every block of items that cannot reach the
threshold; what it retrieves is then compared shingle by shingle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
BLOCK = 2
END = 1 << 62  # after every item
LEAKS = "array<struct<item_id: long, score: double, overlap: double, answer_overlap: double>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's answer is what follows its last question mark, or else its last sentence."""
    for mark in (r".*\?", r".*[.!:\n](?=\s*\S)"):
        if (found := re.match(mark, text.rstrip(), re.DOTALL)) and text[found.end() :].strip():
            return text[: found.end()], text[found.end() :]
    return text, ""


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


class BenchmarkIndex:
    """BM25 postings of benchmark items; an item's weights add up to 1 over its own words."""

    def __init__(self, items: list[tuple[int, str]], width: int = 5, least: float = 0.8) -> None:
        self.width, self.least, self.items = width, least, []
        for item_id, text in items:
            question, answer = question_and_answer(text)
            if words := words_of(text):
                self.items.append((item_id, shingles(words, width), set(words_of(answer)), Counter(words)))
        self.longest = max((sum(x[3].values()) for x in self.items), default=0)
        mean = np.mean([sum(x[3].values()) for x in self.items] or [1])
        having = Counter(w for x in self.items for w in x[3])
        # Items that share their commonest words, and so their language, sit in the same blocks.
        self.items.sort(key=lambda x: sorted(x[3], key=lambda w: (-having[w], w))[:2])
        self.terms: dict[str, int] = {w: n for n, w in enumerate(having)}
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for n, (_, _, _, counts) in enumerate(self.items):
            size = sum(counts.values())
            weights = {
                w: np.log1p((len(self.items) - having[w] + 0.5) / (having[w] + 0.5)) * c * (K1 + 1) / (c + K1 * (1 - B + B * size / mean))
                for w, c in counts.items()
            }
            whole = sum(weights.values())
            for w, weight in weights.items():
                postings[self.terms[w]].append((n, weight / whole))
        self.postings = [sorted(postings[t]) for t in range(len(self.terms))]
        self.most = [max(w for _, w in p) for p in self.postings]
        # The last row stands for every word that no item has.
        self.block_max = np.zeros((len(self.terms) + 1, -(-len(self.items) // BLOCK)), np.float32)
        for t, own in enumerate(self.postings):
            for n, weight in own:
                self.block_max[t, n // BLOCK] = max(self.block_max[t, n // BLOCK], np.nextafter(np.float32(weight), np.float32(2)))

    def retrieve(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose weights over the distinct ``terms`` reach ``threshold``, by block-max WAND."""
        found = []
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # current item, place in the postings, term

        def advance(cursor: list[int], item: int) -> None:
            own = self.postings[cursor[2]]
            cursor[1] = bisect_left(own, (item,), cursor[1])
            cursor[0] = own[cursor[1]][0] if cursor[1] < len(own) else END

        while True:
            cursors.sort()
            reach, pivot = 0.0, None
            for place, (item, _, t) in enumerate(cursors):
                reach += self.most[t]
                if item == END or reach >= threshold:
                    pivot = item
                    break
            if pivot is None or pivot == END:
                return found
            while place + 1 < len(cursors) and cursors[place + 1][0] == pivot:
                place += 1
            block, leading = pivot // BLOCK, cursors[: place + 1]
            if sum(self.block_max[t, block] for _, _, t in leading) < threshold:
                # No item before the block's end or the next term's item can reach the threshold.
                after = cursors[place + 1][0] if place + 1 < len(cursors) else END
                to = min((block + 1) * BLOCK, after)
            else:
                for cursor in leading:
                    advance(cursor, pivot)
                score = sum(self.postings[t][at][1] for item, at, t in leading if item == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                to = pivot + 1
            for cursor in leading:
                advance(cursor, to)

    def leaks(self, text: str | None, threshold: float) -> list[dict]:
        """Items retrieved by a passage of the text and confirmed by their wording.

        Passages are twice as long as the longest item and overlap by half, so one of them
        holds any copied item whole.
        """
        words = words_of(text)
        if not words or not self.items:
            return []
        unknown = len(self.terms)
        terms = np.array([self.terms.get(w, unknown) for w in words])
        best: dict[int, dict] = {}
        for at in range(0, max(1, len(words) - self.longest), self.longest):
            end = min(at + 2 * self.longest, len(words))
            own = np.unique(terms[at:end])
            if self.block_max[own].sum(axis=0).max() < threshold:
                continue
            own = own[own < unknown]
            passage = None
            for n, score in self.retrieve(own.tolist(), threshold):
                item_id, wanted, answer, _ = self.items[n]
                passage = passage or (shingles(words[at:end], self.width), set(words[at:end]))
                if len(next(iter(wanted))) < self.width:
                    short = next(iter(wanted))
                    overlap = float(short in shingles(words[at:end], len(short)))
                else:
                    overlap = len(wanted & passage[0]) / len(wanted)
                answered = len(answer & passage[1]) / len(answer) if answer else 1.0
                if overlap >= self.least and answered >= 0.5 and overlap > best.get(n, {"overlap": 0})["overlap"]:
                    best[n] = {"item_id": item_id, "score": float(score), "overlap": overlap, "answer_overlap": answered}
        return [best[n] for n in sorted(best)]


def _search(index, threshold: float):
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.leaks(t, threshold) for t in texts])

    return search


def with_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = 0.7, items_at_once: int = 500
) -> DataFrame:
    """Every row of ``docs`` with ``leaks`` added: the benchmark items that its text contains.

    ``items`` has ``item_id, text``. An item leaked if a passage holds at least 0.8 of its
    five-word shingles and half of its answer's words. ``items_at_once`` bounds each index
    sent to the tasks; a larger benchmark is split evenly over several, all searched in one
    pass. Null and empty texts and items match nothing. An input column ``leaks`` is replaced.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    parts = -(-items.count() // items_at_once) or 1
    column = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text")
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in own.collect()]))
        found = _search(index, threshold)(F.col(text))
        column = found if column is None else F.concat(column, found)
    return docs.withColumn("leaks", column)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item in each document that contains it: ``doc_id, item_id, score, overlap, answer_overlap``."""
    found = with_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
