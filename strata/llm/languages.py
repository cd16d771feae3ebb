"""Language identification with interpolated Kneser-Ney character models.

One model per language is learned from a bounded sample of labelled documents. The n-grams
of all languages share one sorted array per order, with a column of log probabilities and
one of back-off weights for each language.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.jobs.tables import table
from strata.llm.staging import staged

ORDER = 4
DISCOUNT = 0.75
SHARES = 16
SLICE = 1 << 20  # characters scored at a time
RESULT = "lang_pred string, score double, cross_entropy double, rejected boolean"


def letter_table(texts: list[str], most: int = 250) -> np.ndarray:
    """Code point -> letter number: 0 for anything but letters, 1 for letters not among the ``most`` frequent."""
    known = Counter()
    for text in texts:
        known.update(text.lower())
    numbers = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    for n, (letter, _) in enumerate([x for x in known.most_common() if x[0].isalpha()][:most], start=2):
        numbers[ord(letter)] = n
    return numbers


def letters_of(text: str, numbers: np.ndarray) -> np.ndarray:
    """The text's letter numbers, with each run of other characters made one 0."""
    found = numbers[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = found != 0
    keep[1:] |= found[:-1] != 0
    return found[keep]


def grams(letters: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each letter, one byte a letter; the text is preceded by zeros."""
    wide = np.concatenate((np.zeros(order - 1, np.uint32), letters.astype(np.uint32)))
    out = wide[order - 1 :].copy()
    for back in range(1, order):
        out |= wide[order - 1 - back : len(wide) - back] << np.uint32(8 * back)
    return out


class LanguageModels:
    """Character models of several languages, and for each the cross-entropy above which a text is none of them."""

    def __init__(self, samples: dict[str, list[str]], slack: float = 2.2) -> None:
        """Learn from the sample texts of each language, all but every fifth, which set its rejection limit.

        The limit is ``slack`` times what 95% of those stay below, so a few texts with a wrong
        label, which are far from the rest, do not move it.
        """
        self.names = sorted(samples)
        self.numbers = letter_table([t for texts in samples.values() for t in texts])
        own = {n: [letters_of(t, self.numbers) for t in samples[n]] for n in self.names}
        seen = {n: [x for i, x in enumerate(own[n]) if i % 5 != 4] for n in self.names}
        self.levels = self._levels(seen) if seen else []
        kept = [[self._cross_entropy(x).min() for x in own[n][4::5] or own[n] if x.any()] for n in self.names]
        self.limits = [slack * np.quantile(rates or [np.inf], 0.95, method="lower") for rates in kept]

    def _levels(self, seen: dict[str, list[np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per order: sorted n-grams, log P(letter | earlier letters), log weight of the order below after the n-gram."""
        size = len(self.names)
        counts = []  # the highest order counts occurrences, the others the letters seen before the n-gram
        for name in self.names:
            whole = [grams(x, ORDER) for x in seen[name]]
            found = [np.unique(np.concatenate(whole) if whole else np.zeros(0, np.uint32), return_counts=True)]
            for order in range(ORDER - 1, 0, -1):
                found.append(np.unique(found[-1][0] & np.uint32((1 << 8 * order) - 1), return_counts=True))
            counts.append(found[::-1])
        levels, below = [], np.full((1, size), -np.log(256.0))
        for order in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([c[order - 1][0] for c in counts]))
            context = keys >> np.uint32(8)
            groups, place = np.unique(context, return_inverse=True)
            logs, weights = np.empty((len(keys), size)), np.zeros((len(groups), size))
            if order == 1:
                lower = np.repeat(below, len(keys), axis=0)
            else:
                lower = levels[-1][1][np.searchsorted(levels[-1][0], keys & np.uint32((1 << 8 * (order - 1)) - 1))]
            for k in range(size):
                n = np.zeros(len(keys))
                n[np.searchsorted(keys, counts[k][order - 1][0])] = counts[k][order - 1][1]
                total, kinds = np.bincount(place, n, len(groups)), np.bincount(place, n > 0, len(groups))
                rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
                share = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[place]
                logs[:, k] = np.log(share + rest[place] * np.exp(lower[:, k]))
                weights[:, k] = np.log(rest)
            levels.append((keys, logs, groups, weights))
        return levels

    def _log_probabilities(self, found: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full((len(found), len(self.names)), -np.log(256.0))
        keys, logs, groups, weights = self.levels[order - 1]
        if not len(keys):
            return self._log_probabilities(found, 0)
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        out = logs[at]
        if len(missing := np.flatnonzero(keys[at] != found)):
            context = found[missing] >> np.uint32(8)
            g = np.minimum(np.searchsorted(groups, context), len(groups) - 1)
            back = np.where((groups[g] == context)[:, None], weights[g], 0.0)
            out[missing] = back + self._log_probabilities(found[missing] & np.uint32((1 << 8 * (order - 1)) - 1), order - 1)
        return out

    def _cross_entropy(self, letters: np.ndarray) -> np.ndarray:
        """Nats per letter under each language's model."""
        total = np.zeros(len(self.names))
        for at in range(0, len(letters), SLICE):
            start = max(0, at - ORDER + 1)
            found = grams(letters[start : at + SLICE], ORDER)[at - start :]
            total -= self._log_probabilities(found, ORDER).sum(axis=0)
        return total / max(1, len(letters))

    def judge(self, text: str | None, evidence: int = 50) -> tuple[str, float, float | None, bool]:
        """Language, score, cross-entropy, rejected. The score is the language's posterior after
        ``evidence`` letters (or all, if fewer) at the text's mean rate."""
        letters = letters_of(text, self.numbers) if text else np.zeros(0, np.uint8)
        if not letters.any() or not self.names:
            return "und", 0.0, None, True
        rates = self._cross_entropy(letters)
        best = int(rates.argmin())
        score = 1 / np.exp((rates[best] - rates) * min(evidence, len(letters))).sum()
        return self.names[best], float(score), float(rates[best]), bool(rates[best] > self.limits[best])


def learn_languages(labelled: DataFrame, per_language: int = 400, longest: int = 20_000) -> LanguageModels:
    """Models from ``text, lang``: at most ``per_language`` texts each, of up to ``longest`` characters."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").where(F.length("text") <= longest)
    # Each language is sampled in shares, so that a common one does not meet in one task.
    order = Window.partitionBy("lang", F.pmod("key", F.lit(SHARES))).orderBy("key")
    picked = known.select("lang", F.xxhash64("text").alias("key")).distinct().withColumn("nth", F.row_number().over(order))
    picked = staged(picked.where(F.col("nth") <= per_language // SHARES).select("lang", "key"), "language-sample")
    sample = known.withColumn("key", F.xxhash64("text")).join(picked, ["lang", "key"]).groupBy("lang", "key").agg(F.first("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "key").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return LanguageModels(samples)


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred, score, cross_entropy, rejected`` added.

    Null texts and texts without a letter are ``und``, score 0 and rejected; so is everything
    when nothing was learned. Input columns named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(RESULT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        return pd.DataFrame([known.judge(t) for t in texts], columns=["lang_pred", "score", "cross_entropy", "rejected"])

    added = ("lang_pred", "score", "cross_entropy", "rejected")
    kept = [c for c in docs.columns if c.lower() not in added]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), judge(F.col(text)).alias("judged"))
    return rows.select("row.*", "judged.*")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters."""
    docs = table(spark, folder, "documents")
    models = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), models).drop("text")
