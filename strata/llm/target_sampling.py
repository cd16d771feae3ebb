"""Drawing the documents most like a target collection, by the n-grams that both use.

Every run of one to three words falls into one of a fixed number of buckets. A bucket gains
by being more frequent in the target than in the documents, and a document weighs the sum of
its buckets' gains. Random noise of the Gumbel distribution turns taking the highest scores
into drawing without replacement, with chances in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table
from strata.llm.staging import staged
from strata.operators.row_ids import ordered_row_ids

BUCKETS = 10_000
LONGEST_RUN = 3  # words
BLOCK = 4 << 20  # bytes of text that are hashed together
MOST_STEPS = 48  # bytes of a word that are taken in together with those of other words
CRC_TABLE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
# Every byte as it counts: letters in lower case, digits and all bytes beyond ASCII as they are, others as 0.
WORD_BYTES = np.array([ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 0 for b in range(128)] + [*range(128, 256)], np.uint8)


def text_blocks(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in order, in blocks of about ``BLOCK`` bytes, each with the number of texts before it."""
    block, size, first = [], 0, 0
    for n, text in enumerate(texts):
        block.append((text or "").encode())
        size += len(block[-1])
        if size >= BLOCK:
            yield first, block
            block, size, first = [], 0, n + 1
    if block:
        yield first, block


def feed(state: np.ndarray, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC registers after taking in one word each: a byte of all words at a time, then the rest of the longest words."""
    state, order = state.copy(), np.argsort(-lengths, kind="stable")
    longer = np.searchsorted(-lengths[order], -np.arange(MOST_STEPS + 1), side="left")
    for n, many in enumerate(longer[:-1]):
        at = order[:many]
        state[at] = CRC_TABLE[(state[at] ^ text[starts[at] + n]) & 0xFF] ^ (state[at] >> 8)
    for at in order[: longer[-1]]:
        rest = text[starts[at] + MOST_STEPS : starts[at] + lengths[at]]
        state[at] = ~np.uint32(zlib.crc32(rest, int(~state[at])))
    return state


def run_buckets(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``buckets`` and ``text number`` of every run of words in the texts, and the words of each text."""
    joined = WORD_BYTES[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff((joined != 0).astype(np.int8), prepend=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    state, found, owners = np.full(len(starts), 0xFFFFFFFF, np.uint32), [], []
    for n in range(LONGEST_RUN):
        if n:  # longer by a space and one more word, if the text has one
            state = CRC_TABLE[(state[:-1] ^ 32) & 0xFF] ^ (state[:-1] >> 8)
        state = feed(state, joined, starts[n:], lengths[n:])
        whole = owner[: len(state)] == owner[n:]
        found.append((~state[whole]) % buckets)
        owners.append(owner[n:][whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, column: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket: one row per task and bucket, added up by Spark."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch["text"]):
                total += np.bincount(run_buckets(block, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "many": total[used]})

    counted = texts.select(F.col(column).alias("text")).mapInPandas(count, "bucket long, many long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("many").alias("many")).collect():
        totals[row["bucket"]] = row["many"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more likely the target is to use each bucket, rounded down."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for rows of ``doc_id, text``."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                found, owner, words = run_buckets(block, len(gains))
                weight = np.bincount(owner, gains[found], minlength=len(block)).astype(np.int64)
                rows = batch.iloc[first : first + len(block)][["doc_id"]]
                yield rows.assign(n_words=words, n_features=np.bincount(owner, minlength=len(block)), weight=weight)

    return docs.mapInPandas(of, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise that depends on the key alone, a thousand times its size and rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def best_first() -> list[Column]:
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]


def among_highest(scored: DataFrame, wanted: int, error: float = 0.001) -> Column:
    """Condition for the ``wanted`` rows of highest ``score``, ties to the smaller ``doc_id``, and rows equal to the last of them.

    A quantile sketch gives scores that should enclose the last wanted one. Exact counts of the
    rows above and inside tell whether they do; if not, the bracket is widened. Only the rows
    inside are sorted, to find where to cut. ``wanted`` is at least 1 and at most the number of rows.
    """
    share, width = 1 - wanted / scored.count(), 2 * error
    score = F.col("score")
    while True:
        low, high = scored.stat.approxQuantile("score", [max(0.0, share - width), min(1.0, share + width)], error)
        counts = [F.count(F.when(score > high, 1)), F.count(F.when(score.between(low, high), 1))]
        above, inside = scored.agg(*counts).first()
        if above < wanted <= above + inside:
            break
        width *= 4
    bracket = scored.where(score.between(low, high)).select("score", "doc_id")
    last = ordered_row_ids(bracket, best_first(), name="place").where(F.col("place") == wanted - above).first()
    tied = F.lit(True) if last["doc_id"] is None else F.coalesce(F.col("doc_id") <= last["doc_id"], F.lit(False))
    return (score > last["score"]) | ((score == last["score"]) & tied)


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score``, and ``rank`` for those drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words, rounded down.
    ``target`` has a column named ``text``. Words are ASCII letters and digits, without regard
    to ASCII case, and all characters beyond ASCII. Null and empty texts have no features and
    weigh 0. Rows that share an id share its noise and are drawn one by one; rows with a null id
    come last among equal scores. An empty target makes all buckets equally likely there. Other
    columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(rows, "text"), bucket_counts(target, "text"))
    scored = weigh(rows, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = staged(scored, "target-scores")
    able = scored.where(F.col("n_words") >= least_words)
    wanted = percent * able.count() // 100
    drawn = F.lit(False)
    if wanted:
        drawn = (F.col("n_words") >= least_words) & among_highest(able, wanted)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = ordered_row_ids(scored.where(drawn).select(*columns), best_first(), name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored against the benchmark's texts, and one in twenty drawn."""
    return draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
