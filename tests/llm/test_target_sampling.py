"""Scores and draws equal a plain reading of the definition, one run of words at a time."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm.target_sampling import among_highest, draw_like_target

WORDS = ["the", "The", "of", "naïve", "x1", "42", "Жук", "ÀÉ", "word" * 30, "tail"]
MARKS = [" ", "  ", ", ", "\n", "-", "_", "'"]


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[n : n + k]) for k in (1, 2, 3) for n in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target, percent=5):
    known = {n: features(t) for n, (_, t) in enumerate(docs)}
    s = Counter(b for _, found in known.values() for b in found)
    t = Counter(b for text in target for b in features(text)[1])
    total = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1])))
    rows = []
    for n, (doc_id, _) in enumerate(docs):
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, known[n][1]))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(known[n][1]), weight, score, None, known[n][0]])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = place
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_every_document_scored_and_some_drawn(spark, percent):
    rng = random.Random(21)
    write = lambda k: "".join(rng.choice(WORDS) + rng.choice(MARKS) for _ in range(k))
    docs = [(n, write(rng.randint(0, 60))) for n in range(400)] + [(900, None), (901, ""), (902, "?!"), (903, write(20_000))]
    docs += [(1000 + n, docs[5][1]) for n in range(150)]
    target = [write(30) for _ in range(20)] + [None, ""]
    df = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, Rank int").repartition(5)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted(map(tuple, draw_like_target(df, bench, percent).collect()), key=str)
    assert got == expected(docs, target, percent)


def test_repeated_rows_are_drawn_one_by_one(spark):
    text = "some words " * 20
    df = spark.createDataFrame([(1, text)] * 30 + [(None, text)] * 10, "doc_id long, text string")
    got = draw_like_target(df, df.limit(0), percent=50)
    assert sorted(r["rank"] for r in got.where("rank IS NOT NULL").collect()) == list(range(1, 21))
    assert got.count() == 40
    assert draw_like_target(df.limit(0), df).count() == 0


def test_cut_within_equal_scores_and_beside_a_wrong_bracket(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 7000).alias("score"))
    for wanted in (1, 10, 5_999, 6_000, 6_001, 13_000, 20_000):
        best = sorted(range(20_000), key=lambda n: (-(n // 7000), n))[:wanted]
        got = rows.where(among_highest(rows, wanted, error=0.01)).select("doc_id").collect()
        assert sorted(r["doc_id"] for r in got) == sorted(best)
