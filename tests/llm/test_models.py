"""Packing, language-model scores and nearest neighbours on small rows."""

import builtins
import math
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from strata.llm.neighbours import nearest_neighbours
from strata.llm.packing import cut_texts, pack_documents, plan_slots, word_tokenizer

TEXTS = [None, "", "a\x1cb word\x1f, x\x85y", "Hello, world... don't (stop)?). <|endoftext|>x", "naïve café İ ß 12345", "one two  three\n" * 300, "a", "a"]


def test_packing_round_trip(spark):
    df = spark.createDataFrame([(n, t, 1) for n, t in enumerate(TEXTS)], "doc_id long, text string, block int")
    got = pack_documents(df, word_tokenizer(), capacity=128).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    want = set()
    for n, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 128)):
            part = ids[at : at + 128]
            want.add((n, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got} == want and len(got) == len(want)
    used = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 128
    assert pack_documents(df.limit(0), word_tokenizer()).count() == 0


def test_cutting_texts_leaves_no_words_in_memory():
    definition, made = Path(word_tokenizer()).read_text(), 0
    tracemalloc.start()
    for block in range(2):  # the first one also loads what stays
        before = tracemalloc.get_traced_memory()[0]
        texts = pd.DataFrame({"doc_id": [1], "text": [" ".join(f"w{block}x{n}" for n in range(20_000))]})
        made += sum(len(pieces) for pieces in cut_texts([texts], definition, 2048, 0, block))
        del texts
        left = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert made > 20 and left < 500_000


def test_plan_is_best_fit():
    rng = random.Random(8)
    lengths = [min(100, int(rng.paretovariate(0.7) * 3)) for _ in range(5_000)]
    slots = plan_slots(Counter(lengths), 100)
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [n for n, room in enumerate(free) if room >= length]
        if fits:
            free[min(fits, key=lambda n: free[n])] -= length
        else:
            free.append(100 - length)
    assert 1 + max(s[4] + (s[2] - s[1]) // s[3] - 1 for s in slots) == len(free)
    assert sum(s[2] - s[1] for s in slots) == len(lengths)


def test_nearest_neighbours_reach_nine_tenths(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[300:360] = vectors[300]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [0.0] * 16, ""), (902, [float("nan")] * 16, ""), (903, [None] * 16, ""), (904, [1.0], "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part string")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), nearest=10, piece_rows=50).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [n for n in np.lexsort((np.arange(600), -scores)) if n != q][:10]
        assert sorted(got[q]) == list(range(1, 11))
        assert all(abs(scores[n] - s) < 1e-9 for n, s in got[q].values())
        hits += len({n for n, _ in got[q].values()} & set(best))
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_queries_meet_vectors_in_blocks(spark):
    vectors = np.random.default_rng(12).normal(size=(300, 8))
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = [sorted(map(tuple, nearest_neighbours(df, df, nearest=5, query_rows=n).collect())) for n in (1_000, 40)]
    assert found[0] == found[1] and len(found[0]) == 1_500


def test_isolated_vectors_get_all_their_neighbours(spark):
    rng = np.random.default_rng(13)
    centre = rng.normal(size=16)
    vectors = [*(centre + rng.normal(0, 0.02, (1_000, 16))), -centre]
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert nearest_neighbours(df, df.where("vec_id = 1000")).count() == 20
