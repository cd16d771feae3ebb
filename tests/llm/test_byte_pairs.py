"""Token ids equal those of the tiktoken library, and decode to the text they came from."""

import base64
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm.byte_pairs import PATTERN, BytePairs, decode_ids, encode_texts, multilingual_vocabulary

PARTS = [
    " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "a", "b", "ab", "the", "ing", " tion", "aaaa", "'s", "'", "1", "23", "é", "ñ",
    "Ж", "中", "文", "!", "?", "...", "=", "_", "😀", "é", "<|endoftext|>", "Don't,",
]


@pytest.fixture(scope="module")
def vocabulary():
    return multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected(vocabulary):
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in vocabulary.splitlines())}
    return tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_texts_in_a_table(spark, vocabulary, expected):
    rng = random.Random(11)
    texts = [None, "", " ", "a" * 50_000, "ab" * 20_000, " " * 9_000, "é" * 9_000, "word " * 100_000]
    texts += ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(3_000)]
    df = spark.createDataFrame([(n, t, "-") for n, t in enumerate(texts)], "n long, text string, IDS string")
    made = df.select("n", "text", encode_texts("text", vocabulary).alias("made"))
    for row in made.select("*", decode_ids("made", vocabulary).alias("back")).collect():
        assert row["made"] == expected.encode_ordinary(row["text"] or ""), row["text"]
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_empty_table_and_null_ids(spark, vocabulary):
    df = spark.createDataFrame([], "text string")
    assert df.select(encode_texts("text", vocabulary)).count() == 0
    nothing = spark.range(1).select(decode_ids(F.lit(None).cast("array<int>"), vocabulary).alias("back"))
    assert nothing.first()["back"] is None


def test_small_memories_change_nothing(vocabulary, expected, monkeypatch):
    monkeypatch.setitem(BytePairs.encode_chunk.__globals__, "MOST_KEPT", 5)
    encoder, rng = BytePairs(vocabulary), random.Random(12)
    for _ in range(300):
        text = "".join(rng.choices(PARTS, k=20))
        ids = encoder.encode(text)
        assert [int.from_bytes(ids[n : n + 4], "little") for n in range(0, len(ids), 4)] == expected.encode_ordinary(text)
