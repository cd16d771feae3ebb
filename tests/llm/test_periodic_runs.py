"""Runs found through the grammar equal those of a plain search over every period."""

import random

from pyspark.sql import functions as F

from strata.llm.periodic_runs import collapsed, compress, find_runs, with_runs


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for n, equal in enumerate(same):
            if equal and start is None:
                start = n
            if not equal and start is not None:
                if n + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, n + period), period)
                start = None
    return sorted((a, b - a, period) for (a, b), period in found.items())


def test_runs_match_a_plain_search():
    rng = random.Random(31)
    for _ in range(2_000):
        words = [rng.randint(0, rng.randint(1, 4)) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.6:
            first = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - first) // 2))
            words = words[:first] + [words[first + i % period] for i in range(len(words) - first)]
        for shortest in (2, 5, 12):
            assert find_runs(words, shortest) == plain_runs(words, shortest), words


def test_grammar_gives_the_words_back():
    rng = random.Random(32)
    words = [rng.randint(0, 3) for _ in range(500)] * 3
    rules, whole = compress(words)
    spell = lambda s: [s] if s >= 0 else spell(rules[s][0]) + spell(rules[s][1])
    assert spell(whole) == words


def test_repeats_are_cut_from_texts(spark):
    chant = "la  li\tlu " * 5
    texts = [None, "", " \n", "one two three", chant, "intro " + chant + "end", "x " * 11, "x " * 12, "né " * 60_000, "a\x1cb " * 12]
    df = spark.createDataFrame([(n, t, "-") for n, t in enumerate(texts)], "n long, text string, Runs string")
    got = {r["n"]: r for r in with_runs(df).collect()}
    assert with_runs(df).columns == ["n", "text", "n_words", "runs", "collapsed"]
    assert [got[n]["collapsed"] for n in range(8)] == ["", "", "", "one two three", "la li lu", "intro la li lu end", " ".join("x" * 11), "x"]
    assert [tuple(r) for r in got[5]["runs"]] == [(1, 15, 3)] and [tuple(r) for r in got[8]["runs"]] == [(0, 60_000, 1)]
    assert got[9]["collapsed"] == "a\x1cb" and got[0]["n_words"] == 0
    assert with_runs(df.limit(0)).where(F.size("runs") > 0).count() == 0


def test_a_word_stays_if_no_run_repeats_it():
    words = list("abababababab" "cabababababab")
    runs = find_runs(words)
    assert collapsed(words, runs) == [w for n, w in enumerate(words) if not any(s + p <= n < s + k for s, k, p in runs)]
