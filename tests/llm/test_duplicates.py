"""Near-duplicates, repeated passages and boilerplate lines against brute force on small rows."""

import hashlib
import random

import xxhash
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.fingerprints import close_fingerprints, near_duplicates, simhash
from strata.llm.line_filter import drop_site_boilerplate
from strata.llm.repeats import repeat_groups, without_repeats
from strata.llm.staging import staged

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def components_by_hand(nodes, linked):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100, n) for n in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert got == components_by_hand({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def fingerprint_by_hand(text):
    low = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = (text or "").encode().translate(low).split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    base = sentence(rng, 400)
    texts = [None, "", " \t\n", "One", "one two", base, base.upper(), base + " tail", base.replace("alpha", "ALPHA", 3)]
    texts += [sentence(rng, 300) + " end" * k for k in range(3)] + [base.replace("beta mu", "beta nu", 1), sentence(rng, 700)]
    rows = [(n, t, "x") for n, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    prints = [fingerprint_by_hand(t) for t in texts]
    assert [simhash(t) for t in texts] == prints
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    name = components_by_hand(range(len(texts)), linked)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        n: (f"{prints[n]:016x}", name[n]) for n in range(len(texts))
    }


def kept_by_hand(rows, length):
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        earlier = [(t or "").encode() for d, t in rows if d is not None and (doc is None or d < doc)]
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if any(data[i : i + length] in e for e in earlier):
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    shared = sentence(rng, 30)
    rows = [(n, sentence(rng, 25) + shared[rng.randrange(40) :] + sentence(rng, rng.randrange(20))) for n in range(25)]
    rows += [(30, "a" * 500), (31, "b" + "a" * 180), (32, None), (33, ""), (34, "é" * 40), (35, "é" * 60), (36, shared), (36, shared), (None, shared)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    for block_bytes in (1_000, 1 << 20):
        got = without_repeats(df, block_bytes=block_bytes).drop("kept").collect()
        assert sorted(map(tuple, got), key=str) == kept_by_hand(rows, 50)
    assert without_repeats(df.limit(0)).count() == 0


def test_repeat_groups_are_maximal_and_complete():
    rng = random.Random(4)
    texts = [bytes(rng.choice(b"ab") for _ in range(40)) for _ in range(6)] + [b"", b"ab"]
    got = {}
    for size, owner, at in repeat_groups(texts, 9):
        places = frozenset(zip(owner.tolist(), at.tolist()))
        got[texts[owner[0]][at[0] : at[0] + size]] = places
    found = {}
    for n, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(i + 9, len(text) + 1):
                found.setdefault(text[i:j], set()).add((n, i))
    want = {}
    for s, places in found.items():
        before = {texts[n][i - 1] if i else (n, i) for n, i in places}
        after = {texts[n][i + len(s)] if i + len(s) < len(texts[n]) else (n, i) for n, i in places}
        if len(places) > 1 and len(before) > 1 and len(after) > 1:
            want[s] = frozenset(places)
    assert got == want


def test_boilerplate_lines(spark):
    rows = [(n, "a", f"menu\nown {n}\n\n menu", 1) for n in range(9)] + [(9, "a", None, 1), (10, None, "menu", 1), (11, "b", "menu\nx", 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, LINES_removed int")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_site_boilerplate(df, ratio=0.5, least_pages=3).collect()}
    assert got == {n: (f"own {n}\n", 2) for n in range(9)} | {9: (None, 0), 10: ("menu", 0), 11: ("menu\nx", 0)}
    assert drop_site_boilerplate(df.limit(0)).count() == 0


def test_copies_of_a_page_are_not_boilerplate(spark):
    page = "\n".join(f"paragraph {k} of the copied page" for k in range(6))
    texts = [page] * 20 + [f"{page}\nprinted {n}" for n in range(20)] + [f"menu\nown text {n}" for n in range(300)]
    df = spark.createDataFrame([(n, "a", t) for n, t in enumerate(texts)], "doc_id long, source string, text string")
    got = {r["doc_id"]: r["text"] for r in drop_site_boilerplate(df).collect()}
    assert got == {n: t.removeprefix("menu\n") for n, t in enumerate(texts)}
    only_copies = df.where("doc_id < 20 OR doc_id >= 40")
    assert {r["text"] for r in drop_site_boilerplate(only_copies).where("doc_id < 20").collect()} == {page}


def test_fingerprint_probes_are_not_broadcast(spark):
    # Each of these few fingerprints is looked up 66 times, which the stored size does not show.
    prints = staged(spark.range(1000).select(F.xxhash64("id").alias("print")), "few-fingerprints")
    pairs = close_fingerprints(prints, "print")
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
