"""Runs of repeated words: stretches in which the same words come again and again.

A run has a smallest period q, is at least two periods long, and ends where a neighbouring
word would break the period. A text is first compressed to a grammar: pairs of neighbouring
symbols that occur most often become new symbols until one is left. Each run crosses the
middle of some symbol, so runs are sought there alone, once for a symbol however often it
occurs, and then carried over to all its places in the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def repeated_stretches(words: Sequence, shortest: int) -> Iterator[tuple[int, int]]:
    """Stretches ``start, end`` of at least ``shortest`` words, each of which occurs twice or more in its stretch.

    Every word of a run occurs twice in the run, so runs lie inside these stretches.
    """
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < shortest:
            continue
        part = words[start:end]
        counts = Counter(part)
        once = [start + n for n, word in enumerate(part) if counts[word] == 1]
        if once:
            todo.extend(zip([start, *[n + 1 for n in once]], [*once, end]))
        else:
            yield start, end


def compress(words: list[int]) -> tuple[dict[int, tuple[int, int]], int]:
    """A grammar for the words: what each new symbol stands for, in order of making, and the symbol for all of them.

    Words are numbers from 0 up, and new symbols are negative. Each round replaces the most
    frequent pairs of neighbours, but none that could overlap a more frequent one, so equal
    stretches are replaced alike.
    """
    rules: dict[int, tuple[int, int]] = {}
    symbols = words
    while len(symbols) > 1:
        lefts, rights, made = set(), set(), {}
        for (a, b), many in Counter(zip(symbols, symbols[1:])).most_common():
            if many == 1 and made:
                break  # pairs that occur once wait until no other is left
            if a not in rights and b not in lefts:
                lefts.add(a)
                rights.add(b)
                made[a, b] = -1 - len(rules)
                rules[made[a, b]] = (a, b)
        shorter, at = [], 0
        while at < len(symbols):
            new = made.get((symbols[at], symbols[at + 1])) if at + 1 < len(symbols) else None
            shorter.append(symbols[at] if new is None else new)
            at += 1 if new is None else 2
        symbols = shorter
    return rules, symbols[0]


def match_lengths(symbols: list) -> list[int]:
    """For each position, how many symbols from there on equal the first ones (the Z function)."""
    found = [len(symbols)] + [0] * (len(symbols) - 1)
    left = right = 0
    for at in range(1, len(symbols)):
        n = min(found[at - left], right - at) if at < right else 0
        while at + n < len(symbols) and symbols[n] == symbols[at + n]:
            n += 1
        found[at] = n
        if at + n > right:
            left, right = at, at + n
    return found


def crossing_runs(left: list[int], right: list[int], shortest: int) -> dict[tuple[int, int], int]:
    """Runs ``(start, end): period`` across the middle of ``left + right``, with each one's smallest period."""
    middle, end = len(left), len(left) + len(right)
    runs: dict[tuple[int, int], int] = {}

    def keep(period: int, first: int, last: int) -> None:
        if last - first >= max(shortest, 2 * period):
            runs[first, last] = min(period, runs.get((first, last), period))

    if right[0] in left:  # a whole period before the middle
        back = match_lengths(left[::-1])
        ahead = match_lengths([*right, None, *left, *right])
        for at, word in enumerate(left):
            if word == right[0]:
                period = middle - at
                before = back[period] if period < middle else 0
                keep(period, at - before, middle + ahead[len(right) + 1 + at])
    if left[-1] in right:  # a whole period after the middle
        ahead = match_lengths(right)
        back = match_lengths([*left[::-1], None, *right[::-1], *left[::-1]])
        for at, word in enumerate(right):
            if word == left[-1]:
                period = at + 1
                after = ahead[period] if period < len(right) else 0
                keep(period, middle - back[end + 1 - period], middle + period + after)
    return runs


def find_runs(words: Sequence, shortest: int = 12) -> list[tuple[int, int, int]]:
    """All runs ``start, length, period`` of at least ``shortest`` words, by start and then period."""
    found: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for first, last in repeated_stretches(words, shortest):
        numbers: dict = {}
        stretch = [numbers.setdefault(w, len(numbers)) for w in words[first:last]]
        rules, whole = compress(stretch)
        text = {n: [n] for n in numbers.values()}
        runs = {}
        for symbol, (a, b) in rules.items():
            runs[symbol] = crossing_runs(text[a], text[b], shortest)
            text[symbol] = text[a] + text[b]
        places = defaultdict(list, {whole: [first]})
        for symbol in reversed(rules):  # a symbol is made before those that contain it
            a, b = rules[symbol]
            for (start, end), period in runs[symbol].items():
                found[period].extend((at + start, at + end) for at in places[symbol])
            for part, shift in ((a, 0), (b, len(text[a]))):
                if part < 0:
                    places[part].extend([at + shift for at in places[symbol]])
            del places[symbol]
    smallest: dict[tuple[int, int], int] = {}
    for period in sorted(found):
        start = end = -1
        for a, b in [*sorted(found[period]), (len(words) + 1, 0)]:
            if end - a >= period:  # two stretches that share a whole period are one
                end = max(end, b)
            else:
                if start >= 0:
                    smallest.setdefault((start, end), period)
                start, end = a, b
    return sorted((a, b - a, period) for (a, b), period in smallest.items())


def collapsed(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """The words without the repeats: of each run only its first period stays, if no other run repeats it."""
    gone = bytearray(len(words))
    for start, length, period in runs:
        gone[start + period : start + length] = b"\1" * (length - period)
    return [w for w, g in zip(words, gone) if not g]


def with_runs(docs: DataFrame, text: str = "text", shortest: int = 12) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``runs`` and ``collapsed``, the text without its repeats.

    Words are what ASCII white space separates, numbered from 0, and are compared exactly.
    ``runs`` holds ``start, length, period`` of each run, by start and then period. The words
    of ``collapsed`` are joined by single spaces. Null and wordless texts have no runs and an
    empty ``collapsed``. Input columns with these three names are replaced.
    """

    @F.pandas_udf(FOUND)
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                words = (t or "").encode().split()
                runs = find_runs(words, shortest)
                rows.append((len(words), runs, b" ".join(collapsed(words, runs)).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    kept = [c for c in docs.columns if c.lower() not in ("n_words", "runs", "collapsed")]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], detect(F.col(text)).alias("found of runs"))
    return found.select(*[F.col(f"`{c}`") for c in kept], F.col("found of runs.*"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("often"))))
    found = with_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.often")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
