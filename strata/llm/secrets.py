"""Finding credentials in text: fixed patterns, and literals assigned to sensitive names."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table

KINDS = ("assign", "access", "hex", "literal")

# A keyword, a separator and a value; the value needs eight characters.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Source and configuration syntax: name = "literal", "name": 'literal', name := other, NAME=bare,
# name: type = "literal", names["name"] = "literal", NAME=${OTHER}.
TYPE = r"""[&*]?(?:'\w+\x20)?[A-Za-z_][\w.]*(?:\[[^=\n]{0,60}?\]|<[^=\n]{0,60}?>)?"""
STATEMENT = re.compile(
    r"""(?P<name>[A-Za-z_][\w.-]*)["']?\]?\??"""
    rf"""(?:\s{{0,8}}:\s{{0,8}}{TYPE}(?:\x20?\|\x20?{TYPE}){{0,4}}(?=\s{{0,8}}=[^=>]))?"""
    r"""\s{0,8}(?::=|=>|[:=])\s{0,8}"""
    r"""(?:"(?P<double>[^"\n]*)"|'(?P<single>[^'\n]*)'|(?P<bare>\$\{\w+\}|[A-Za-z0-9+/_.=$-]+))"""
)
NAME_START = re.compile(r"""[\w.-]*["']?\]?\??\s{0,8}\Z""")
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")

# How strongly a part of a name says that its value is a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.5, "auth": 0.5, "access": 0.4, "api": 0.4, "key": 0.4,
}


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def statements(text: str):
    """``name, start, end, quoted`` of every assignment. Only places around a separator are read."""
    at = 0
    for mark in re.finditer(r"[:=]", text):
        if mark.start() < at:
            continue
        low = max(at, mark.start() - 120)
        name = NAME_START.search(text, low, mark.start())
        if found := STATEMENT.match(text, name.start()):
            part = found.lastgroup
            yield found["name"], found.start(part), found.end(part), part != "bare"
            at = found.end()


def name_score(name: str) -> float:
    return sum(SENSITIVE.get(p.lower(), 0.0) for p in PARTS.findall(name))


def literal_score(value: str) -> float:
    """0 to 1: long values that mix many different characters are more likely credentials."""
    if len(value) < 8 or not value.isprintable() or " " in value:
        return 0.0
    mixed = sum(any(f(c) for c in value) for f in (str.islower, str.isupper, str.isdigit)) / 3
    return (min(len(set(value)), 12) / 12 + mixed) / 2


def assigned_spans(text: str, threshold: float = 0.5) -> list[tuple[int, int, str]]:
    """Literals whose own name, or a name that they reach through other names, is sensitive."""
    constants: dict[str, tuple[int, int]] = {}
    spans = set()
    for name, start, end, quoted in statements(text):
        value = text[start:end]
        other = value.strip("${}") if value.startswith("$") else "" if quoted else value
        if other in constants:
            start, end = constants[other]
        elif value.startswith("${") and not quoted:
            continue  # set elsewhere
        constants[name] = (start, end)
        if (weight := name_score(name)) and min(weight, 1.0) * literal_score(text[start:end]) >= threshold:
            spans.add((start, end, "literal"))
    return sorted(spans)


def secret_row(text: str | None) -> tuple[int, int, int, str, str]:
    text = text or ""
    order = lambda span: (span[0], KINDS.index(span[2]), span[1])
    written = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=order))
    base = fixed_spans(text)
    counts = [sum(kind == k for _, _, kind in base) for k in KINDS[:3]]
    return (*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(base + assigned_spans(text)))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the number of matches per fixed pattern, and all spans, added.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, ordered by start; ``base_sha256``
    digests those of the fixed patterns. A null text counts as empty. Input columns named
    like an added one are replaced.
    """
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([secret_row(t) for t in texts], columns=names)

    kept = [c for c in docs.columns if c.lower() not in names]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), scan(F.col(text)).alias("found"))
    return rows.select("row.*", "found.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document."""
    return find_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
