"""Credentials in texts, found over an inverted index of character trigrams.

A regular expression whose matches must hold certain trigrams is tried only on texts that have
them.  From each pattern a Boolean query is derived: every literal that a match can't do without
gives the conjunction of its trigrams, and alternatives give a disjunction.  Each batch of texts
gets an index with a posting list (one bit per text) for every trigram that some query names;
intersecting and uniting the lists leaves the candidates, on which the pattern itself decides.
A pattern without a mandatory trigram is tried on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

# A query: None (every text), a trigram, or ("and" | "or", queries).
Query = None | str | tuple


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the match or of the group ``value``."""

    kind: str
    pattern: str
    least: int = 0
    value: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)

# Published prefixes of tokens that services issue, private keys, and credentials inside addresses.
MORE_RULES = (
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s:,-]*?-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("address", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:[^\s:/@]{3,64}@"),
)


def _join(how: str, queries: list[Query]) -> Query:
    if how == "or" and None in queries:
        return None
    queries = list(dict.fromkeys(q for q in queries if q is not None))
    return None if not queries else queries[0] if len(queries) == 1 else (how, *queries)


def _literal(text: str) -> Query:
    """All trigrams of a literal; None if it is too short, or not ASCII."""
    return _join("and", [text[i : i + 3] for i in range(len(text) - 2)]) if text.isascii() else None


def trigram_query(pattern: str) -> Query:
    """What lower-cased text must hold if ``pattern`` matches in it.

    Unknown constructs (look-around, back references) demand nothing, which is always safe.
    """

    def walk(items) -> Query:
        found, run = [], ""
        for op, value in items:
            if op is ops.LITERAL:
                run += chr(value).lower()
                continue
            found.append(_literal(run))
            run = ""
            if op is ops.SUBPATTERN:
                found.append(walk(value[3]))
            elif op is ops.BRANCH:
                found.append(_join("or", [walk(branch) for branch in value[1]]))
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
                found.append(walk(value[2]))
        return _join("and", [*found, _literal(run)])

    return walk(parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1:])) if query else set()


class TrigramIndex:
    """Posting lists of the chosen trigrams over a batch of lower-cased texts."""

    def __init__(self, texts: list[str], trigrams: set[str]):
        self.size = len(texts)
        self.postings = {t: np.fromiter((t in text for text in texts), bool, self.size) for t in trigrams}

    def candidates(self, query: Query) -> np.ndarray:
        if query is None:
            return np.ones(self.size, bool)
        if isinstance(query, str):
            return self.postings[query]
        return (np.logical_and if query[0] == "and" else np.logical_or).reduce([self.candidates(q) for q in query[1:]])


def find_secrets(df: DataFrame, key: str, text: str, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets in every row's whole text.

    Per rule, matches are taken from the left without overlap, and those that are too short are
    dropped; spans of different rules may overlap.  A null or empty text has none.  Each row of
    ``df`` gives one row, repeated or not.

    Returns id and spans: (kind, start, end) by start, then in the order of the rules; positions
    count code points and the end is exclusive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in _spans(b.column(1).to_pylist(), rules)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, SPANS)], names=["id", "spans"])

    return df.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {df.schema[key].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )


def mask_secrets(df: DataFrame, text: str, mask: str = "[secret]", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``df`` with each stretch of secrets in ``text`` replaced by ``mask``; null texts stay null."""

    def masked(body: str | None, spans: list[tuple]) -> str | None:
        parts, at = [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [body[at:start], mask]
            at = max(at, end)
        return "".join([*parts, body[at:]]) if spans else body

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.schema.get_field_index(text)
            bodies = b.column(at).to_pylist()
            texts = pa.array([masked(t, s) for t, s in zip(bodies, _spans(bodies, rules), strict=True)], b.column(at).type)
            yield b.set_column(at, b.schema.field(at), texts)

    return df.mapInArrow(run, df.schema)


def _spans(bodies: list[str | None], rules: tuple[Rule, ...]) -> list[list[tuple]]:
    queries = [trigram_query(r.pattern) for r in rules]
    texts = [t or "" for t in bodies]
    index = TrigramIndex([t.lower() for t in texts], set().union(*map(_trigrams, queries)))
    found: list[list[tuple]] = [[] for _ in texts]
    for rule, query in zip(rules, queries, strict=True):
        find = rule.compiled().finditer
        for i in np.flatnonzero(index.candidates(query)):
            found[i] += [(rule.kind, *m.span()) for m in find(texts[i]) if m.end(rule.value) - m.start(rule.value) >= rule.least]
    for spans in found:
        spans.sort(key=lambda s: s[1])
    return found
