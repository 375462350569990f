"""Topics of texts by expectation-maximisation, the maximum a posteriori form of latent Dirichlet allocation.

A topic gives each term of the vocabulary a weight.  Texts stay where they are, as sparse term counts: in each round a
task finds how its texts spread over the topics by the present weights, and sends only sums by term.  The weights,
``k`` numbers a term, are what the driver and every task hold besides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the tasks, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Times that a text's topics are adjusted to the weights, from an even spread: while the weights still
# change, and by the final ones.
TRAINING_STEPS, STEPS = 5, 20
# About as many term counts are looked at together as fit a processor's cache.
BLOCK = 1 << 11
# What the priors add to each count of a term in a topic.
TERM_PRIOR = 0.1


def _text_prior(k: int) -> float:
    """What the prior adds to each count of a topic in a text."""
    return 50.0 / k


def _blocks(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(texts, where each begins, terms, counts) of some texts at a time; those without terms are left out."""
    slots, values = vectors.field("indices"), vectors.field("values").flatten().to_numpy()
    lengths, terms = np.diff(slots.offsets.to_numpy()), slots.flatten().to_numpy()
    texts = np.flatnonzero(lengths)
    ends = np.cumsum(lengths[texts])
    for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // BLOCK)) + 1):
        if len(some):
            begin, starts = ends[some[0]] - lengths[texts[some[0]]], ends[some] - lengths[texts[some]]
            yield texts[some], starts - begin, terms[begin:ends[some[-1]]], values[begin:ends[some[-1]]]


def _spread(weights: np.ndarray, counts: np.ndarray, starts: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How strongly each text is about each topic, with its prior, and the text of each count; ``weights`` has a row for each count."""
    k = weights.shape[1]
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(counts))))
    near = np.repeat(np.add.reduceat(counts, starts)[:, None] / k + _text_prior(k), k, axis=1)
    for _ in range(steps):
        fit = counts / np.einsum("ij,ij->i", weights, near[owner])
        near = near * np.add.reduceat(weights * fit[:, None], starts) + _text_prior(k)
    return near, owner


def _term_sums(shared):
    """(term, s0, s1...): how often a task's texts use each term for each topic."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        sums = np.zeros_like(weights)
        for batch in batches:
            for _, starts, terms, counts in _blocks(batch.column(0)):
                own = weights[terms]
                near, owner = _spread(own, counts, starts, TRAINING_STEPS)
                used = own * near[owner]
                used *= (counts / used.sum(axis=1))[:, None]
                order = np.argsort(terms, kind="stable")
                found, first = np.unique(terms[order], return_index=True)
                sums[found] += np.add.reduceat(used[order], first)
        found = np.flatnonzero(sums.any(axis=1))
        for some in np.array_split(found, 1 + len(found) // 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *(pa.array(s) for s in sums[some].T)], ["term", *(f"s{i}" for i in range(sums.shape[1]))])
    return of_task


def fit_topics(texts: DataFrame, counts: str, n_terms: int, k: int, seed: int, rounds: int = 20) -> np.ndarray:
    """The weight of each term (row) in each of ``k`` topics (column); a topic's weights sum to 1."""
    weights = np.random.default_rng(seed).standard_exponential((n_terms, k))
    weights /= weights.sum(axis=0)
    names = [f"s{i}" for i in range(k)]
    for _ in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        parts = texts.select(counts).mapInArrow(_term_sums(shared), "term int, " + ", ".join(f"{s} double" for s in names))
        found = parts.groupBy("term").agg(*(F.sum(s).alias(s) for s in names)).toArrow()
        shared.destroy()
        weights = np.full((n_terms, k), TERM_PRIOR)
        weights[found["term"].to_numpy()] += np.column_stack([found[s].to_numpy() for s in names])
        weights /= weights.sum(axis=0)
    return weights


def text_shares(texts: DataFrame, keep: list[str], counts: str, weights: np.ndarray, name: str) -> DataFrame:
    """(keep..., name): each text's share of every topic; they sum to 1, and are all alike for a text without terms."""
    shared, k = texts.sparkSession.sparkContext.broadcast(weights), weights.shape[1]

    def of_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shares = np.full((batch.num_rows, k), 1.0 / k)
        for rows, starts, terms, n in _blocks(batch.column(len(keep))):
            near = _spread(shared.value[terms], n, starts, STEPS)[0]
            shares[rows] = near / near.sum(axis=1, keepdims=True)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, shares.size + 1, k), pa.int32()), pa.array(shares.ravel()))
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*keep, name])

    types = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in keep)
    return texts.select(*keep, counts).mapInArrow(lambda batches: map(of_batch, batches), f"{types}`{name}` array<double>")
