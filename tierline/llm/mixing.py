"""Mixing a corpus to target weights of its domains, with soft membership of each document.

A classifier learned from labelled documents gives every document a probability for each
domain. Then projected gradient steps fit one rate per document, how often it is to be used,
so that the expected tokens of each domain meet their target. A document's rate follows from
its probabilities and one number per domain and step, so only those few numbers travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.common import utf8, written

#: Hashed features of a text; labelled documents of each domain that are learned from at most.
FEATURES, MOST_LABELLED = 1_024, 2_000
#: Gradient steps at most, and the relative error of a domain's total that ends them.
STEPS, CLOSE = 60, 1e-3


def features(text: bytes) -> np.ndarray:
    """How often pairs of neighbouring bytes occur in the lower-cased text, on a unit sphere."""
    raw = np.frombuffer(text.lower(), np.uint8).astype(np.int64)
    counts = np.sqrt(np.bincount((raw[:-1] * 251 + raw[1:]) % FEATURES, minlength=FEATURES))
    return counts / max(np.sqrt((counts**2).sum()), 1e-12)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class Mixture:
    """Domains, the classifier's weights and what each gradient step did to the rates."""

    domains: list[str]
    weights: np.ndarray
    least: float
    most: float
    steps: list[np.ndarray] = field(default_factory=list)
    #: By how much, relative to its target, each domain's tokens miss it.
    missed: dict[str, float] = field(default_factory=dict)

    def members(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each domain for each text; a blank text gets the general shares."""
        if not self.domains:
            return np.zeros((len(texts), 0))
        x = np.array([np.append(features(t), 1.0) for t in texts]).reshape(-1, FEATURES + 1)
        return _softmax(x @ self.weights)

    def rates(self, members: np.ndarray) -> np.ndarray:
        """Repeat the projected steps for these documents."""
        rate = np.full(len(members), max(1.0, self.least))
        for step in self.steps:
            rate = np.clip(rate - members @ step, self.least, self.most)
        return rate


def learn_domains(docs: DataFrame, domains: list[str], domain: str, doc_id: str, text: str, least: float, most: float) -> Mixture:
    """Softmax regression on up to MOST_LABELLED documents of each domain, spread by their id."""
    labelled = docs.select(*(F.col(c).alias(a) for c, a in ((domain, "_domain"), (doc_id, "_id"), (text, "_text"))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t).astype("<f4").tobytes() for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.binary())], ["_domain", "x"])

    chosen = [labelled.where(F.col("_domain") == name).select("_domain", "_id").orderBy(F.xxhash64("_id"), "_id")
              .limit(MOST_LABELLED) for name in domains]
    ids = reduce(DataFrame.unionByName, chosen).distinct()
    sample = labelled.join(F.broadcast(ids), ["_domain", "_id"]).select("_domain", "_text").limit(2 * MOST_LABELLED * len(domains))
    rows = sample.mapInArrow(measure, "_domain string, x binary").collect()
    y = np.array([domains.index(r[0]) for r in rows], int)
    x = np.frombuffer(b"".join(r[1] for r in rows), "<f4").reshape(-1, FEATURES).astype(float)
    order = np.lexsort((x[:, 0], x.sum(1), y))
    x, y = np.column_stack([x, np.ones(len(x))])[order], y[order]
    weights = np.zeros((FEATURES + 1, len(domains)))
    truth = np.eye(len(domains))[y]
    for _ in range(300 if len(y) else 0):
        weights -= 4.0 * (x.T @ (_softmax(x @ weights) - truth) / len(y) + 1e-5 * weights)
    return Mixture(domains, weights, least, most)


def fit_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], *, domain: str, doc_id: str = "doc_id",
              text: str = "text", least: float = 1.0, most: float = 8.0) -> Mixture:
    """Fit rates from ``least`` to ``most`` so that domains hold ``targets`` of all expected tokens.

    Tokens are words between white space. The total is the least that can be met with one
    rate for all documents whose likeliest domain is the same, so that the domain which
    exceeds its target the most about keeps its tokens, and the others are repeated until they
    match. Where a domain is so scarce that it would be repeated more than ``most`` times, the
    others are used less instead, down to not at all. A target for a domain without labelled
    words is left out; without any domain, all rates are one. Targets that cannot be met, such
    as those of domains whose texts look alike, are met as well as they can be; ``missed`` says
    how far each domain is off.
    """
    worded = F.col(text).rlike(r"[^\x20\x09-\x0D]") & F.col(domain).isin(list(targets))
    known = {r[0] for r in labelled.where(worded).select(domain).distinct().collect()}
    domains = sorted(known)
    if not domains:
        return Mixture([], np.zeros((FEATURES + 1, 0)), least, most)
    model = learn_domains(labelled, domains, domain, doc_id, text, least, most)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(0))
            members = model.members(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(len(t.split())) for t in texts], pa.float64()), pa.array(list(members), pa.list_(pa.float64()))],
                ["tokens", "members"])

    corpus = written(docs.select(text).mapInArrow(measure, "tokens double, members array<double>"), "memberships")

    def totals(of) -> np.ndarray:
        """Sum ``of(members, rates, tokens)``, a vector for each batch, over all documents."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                if len(batch):
                    members = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
                    total = total + of(members, model.rates(members), batch.column(0).to_numpy())
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["at", "total"])
        sums = corpus.mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
        return np.array([s for _, s in sorted(sums)])

    n = len(domains)
    # Row by row, what the documents hold whose likeliest domain is the row's.
    likeliest = totals(lambda p, r, t: (np.eye(n)[p.argmax(1)] * t[:, None]).T @ p)
    if not likeliest.sum():
        return model
    likeliest = likeliest.reshape(n, n)
    share = np.array([targets[d] for d in domains]) / sum(targets[d] for d in domains)
    parts = np.linalg.lstsq(likeliest.T, share, rcond=None)[0]
    if parts.min() <= 0 or not np.allclose(parts @ likeliest, share):
        wanted = share * likeliest.sum()  # out of reach; come as close as the texts allow
        model.least = 0.0
    elif parts.max() > most * parts.min():
        wanted = share * 0.9 * most / parts.max()  # the rest leaves room for documents between domains
        model.least = 0.0
    else:
        wanted = share * max(1.0, least) / parts.min()

    def response(p: np.ndarray, r: np.ndarray, t: np.ndarray) -> np.ndarray:
        """The domains' tokens, and how they change with a step while rates at a bound stay there."""
        free = t * ((r > model.least) & (r < most)) if model.steps else t
        return np.concatenate([(t * r) @ p, ((p * free[:, None]).T @ p).ravel()])

    best, before = np.inf, 0
    for _ in range(STEPS + 1):
        found = totals(response)
        error = found[:n] - wanted
        missed = np.abs(error / wanted).max()
        if missed < best:
            best, before, model.missed = missed, len(model.steps), dict(zip(domains, (error / wanted).tolist()))
        if missed < CLOSE or len(model.steps) > before + 5:
            break
        # Scaled by the response, a step meets the targets but for rates that it takes to a bound.
        model.steps.append(np.linalg.lstsq(found[n:].reshape(n, n), error, rcond=None)[0])
    del model.steps[before:]
    return model


def with_rates(docs: DataFrame, model: Mixture, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``n_tokens``, ``members``, ``rate`` and ``copies`` added.

    ``copies`` is the rate rounded up or down by a fixed draw from the id, so that its
    expectation is the rate. Input columns of these names are replaced.
    """
    added = ["n_tokens", "members", "rate"]
    docs = docs.drop(*added, "copies")
    names = docs.columns
    place = names.index(text)
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(place))
            members = model.members(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(t.split()) for t in texts], pa.int64()),
                 pa.array(list(members), pa.list_(pa.float64())), pa.array(model.rates(members))],
                [*batch.schema.names, *added])

    kinds = (T.LongType(), T.ArrayType(T.DoubleType()), T.DoubleType())
    fields = T.StructType([*plain.schema, *map(T.StructField, added, kinds)])
    draw = F.pmod(F.xxhash64(F.col(f"`{doc_id}`")), F.lit(1 << 32)) / float(1 << 32)
    return plain.mapInArrow(rate, fields).toDF(*names, *added).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
