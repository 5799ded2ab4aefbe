"""Text quality from a sparse ensemble of rules over simple statistics.

Small trees are grown on labelled documents; every path from a root becomes a rule, a
conjunction of thresholds. A logistic model with an L1 penalty weighs the rules and drops
most of them. What is left is a short readable sum, which compiles to one column expression,
so that scoring a corpus is a projection of its scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.rules import STOP_WORDS, SYMBOLS, WHITE, count_of, words_of

#: Labelled documents that a model is fitted on at most.
MOST_LABELLED = 20_000

Path = tuple[tuple[str, bool, float], ...]  # (statistic, above the threshold?, threshold)


def with_statistics(docs: DataFrame, text: str, prefix: str = "_s_") -> tuple[DataFrame, list[str]]:
    """``docs`` with a column per statistic of the whole ``text``; null counts as empty."""
    stop = sorted({w for words in STOP_WORDS.values() for w in words})
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({f"{prefix}whole_text": whole, f"{prefix}split_text": words_of(F.col(text))})
    t, w = F.col(f"{prefix}whole_text"), F.col(f"{prefix}split_text")
    words = F.greatest(F.size(w), F.lit(1))
    chars = F.greatest(F.length(t), F.lit(1))
    lines = F.split(t, "\n")
    found = {
        "words": F.log1p(F.size(w).cast("double")),
        "word_length": F.length(F.translate(t, WHITE, "")) / words,
        "symbols": count_of(t, SYMBOLS) / words,
        "marks": count_of(t, "!?") / words,
        "stops": count_of(t, ".,;:") / words,
        "digits": count_of(t, "0123456789") / chars,
        "capitals": count_of(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ") / chars,
        "stop_words": F.size(F.filter(w, lambda x: x.isin(stop))) / words,
        "distinct_words": F.size(F.array_distinct(w)) / words,
        "line_words": F.size(w) / F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }
    names = [f"{prefix}{k}" for k in found]
    return split.withColumns(dict(zip(names, found.values()))).drop(f"{prefix}whole_text", f"{prefix}split_text"), names


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds of a good text: an intercept and the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[float, Path], ...]

    def score(self) -> Column:
        """The probability of a good text as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for weight, path in self.rules:
            tests = [F.col(s) > t if above else F.col(s) <= t for s, above, t in path]
            total = total + F.when(reduce(lambda a, b: a & b, tests), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _grow(binned: np.ndarray, target: np.ndarray, rows: np.ndarray, depth: int, rng: np.random.Generator,
          path: tuple = ()) -> list[tuple[tuple, float, np.ndarray]]:
    """Leaves of a regression tree as (path, mean target, rows); paths name column, side and bin."""
    best, columns = (1e-9, 0, 0), rng.permutation(binned.shape[1])[:max(3, binned.shape[1] // 2)]
    if depth and len(rows) >= 20:
        y, n = target[rows], len(rows)
        for c in columns:
            count = np.cumsum(np.bincount(binned[rows, c], minlength=32))[:-1]
            total = np.cumsum(np.bincount(binned[rows, c], y, minlength=32))[:-1]
            fits = (count >= 5) & (n - count >= 5)
            gain = np.where(fits, total**2 / np.maximum(count, 1) + (y.sum() - total)**2 / np.maximum(n - count, 1), -np.inf)
            k = int(np.argmax(gain))
            best = max(best, (float(gain[k] - y.sum()**2 / n), int(c), k))
    if best[0] <= 1e-9:
        return [(path, float(target[rows].mean()), rows)]
    _, c, k = best
    above = binned[rows, c] > k
    return [leaf for side in (False, True)
            for leaf in _grow(binned, target, rows[above == side], depth - 1, rng, (*path, (c, side, k)))]


def fit_ensemble(x: np.ndarray, y: np.ndarray, names: list[str], *, trees: int = 40, depth: int = 3,
                 penalty: float = 0.002, seed: int = 0) -> RuleEnsemble:
    """Fit rules to statistics ``x`` and labels ``y`` (0 or 1).

    Without both labels there is nothing to tell apart, and the score is the share of good
    ones, smoothed (one half if there are no labels at all).
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return RuleEnsemble(base, ())
    rng = np.random.default_rng(seed)
    edges = np.quantile(x, np.linspace(0, 1, 33)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, c], x[:, c], "left") for c in range(x.shape[1])], 1)
    odds, paths = np.full(len(y), base), {}
    for _ in range(trees):  # boosted, so that later trees look at what earlier ones miss
        rows = rng.permutation(len(y))[:max(40, len(y) // 2)]
        for path, mean, _ in _grow(binned, y - 1 / (1 + np.exp(-odds)), rows, depth, rng):
            for n in range(1, len(path) + 1):
                paths[tuple(sorted(path[:n]))] = None
            odds[np.all([(binned[:, c] > k) == side for c, side, k in path] or [np.ones(len(y), bool)], axis=0)] += mean
    rules = [p for p in paths if p]
    if not rules:
        return RuleEnsemble(base, ())
    holds = np.stack([np.all([(binned[:, c] > k) == side for c, side, k in p], axis=0) for p in rules], 1).astype(float)
    same = np.unique(holds, axis=1, return_index=True)[1]  # rules that hold for the same rows count once
    rules, holds = [rules[i] for i in same], holds[:, same]
    # Accelerated proximal gradient steps for the L1-penalised logistic loss.
    centre = holds.mean(0)
    z = holds - centre
    step = 4 * len(y) / max(np.linalg.norm(z.T @ z, 2) + len(y), 1e-9)
    weights = ahead = np.zeros(len(rules))
    bias, ahead_bias, t = base, base, 1.0
    for _ in range(400):
        error = 1 / (1 + np.exp(-(z @ ahead + ahead_bias))) - y
        new = ahead - step * (z.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        new_bias = ahead_bias - step * error.mean()
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, ahead_bias = new + (before - 1) / t * (new - weights), new_bias + (before - 1) / t * (new_bias - bias)
        weights, bias = new, new_bias
    used = np.flatnonzero(weights)
    return RuleEnsemble(float(bias - centre @ weights), tuple(
        (float(weights[i]), tuple((names[c], side, float(edges[k, c])) for c, side, k in rules[i])) for i in used))


def learn_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", most: int = MOST_LABELLED) -> RuleEnsemble:
    """Fit on up to ``most`` labelled documents, spread evenly by a hash of their id.

    Rows without a label or an id are left out; an id with several labels counts with each.
    """
    chosen = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")).dropna().distinct()
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(most))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    measured, names = with_statistics(rows, "_text")
    got = np.array(measured.select("_label", *names).limit(2 * most).collect(), float).reshape(-1, len(names) + 1)
    got = got[np.lexsort(got.T)]  # the same model whatever order the rows arrive in
    return fit_ensemble(got[:, 1:], got[:, 0], names)


def score_quality(docs: DataFrame, model: RuleEnsemble, *, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good; null and empty texts get one too."""
    measured, names = with_statistics(docs, text)
    return measured.withColumn(score, model.score()).drop(*names)
