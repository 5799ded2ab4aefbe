"""Periodic runs of words, such as a sentence said again and again, found and collapsed.

Each text's words are appended to a suffix automaton. The path from an appended word's state
to the root, an access as in a link-cut tree, carries segments of strings that last ended at
the same earlier word. Where that word is no further away than a segment's strings are long,
a square ends here, and it is extended to the whole run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.common import utf8

BLANKS = re.compile(rb"([\x20\x09-\x0D]+)")
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixTree:
    """Links of a text's suffix automaton, cut into heavy chains that remember last occurrences."""

    def __init__(self, text: list[int]):
        self.length, self._link, follow = [0], [-1], [{}]
        length, link = self.length, self._link
        self.state = []  # of each prefix
        last = 0
        for symbol in text:
            new = len(length)
            length.append(length[last] + 1)
            link.append(0)
            follow.append({})
            at = last
            while at >= 0 and symbol not in follow[at]:
                follow[at][symbol] = new
                at = link[at]
            if at >= 0:
                target = follow[at][symbol]
                if length[at] + 1 < length[target]:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    follow.append(follow[target].copy())
                    while at >= 0 and follow[at].get(symbol) == target:
                        follow[at][symbol] = copy
                        at = link[at]
                    link[target] = link[new] = copy
                else:
                    link[new] = target
            self.state.append(new)
            last = new
        self._chain()

    def _chain(self) -> None:
        """Continue each chain with the child that has most states below it."""
        length, link = self.length, self._link
        order = sorted(range(1, len(length)), key=length.__getitem__)
        size, heavy = [1] * len(length), [0] * len(length)
        for node in reversed(order):
            up = link[node]
            size[up] += size[node]
            if not heavy[up] or size[node] > size[heavy[up]]:
                heavy[up] = node
        self._top = top = list(range(len(length)))
        for node in order:
            if heavy[link[node]] == node:
                top[node] = top[link[node]]
        #: Per chain, from the deepest segment to the topmost: longest string, where it last ended.
        self._segments: list[list[tuple[int, int]]] = [[] for _ in length]

    def access(self, end: int) -> Iterator[tuple[int, int]]:
        """Recolour the path of the prefix ending at word ``end``: all its strings now last ended here.

        Yields each segment found on it: its longest string on the path and where that last ended.
        """
        node = self.state[end]
        while node >= 0:
            top, deep = self._top[node], self.length[node]
            segments = self._segments[top]
            reached = 0
            while segments and segments[-1][0] <= deep:
                reached = segments[-1][0]
                yield segments.pop()
            if segments and reached < deep:
                yield deep, segments[-1][1]
            segments.append((deep, end))
            node = self._link[top]


def repeated_stretches(words: list[bytes], window: int) -> Iterator[tuple[int, int]]:
    """Stretches outside which no ``window`` consecutive words occur twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(windows)
    ranked = windows[order]
    equal = np.flatnonzero(ranked[1:] == ranked[:-1])
    if not len(equal):
        return
    step = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[equal], order[equal + 1]]))
    step[starts] += 1
    step[starts + window] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(step) > 0, [0]])))
    yield from zip(edges[::2].tolist(), edges[1::2].tolist())


def find_runs(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """Every run as ``(start, length, period)``, in order of start and period.

    A run is a longest stretch with smallest period ``period`` that holds it at least twice and
    has at least ``least`` words. Its words lie in windows of half that size that occur twice,
    so only stretches of such windows are searched.
    """
    runs = []
    for begin, end in repeated_stretches(words, -(-least // 2)):
        numbers: dict[bytes, int] = {}
        text = [numbers.setdefault(w, len(numbers)) for w in words[begin:end]]
        tree, known = SuffixTree(text), {}
        for i in range(len(text)):
            for longest, before in tree.access(i):
                period = i - before
                if period > longest or i < known.get(period, 0):
                    continue
                start, stop = i - period - longest + 1, i + 1
                while start and text[start - 1] == text[start - 1 + period]:
                    start -= 1
                while stop < len(text) and text[stop] == text[stop - period]:
                    stop += 1
                known[period] = stop
                if stop - start >= least:
                    runs.append((begin + start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text with each run cut to its first period; what stands between kept words stays."""
    parts = BLANKS.split(text)  # words and blanks in turn; the first word is empty if the text starts with a blank
    shift = 0 if parts[0] else 1
    for start, length, period in runs:
        for k in range(start + period, start + length):
            parts[2 * (k + shift)] = None
    return b"".join(p for k, p in enumerate(parts) if p is not None and (k % 2 == 0 or parts[k - 1] is not None))


def collapse_runs(docs: DataFrame, *, least: int = 12, text: str = "text") -> DataFrame:
    """Cut every periodic run of at least ``least`` words to its first period.

    Adds ``n_words`` and ``runs``, an array of ``start`` (word number from 0), ``length`` and
    ``period``, in order of start; input columns of these names are replaced. Every row stays,
    repeated ones too. A null text stays null, with no words and no runs. Texts are judged one
    by one and whole, within one task each.
    """
    added = {"n_words": T.LongType(), "runs": T.ArrayType(T.StructType([
        T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))}
    kept = [c for c in docs.columns if c not in added and c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, found = [], [], []
            column = batch.column(len(kept))
            for whole, known in zip(utf8(column), column.is_valid().to_pylist()):
                words = whole.split()
                runs = find_runs(words, least)
                texts.append((collapsed(whole, runs) if runs else whole) if known else None)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(found, RUN_TYPE)],
                [*kept, text, *added])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(text, T.StringType()),
                           *(T.StructField(c, t) for c, t in added.items())])
    return docs.select(*(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)), text).mapInArrow(run, schema)
