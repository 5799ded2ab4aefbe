"""Spelling variants: corpus words one edit apart, grouped under their dominant form.

One inserted, deleted or replaced letter changes a word's letters, taken as a set of
(letter, how many so far) pairs, in at most two members. The pairs are dealt to five parts, so
three of the parts stay equal: every choice of three parts is a signature (PartEnum), and words
meet where signatures are equal. One edit also leaves the beginning or the end alone, so a
signature holds a few letters of either. Pairs that meet are verified by edit distance.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from xxhash import xxh64_intdigest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import utf8, written

PARTS, CHANGED = 5, 2
#: Distinct words that a task counts before it hands them on; bounds its memory.
COUNTED = 1_000_000


def word_counts(docs: DataFrame, least_length: int, text: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters in whole texts, A-Z lower-cased, and how often each occurs."""
    words = re.compile("[a-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for whole in utf8(batch.column(0)):
                counts.update(words.findall(whole.lower().decode()))
                if len(counts) > COUNTED:
                    yield flush()
        yield flush()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str, anchor: int) -> list[int]:
    """Hashes of every choice of equal parts, with the first and with the last ``anchor`` letters."""
    parts: list[list[str]] = [[] for _ in range(PARTS)]
    seen: Counter[str] = Counter()
    for letter in sorted(word):
        parts[(ord(letter) + 2 * seen[letter]) % PARTS].append(f"{letter}{seen[letter]}")
        seen[letter] += 1
    joined = ["".join(p) for p in parts]
    ends = f"<{word[:anchor]}", f">{word[len(word) - anchor:]}"
    return [xxh64_intdigest("|".join((end, *(joined[p] if p in kept else "-" for p in range(PARTS)))).encode()) - (1 << 63)
            for kept in itertools.combinations(range(PARTS), PARTS - CHANGED) for end in ends]


def near_words(vocabulary: DataFrame, least_length: int) -> DataFrame:
    """Per word with one: ``n_near``, the words one edit apart, and ``near``, the one with largest ``n``.

    Ties go to the first in code-point order.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(at, 2_000) for at in range(0, batch.num_rows, 2_000)):
                signed = [signatures(w, least_length // 2) for w in rows.column(0).to_pylist()]
                repeat = pa.array([i for i, s in enumerate(signed) for _ in s], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(itertools.chain.from_iterable(signed), pa.int64()),
                                                  *(c.take(repeat) for c in rows.columns)], ["signature", "word", "n"])

    signed = vocabulary.select("word", "n").mapInArrow(sign, "signature long, word string, n long")
    # Signed words are many times the words, which Spark's size estimates don't see: it would broadcast them.
    other = signed.select("signature", F.col("word").alias("_near"), F.col("n").alias("_n")).hint("merge")
    pairs = signed.join(other, "signature").where(F.levenshtein("word", "_near", 1) == 1)
    # A pair meets at several signatures; counting distinct words merges it before the shuffle.
    return pairs.groupBy("word").agg(F.count_distinct("_near").alias("n_near"),
                                     F.min(F.struct((-F.col("_n")).alias("n"), F.col("_near").alias("word"))).alias("near"))


def chain_ends(links: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of ``form`` links ends. Links must not form a cycle.

    Every round doubles the steps taken, so chains of length k need about log2(k) rounds.
    """
    state = written(links.select("word", F.col("form").alias("root"), F.lit(True).alias("_open")), "spelling-roots")
    while not state.where("_open").isEmpty():
        further = state.select(F.col("word").alias("root"), F.col("root").alias("_next")).hint("merge")
        state = written(state.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_open")), "spelling-roots")
    return state.drop("_open")


def group_variants(docs: DataFrame, *, text: str = "text", least_length: int = 6, least_count: int = 5,
                   dominance: int = 5) -> DataFrame:
    """Every word of the corpus with the form that it is likely a misspelling of.

    Words are runs of at least ``least_length`` Latin letters that occur ``least_count`` times or
    more. A word's ``form`` is its most frequent neighbour at one edit, if that is at least
    ``dominance`` times as frequent, else null; ``root`` is where following forms ends, the word
    itself without one. Returns ``word, form, root, n, n_near, form_n``. Null and empty texts
    have no words; a repeated row counts again; other columns are not read.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more, or forms could lead in a circle")
    vocabulary = written(word_counts(docs, least_length, text).where(F.col("n") >= least_count), "spelling-words")
    dominant = -F.col("near.n") >= dominance * F.col("n")
    known = written(vocabulary.join(near_words(vocabulary, least_length), "word", "left").select(
        "word", F.when(dominant, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("near.n")).alias("form_n")), "spelling-forms")
    roots = chain_ends(known.where("form IS NOT NULL")).hint("merge")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
