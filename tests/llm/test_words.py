"""Spelling variants, byte-level BPE, periodic runs and whole token tables, each against a slow version."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tierline.llm import byte_bpe, jobs, periodic, spelling, token_store
from tierline.llm.common import written
from tierline.llm.tokens import TextEncoder

#: Made up for the tests: null, blank, repeated and odd texts.
TEXTS = [None, "", " \n\t ", "one", "Ab, c! don't 42 İs <|endoftext|> é ½", "naïve NAÏVE Straße ΣΑΣ σας Ünï_x ǅ ﬁ 가각 각", "x" * 5_000,
         "   \x1c a\r\n\r\n b", "they'll we're I'M", "日本語テキスト。", "👩‍👩‍👧 ok", "the cat " * 300, "the cat " * 300]


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def slow_runs(words, least):
    """Every stretch with a period, by comparing each word with the one a period away."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - p + 1):
            if i + p < len(words) and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                found.append((start, i - start + p, p))
                start = None
    runs = []
    for s, n, p in found:  # ascending periods: a stretch within one whose period divides its own is that run again
        if n >= 2 * p and not any(a <= s and s + n <= a + m and p % q == 0 for a, m, q in runs):
            runs.append((s, n, p))
    return sorted((r for r in runs if r[1] >= least), key=lambda r: (r[0], r[2]))


def test_runs_match_a_slow_search():
    draw = random.Random(5)
    for _ in range(1_500):
        words = [b"%d" % draw.randint(0, draw.choice([1, 2, 4])) for _ in range(draw.randint(0, 60))]
        if len(words) > 5 and draw.random() < 0.5:  # repeat a stretch up to the end
            at = draw.randrange(len(words) - 1)
            p = 1 + draw.randrange(1 + (len(words) - at) // 3)
            words = [words[i] if i < at else words[at + (i - at) % p] for i in range(len(words))]
        assert periodic.find_runs(words, 12) == slow_runs(words, 12)


def test_collapsed_texts_keep_the_first_period_and_their_blanks(spark):
    texts = [*TEXTS, "\n start " + "a b  c\n" * 6 + "end ", "a " * 12, "a " * 11]
    rows = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, `odd.name` long")
    out = periodic.collapse_runs(rows)
    assert out.columns == ["doc_id", "odd.name", "text", "n_words", "runs"]
    got = {r.doc_id: r for r in out.collect()}
    assert got[0].text is None and got[0].runs == [] and got[0].n_words == 0
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = slow_runs(words, 12)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        assert (got[i].text or "").encode().split() == [w for k, w in enumerate(words) if k not in gone]
    assert got[len(TEXTS)].text == "\n start a b  c\nend " and got[len(TEXTS) + 1].text == "a " and got[len(TEXTS) + 2].text == "a " * 11


def test_byte_pairs_encode_like_tiktoken_and_decode(spark):
    vocabulary = byte_bpe.ByteVocabulary(ranks())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw = random.Random(0)
    texts = [*TEXTS, *("".join(draw.choices("ab eé\n'1…", k=60)) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, b"clash") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks()), ranks()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()


def edits(word):
    """The word without each of its letters: words one edit apart share one of these, or one is the other's."""
    return {word[:i] + word[i + 1:] for i in range(len(word))}


def one_edit(a, b):
    return a in edits(b) or b in edits(a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def test_variants_match_all_pairs(spark):
    draw = random.Random(3)
    stems = ["".join(draw.choices("abcé", k=draw.randint(6, 9))) for _ in range(25)]
    words = collections.Counter({"colour": 500, "color": 9, "colours": 60, "colourss": 5, "coloursss": 4, "short": 99, "aaaaaa": 30, "aaaaaaa": 6})
    for stem in stems:
        words[stem] += draw.choice([5, 30, 200])
        i = draw.randrange(len(stem))
        words[draw.choice([stem[:i] + stem[i + 1:], stem[:i] + "e" + stem[i + 1:], stem[:i] + "b" + stem[i:]])] += draw.choice([4, 5, 25])
    rows = [(None, 7)] + [(f"{w.upper() if n % 2 and w.isascii() else w}-" * n, n) for w, n in words.items()]
    got = {r.word: tuple(r) for r in spelling.group_variants(spark.createDataFrame(rows, "text string, n long")).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit(v, w)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v)) for w in kept if near[w]}
    form = {w: v for w, v in best.items() if kept[v] >= 5 * kept[w]}
    want = {}
    for w in kept:
        root = w
        while root in form:
            root = form[root]
        want[w] = w, form.get(w), root, kept[w], len(near[w]), kept.get(form.get(w))
    assert got == want and got["colourss"][1:3] == ("colours", "colour")


def test_signed_words_are_never_broadcast(spark):
    """However small the vocabulary looks, its signatures are many times as large."""
    words = written(spark.createDataFrame([("colour", 500), ("colours", 60)], "word string, n long"), "test-words")
    plan = spelling.near_words(words, 6)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stored_tokens_match_the_tokenizer(spark):
    """Start, length and checksum of every document of a whole table, over several shards."""
    vocabulary = Tokenizer.from_file(jobs.vocabulary())
    texts = TEXTS * 20
    docs = spark.createDataFrame([(3 * i - 50, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want, start = [], 0
    for i, t in enumerate(texts):
        ids = [*vocabulary.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((3 * i - 50, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_shards(token_store.write_shards(docs.repartition(5), jobs.vocabulary())).collect())) == want


def test_words_are_encoded_like_whole_texts():
    encoder, vocabulary = TextEncoder(jobs.vocabulary()), Tokenizer.from_file(jobs.vocabulary())
    letters = [chr(c) for c in range(33, 0x2000) if chr(c).isprintable()]
    draw = random.Random(1)
    words = ["".join(draw.choices(letters[:400] if k % 3 else letters, k=draw.randint(1, 5))) for k in range(8_000)] + [f"a{c}{c}b{c}" for c in letters]
    for word in words:
        assert np.frombuffer(encoder.encode([word.encode()])[0], "<u4").tolist() == vocabulary.encode(word, add_special_tokens=False).ids, word


def test_empty_tables_have_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(docs).isEmpty() and periodic.collapse_runs(docs).isEmpty()
    assert byte_bpe.decode(byte_bpe.encode(docs, ranks()), ranks()).isEmpty()
