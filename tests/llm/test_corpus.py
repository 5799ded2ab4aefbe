"""The corpus operators against brute force, round trips and odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tierline.llm import boilerplate, jobs, metric_tree, mixing, packing, quality, repeats, rules, simhash, token_store, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(60))
#: Made up for the tests: null, blank and repeated texts, a shared passage, two near copies.
TEXTS = [None, "", " \n\t", "one", "a b a b a b", LONG, LONG, "start " + LONG + " end", "Ab, c! don't 42 İs <|endoftext|> é ½",
         "line\nline\n\nline two", "x " * 400, LONG.replace("w30 ", "v30 "), "the of and to in " * 30, "a%%% b*** c$$$ " * 20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i * 2) for i, t in enumerate(TEXTS)] + [(None, "one", 0), (3, "one", 6)]
    return spark.createDataFrame(rows, "doc_id long, text string, _group long")


def test_packing_is_complete_gapless_and_close_to_the_bound(docs):
    vocabulary = Tokenizer.from_file(jobs.vocabulary())
    rows = packing.pack(packing.token_pieces(docs, jobs.vocabulary(), capacity=64), capacity=64).collect()
    cut = collections.defaultdict(list)
    for i, text, _ in docs.collect():
        ids = np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 64):
            cut[i, k // 64, k].append((len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64].tobytes())))
    got = collections.defaultdict(list)
    for r in rows:
        got[r.doc_id, r.piece, r.start].append((r.length, r.ids_crc32))
    assert got == cut
    ends = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1


def test_fillings_place_every_piece_once():
    for seed in range(60):
        draw = random.Random(seed)
        capacity = draw.choice([10, 100, 4096])
        counts = collections.Counter(draw.randint(1, capacity) for _ in range(draw.randint(0, 300)))
        placed = collections.Counter()
        for times, held in packing.plan_fillings(dict(counts), capacity):
            assert sum(s * n for s, n in held) <= capacity
            for s, n in held:
                placed[s] += times * n
        assert placed == counts


def test_near_duplicates_match_all_pairs(docs):
    def slow(text):
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        found = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s.encode(), 42) for s in found]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None]
    prints = {i: slow(t) for i, t in enumerate(TEXTS)}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in rows)
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == group


def test_large_groups_of_near_copies_link_alike(monkeypatch):
    prints = np.unique(np.random.default_rng(0).integers(0, 1 << 9, 300).astype(np.uint64))
    want = {tuple(map(int, p)) for p in zip(*simhash._close(prints, 2))}
    monkeypatch.setattr(simhash, "COMPARED", 10)
    assert {tuple(map(int, p)) for p in zip(*simhash._close(prints, 2))} == want


def test_repeated_passages_match_brute_force(docs):
    texts = [r.text for r in docs.collect()]
    words = [WORD.findall(t or "") for t in texts]
    starts = collections.Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = collections.Counter()
    for w in words:
        gone = {k for i in range(len(w) - 34) if starts[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        want[len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    out = repeats.remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "_group", "n_words", "n_removed"]
    assert collections.Counter((r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in out.collect()) == want


def test_rules_count_like_plain_python(docs):
    for r in rules.apply_rules(docs.where("doc_id is not null")).collect():
        text = TEXTS[r.doc_id] or ""
        words, seen, lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), lines, len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (r.kept and r.base_failed)


def test_archives_hold_every_page_once(spark):
    big = "<p>" + "same " * 300
    pages = [(1, "http://a/1 x", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, None, None), (6, "u", big)]
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    assert len(found) == 6
    for r in found:
        payload = (pages[r.page_id - 1][2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if r.page_id in (1, 2) else ("response", None))
        assert r.payload == (None if r.record_type == "revisit" else payload)


def test_token_shards_round_trip():
    draw = np.random.default_rng(1)
    documents = [draw.choice([5, 6, 7, 8, 900], draw.integers(0, 400)).astype("<u4") for _ in range(60)]
    raw = token_store.pack_shard([None, *range(1, 60)], [d.tobytes() for d in documents], 2)
    shard = token_store.Shard(raw)
    assert len(raw) < 2 * sum(map(len, documents))
    for i in (59, 0, *range(60)):
        assert shard.ids(i).tolist() == [*documents[i].tolist(), 2]


def test_thousands_of_pairs_are_replaced():
    order = np.random.default_rng(3).permutation(np.repeat(np.arange(6_000), 12))
    rules, text = token_store.find_rules(np.stack([2 * order, 2 * order + 1], 1).ravel(), 12_000)
    assert len(rules) == 6_000 and len(text) == len(order)


def test_long_texts_form_small_groups(spark, monkeypatch):
    # Made-up texts: short ones, and long ones that repeat a passage of theirs.
    draw = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [" ".join(str(draw.random()) for _ in range(5 if i % 5 else 300)) + (" " + passage if i % 10 == 0 else "") for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, None)], "doc_id long, text string").coalesce(1)
    whole = {r.doc_id: (r.text, r.n_removed) for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "GROUP_BYTES", 1 << 14)
    groups = collections.defaultdict(list)
    for r in repeats._grouped(docs, 1).collect():
        groups[r._group].append(len(r.c1 or ""))
    assert all(sum(sizes) <= 1 << 14 or len(sizes) == 1 for sizes in groups.values())
    assert sum(len(sizes) > 1 for sizes in groups.values()) < 10  # short texts still travel together
    assert sum(len(sizes) for sizes in groups.values() if max(sizes) < 200) == 241 and len(groups) < 60 + 10
    assert {r.doc_id: (r.text, r.n_removed) for r in repeats.remove_repeats(docs).collect()} == whole
    assert [whole[i][1] for i in range(300)] == [50 if i % 10 == 0 else 0 for i in range(300)]


def test_page_text_without_its_surroundings(spark):
    menu = "<div>home news sport weather</div>"
    pages = [(1, "http://h/1", "<nav>m</nav><article><h1>A &amp; B</h1><p>one<br> two<div class='comments'>no</div></article><footer>f</footer>"),
             (2, "http://h/2", menu + "<p>first text here</p>"), (3, "http://h/3", menu + "<p>other words</p>"),
             (4, None, None), (5, "", "")]
    found = {r.page_id: r.text for r in boilerplate.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\none two", 2: "first text here", 3: "other words", 4: "", 5: ""}


@pytest.mark.parametrize("html, text", [
    # Made-up markup with faults that browsers forgive.
    ('<article><p>one</p><img class="banner"><p>two</p></article>', "one\ntwo"),
    ('<article><p>one</p><input class="newsletter-email"><p>two</p></article>', "one\ntwo"),
    ('<article><p>one<p class="promo">buy<p>two</article>', "one\ntwo"),
    ('<article><p>one</p><div class="ad">buy<p>two</p></article><footer>f', "one\ntwo"),
    ('<article><ul><li class="share">s<li>one<li>two</ul></article>', "one\ntwo"),
    ('<div class="content has-sidebar"><article><p>one</p></article></div>', "one"),
    ('<article class="no-comments"><p>one</p></article>', "one"),
    ('<div class="layout-sidebar-right"><article>one</article><div class="sidebar">x</div></div>', "one"),
    ('<body><nav><ul><li>a<li>b</ul><article>one</article></body>', "one"),
    ('<article>one</article><div class="comments"><p>a</p><article>b', "one"),
    ('<article><p>one <span class="ad">x <span>y</span></span> two</p></article>', "one two"),
    ('<div><article><p>one</p></div><p>two</p></article></div>', "one\ntwo"),
    ('<div class="related"><a>x</a></div>', "")])
def test_faulty_markup_loses_no_text(html, text):
    assert "\n".join(t for kind, t in boilerplate.blocks_of(html) if kind != boilerplate.OUTSIDE) == text


def test_two_pages_may_open_with_the_same_paragraph(spark):
    pages = [(i, f"http://h/{i}", f"<div>home news sport weather</div><p>A quoted first paragraph.</p><p>own {i}</p>") for i in range(2)]
    found = boilerplate.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"A quoted first paragraph.\nown {i}" for i in range(2)}


def test_shared_runs_equal_a_slow_search():
    for seed in range(40):
        draw = random.Random(seed)
        pages = [[draw.choice("abc") for _ in range(draw.randint(0, 14))] for _ in range(draw.randint(1, 6))]
        pages += pages[:1]  # a copy of a page is no other page
        want = []
        for page in pages:
            covered = [False] * len(page)
            for i in range(len(page) - 3):
                if any(other != page and page[i:i + 4] == other[j:j + 4] for other in pages for j in range(len(other) - 3)):
                    covered[i:i + 4] = [True] * 4
            want.append(covered)
        assert [s.tolist() for s in boilerplate.shared_words(pages)] == want


def test_run_counts_equal_a_slow_count():
    for seed in range(40):
        draw = random.Random(seed)
        pages = [[draw.choice("abc") for _ in range(draw.randint(0, 14))] for _ in range(draw.randint(1, 8))]
        own = [draw.choice("xyz") for _ in pages]  # pages with the same article count as one
        having = collections.defaultdict(set)
        for page, article in zip(pages, own):
            for i in range(len(page) - 3):
                having[tuple(page[i:i + 4])].add(article)
        want = [[len(having[tuple(page[i:i + 4])]) for i in range(len(page) - 3)] for page in pages]
        assert [c[:max(0, len(p) - 3)].tolist() for c, p in zip(boilerplate.count_runs(pages, own), pages)] == want


@pytest.mark.parametrize("group", [4, 2_000])
def test_articles_lose_the_notices_of_their_host(spark, monkeypatch, group):
    # Made-up pages: a notice stands in every article and footer; all pages show how one article begins, and quote a licence.
    notice, teaser, licence = "Write to us about this site.", "How to bake bread at home.", "Free to copy for any use."
    texts = [f"{teaser if i == 7 else f'Article {i} has this title.'}\n{licence}\nbody {i}" for i in range(24)]
    texts += texts[7:8] * 12  # copies of one article, each with an advert of its own
    pages = spark.createDataFrame([(i, f"http://h/{i}", "<article>" + "".join(f"<p>{b}</p>" for b in (*t.split("\n"), notice))
                                    + f"</article><aside>{teaser}</aside><div class='ad'>buy {i}</div><footer>{notice}</footer>")
                                   for i, t in enumerate(texts)], "page_id long, url string, html string")
    monkeypatch.setattr(boilerplate, "GROUP_PAGES", group)
    assert {r.page_id: r.text for r in boilerplate.extract_text(pages).collect()} == dict(enumerate(texts))


def test_pages_with_the_same_surroundings_share_them(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<article>text {i}</article><footer>all rights are reserved</footer>")
                                   for i in range(3)], "page_id long, url string, html string")
    assert [r.n_boilerplate for r in boilerplate.extract_text(pages).collect()] == [4] * 3


def test_large_hosts_share_boilerplate_between_all_pages(spark, monkeypatch):
    # Made-up pages: 0 and 20, 1 and 21 and so on share a footer that no other page has.
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<article>text {i}</article><footer>own{i} a{i % 20} b{i % 20} c d</footer>")
                                   for i in range(40)], "page_id long, url string, html string")
    monkeypatch.setattr(boilerplate, "GROUP_PAGES", 4)
    assert [r.n_boilerplate for r in boilerplate.extract_text(pages).collect()] == [4] * 40


@pytest.mark.parametrize("group", [4, 2_000])
def test_pages_without_an_article_keep_common_phrases(spark, monkeypatch, group):
    # Made-up pages: all have the same menu; two each share a phrase within their own sentences.
    texts = [f"page {i} says at the end of day{i // 2} once more {i}" for i in range(40)]
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<div>home news sport weather</div><p>{t}</p>") for i, t in enumerate(texts)],
                                  "page_id long, url string, html string")
    monkeypatch.setattr(boilerplate, "GROUP_PAGES", group)
    assert {r.page_id: r.text for r in boilerplate.extract_text(pages).collect()} == dict(enumerate(texts))


def test_search_finds_the_exact_best(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(400)] + [(400, [1.0] * 7), (401, None), (402, [float("nan")] * 8)]
    vectors += [(403, vectors[0][1]), (404, vectors[0][1])]
    got = metric_tree.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()
    whole = {i: np.floor(np.float32(v).astype(float) * 1024) for i, v in vectors if v and len(v) == 8 and i != 402}
    for q in (0, 100, 200, 300):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:10]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == best


def test_tree_is_exact_and_skips_far_clusters():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(10, 12)) * 1000  # each cluster fills several pages
    vectors = np.floor(centres[np.arange(4_000) % 10] + draw.normal(size=(4_000, 12)) * 20)
    vectors[7] = vectors[47]  # a tie
    tree = metric_tree.MTree(np.arange(4_000), vectors, float((vectors**2).sum(1).max()))
    assert tree.entries  # it has inner nodes
    for q in range(0, 4_000, 40):
        ids, scores = tree.search(q, vectors[q], 10, -np.inf)
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(4_000) if i != q)[:10]
        assert sorted(zip((-scores).astype(int).tolist(), ids.tolist())) == best
    assert tree.worked_out < 0.25 * 100 * 4_000


def test_quality_holds_on_unseen_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert quality.fit_ensemble(np.empty((0, 2)), np.empty(0), ["a", "b"]).rules == ()


def test_mixing_meets_its_targets(spark):
    rows = [(i, ("the cat and the dog " if i % 4 else "der hund und die katze ") * (1 + i % 5), "en" if i % 4 else "de") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, None)], "doc_id long, text string, lang string")
    model = mixing.fit_rates(docs, docs, {"en": 0.5, "de": 0.5, "xx": 1.0}, domain="lang")
    out = mixing.with_rates(docs, model).collect()
    total = sum(np.array(r.members) * r.n_tokens * r.rate for r in out)
    assert abs(total[0] / total.sum() - 0.5) < 0.01 and min(r["copies"] for r in out) >= 1


def test_mixing_meets_its_targets_with_an_unsure_classifier(spark, monkeypatch):
    words = {"en": "the cat and the dog ", "de": "der hund und die katze ", "fr": "le chat et le chien "}
    docs = spark.createDataFrame([(i, words[k] * (1 + i % 5), k) for i in range(200) for k in [("en", "en", "en", "en", "de", "en", "fr")[i % 7]]],
                                 "doc_id long, text string, lang string")
    learn = mixing.learn_domains

    def unsure(*args):
        model = learn(*args)
        model.weights *= 0.4
        return model

    monkeypatch.setattr(mixing, "learn_domains", unsure)
    out = mixing.with_rates(docs, mixing.fit_rates(docs, docs, {"en": 0.5, "de": 0.3, "fr": 0.2}, domain="lang")).collect()
    total = sum(np.array(r.members) * r.n_tokens * r.rate for r in out)
    assert max(r.members[1] for r in out) < 0.95 and min(r.rate for r in out) >= 1
    assert np.abs(total / total.sum() / [0.3, 0.5, 0.2] - 1).max() < 0.003


@pytest.mark.parametrize("rows", [
    [("the cat and the dog", "en")] * 20 + [(None, "de"), (" \n", "de")],  # a language without words
    [("the cat and the dog", lang) for lang in ("en", "de") * 20],  # two that look alike
    [("the cat and the dog " * 5, "en")] * 50 + [("der hund", "de")]], ids=["blank", "alike", "scarce"])
def test_mixing_survives_targets_out_of_reach(spark, rows):
    docs = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(rows)], "doc_id long, text string, lang string")
    model = mixing.fit_rates(docs, docs, {"en": 0.5, "de": 0.5}, domain="lang")
    rates = [r.rate for r in mixing.with_rates(docs, model).collect()]
    assert len(rates) == len(rows) and 0 <= min(rates) and max(rates) <= 8
    if len(rows) == 51:  # the scarce language is repeated and the other used less, until they match
        assert rates[50] > 5 and max(rates[:50]) < 1 and max(map(abs, model.missed.values())) < mixing.CLOSE


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert packing.pack(packing.token_pieces(docs, jobs.vocabulary())).isEmpty()
    assert simhash.near_duplicates(docs).isEmpty() and repeats.remove_repeats(docs).isEmpty()
    assert rules.apply_rules(docs).isEmpty() and boilerplate.extract_text(pages).isEmpty()
    assert warc.read_archives(warc.write_archives(pages)).isEmpty()
    assert token_store.read_shards(token_store.write_shards(docs, jobs.vocabulary())).isEmpty()
    assert mixing.with_rates(docs, mixing.fit_rates(docs, docs, {"en": 1.0}, domain="lang")).isEmpty()
    assert metric_tree.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
