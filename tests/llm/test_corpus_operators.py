"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from parcelrank.llm import decontaminate, exact_dedup, language_id, lm_score, near_dedup, packing, page_text, repeats, token_counts, warc
from parcelrank.llm.tokens import default_tokenizer_path
from parcelrank.operators.lineage import materialize
from parcelrank.sources.files import new_scratch_dir

SCHEMA = "doc_id bigint, text string, lang string, n long, length string, id string, words string, spans int"


def _texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgäß", k=rng.randint(2, 9))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(40)]
    base = rng.choices(words, k=150)
    near = [" ".join(w if i != k * 7 else "changed" for i, w in enumerate(base)) for k in range(6)]
    passage = " ".join(rng.choices(words, k=90))
    shared = [f"{a} {passage} {b}" for a, b in zip(prose[:8], prose[8:16])]
    odd = [None, None, "", " \t\n", "one", "ONE", "a b c", "...!?", "12 34", "x" * 3000, "ab" * 600, "<|endoftext|> end", prose[0], prose[0] + " \n"]
    return [*prose, *near, *shared, *odd, " ".join(prose)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that operators use internally.
    return spark.createDataFrame([(i * 3, t, "en", i, "x", "y", "z", 1) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_groups(docs, empty):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i * 3))
    got = _by_id(exact_dedup.exact_groups(docs))
    for text, rows in groups.items():
        for _, i in rows:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(rows)[1], len(rows), i == min(rows)[1])
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_groups(empty).count() == 0


def _near_groups_by_comparing_all(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        k = min(4, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    links = [(a, b) for a in sets for b in sets if (n := len(sets[a] & sets[b])) and 100 * n >= 80 * len(sets[a] | sets[b])]
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[b] < label[a]:
                label[a], changed = label[b], True
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_near_groups(docs, empty):
    got = _by_id(near_dedup.near_groups(docs, words=4))
    expected = _near_groups_by_comparing_all({i * 3: t for i, t in enumerate(TEXTS)})
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == expected
    assert near_dedup.near_groups(empty).count() == 0


def test_near_groups_far_from_their_centre(spark):
    """Made-up texts that drift away from one original step by step, or keep just under the limit."""
    rng = random.Random(11)
    original = [f"w{rng.randint(0, 500)}" for _ in range(140)]
    texts = []
    for chain in range(8):
        text = list(original)
        for at in rng.sample(range(0, 140, 5), 16):
            text[at] = f"chain{chain}x{at}"
            if rng.random() < 0.8:
                texts.append(" ".join(text))
    for _ in range(60):
        text = list(original)
        for at in rng.sample(range(140), rng.randint(3, 7)):
            text[at] = f"w{rng.randint(0, 500)}"
        texts.append(" ".join(text))
    rng.shuffle(texts)
    got = _by_id(near_dedup.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=4))
    expected = _near_groups_by_comparing_all(dict(enumerate(texts)))
    assert len({label for _, label, _ in expected.values()}) > 1
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == expected


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, near_dedup.drop_near_copies])
def test_copies_with_repeated_and_null_ids(spark, drop):
    """One row of each text stays, whatever the ids of these made-up rows are."""
    a, b, c = ("one text " * 9, "two words " * 9, "three more words " * 9)
    rows = [(1, a), (1, a), (1, b), (None, b), (None, b), (None, c), (None, c), (2, a)]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (1, b), (None, c)], key=str)


def test_benchmark_hits(spark, docs, empty):
    items = [(1, " ".join(TEXTS[0].split()[:15])), (10, "one"), (2, None), (3, "..."), (4, TEXTS[50])]
    found, spans = defaultdict(set), defaultdict(set)
    for item, text in items:
        w = decontaminate.words_of(text)
        for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
            for d, t in enumerate(TEXTS):
                words = decontaminate.words_of(t)
                for j in range(len(words) - len(window) + 1):
                    if words[j : j + len(window)] == window:
                        found[d * 3].add(str(item))
                        spans[d * 3].update(range(j, j + len(window)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.benchmark_hits(docs, table).collect():
        assert {i for a, b in r.spans for i in range(a, b)} == spans[r.doc_id]
        assert r.item_ids == sorted(found[r.doc_id])
    assert decontaminate.benchmark_hits(docs, table.limit(0)).filter(F.size("spans") > 0).count() == 0
    assert decontaminate.benchmark_hits(empty, table).count() == 0


def test_benchmark_hits_of_repeated_and_null_ids(spark, monkeypatch):
    """Each of these made-up rows keeps its own result when the items need several passes."""
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 1)
    rows = [(1, "red apple pie"), (1, "nothing here at all"), (None, "a green pear"), (None, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", "apple pie"), ("b", "red apple"), ("c", "pear")], "item_id string, text string")
    got = sorted((r.n_words, r.doc_id, r.spans, r.item_ids) for r in decontaminate.benchmark_hits(docs, items).collect() if r.n_words != 3)
    assert got == [(1, None, [], []), (4, 1, [], [])]
    hits = {r.doc_id: (r.spans, r.item_ids) for r in decontaminate.benchmark_hits(docs, items).filter("n_words = 3").collect()}
    assert hits == {1: ([[0, 3]], ["a", "b"]), None: ([[2, 3]], ["c"])}
    assert {tuple(r) for r in decontaminate.drop_contaminated(docs, items).collect()} == {rows[1], rows[3]}


def test_packing_and_token_totals(docs, empty):
    path = default_tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    ids = {i * 3: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    rows = packing.pack(packing.token_pieces(docs, path, capacity=512), capacity=512).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) and (r.length == 512 or r.start + r.length == len(ids[r.doc_id]))
        whole[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert whole == ids
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 512
    assert len(sequences) <= sum(map(len, ids.values())) / 512 * 1.1 + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0

    lengths = [len(x) for x in ids.values()]
    histogram = token_counts.length_histogram(token_counts.encoded_lengths(docs, path)).collect()
    assert {r.n_tokens: r.documents for r in histogram} == Counter(lengths)
    asked = token_counts.length_histogram(token_counts.encoded_lengths(docs, path), limits=(3, 64, 10**6)).collect()
    assert {r.n_tokens for r in asked} == {3, 64, 10**6, *lengths}
    assert token_counts.length_histogram(token_counts.encoded_lengths(empty, path), limits=(64,)).count() == 0
    for r in histogram + asked:
        kept = sum(min(n, r.n_tokens) for n in lengths)
        assert (r.tokens_kept, r.tokens_lost) == (kept, sum(lengths) - kept)
        assert r.documents_up_to == sum(n <= r.n_tokens for n in lengths)


def test_packing_makes_and_numbers_pieces_with_one_python_worker_per_task(docs, monkeypatch):
    written = []
    monkeypatch.setattr(packing, "materialize", lambda df, purpose: written.append(df) or materialize(df, purpose))
    packing.pack(packing.token_pieces(docs, default_tokenizer_path()))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_packing_plan_places_every_piece():
    rng = random.Random(3)
    for _ in range(20):
        counts = {rng.randint(1, 1000): rng.randint(1, 60) for _ in range(rng.randint(1, 200))}
        plan = packing.packing_plan(counts, 1000)
        assert all(sum(lengths) <= 1000 for _, lengths in plan)
        assert sum((Counter({s: n * k for s, k in Counter(x).items()}) for n, x in plan), Counter()) == counts


def test_repeated_passages_of_rows_with_equal_or_null_ids(spark):
    passage = "".join(random.Random(1).choices("abcdefg ", k=500))
    texts = [(1, "x"), (1, "before " + passage), (None, passage), (None, "short"), (2, None)]
    got = repeats.without_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    rows = sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept)) for r in got)
    assert rows == [(0, 5, b"short"), (0, 500, b""), (1, 1, b"x"), (1, 507, b"before "), (2, 0, b"")]


def test_repeated_passages(docs, empty):
    data = {i * 3: (t or "").encode() for i, t in enumerate(TEXTS)}
    seen = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    for r in repeats.without_repeats(docs).collect():
        b = data[r.doc_id]
        gone = {j for i in range(len(b) - 399) if seen[b[i : i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(r.kept) == bytes(x for i, x in enumerate(b) if i not in gone)
        assert sum(z - a for a, z in r.spans) == len(gone)
    assert repeats.without_repeats(empty).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y", "<p>ä</p>"), (2, None, None), (3, "u", ""), (7, "v", "<p>ä</p>"), (5, "w\r\nz", "a\r\n\r\nb" * 999)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, new_scratch_dir(spark, "test-warc"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 7: ("revisit", 1), 5: ("response", None),
    }
    assert all(got[i].payload_bytes == len((h or "").encode()) for i, _, h in pages)
    assert got[5].html == pages[4][2]
    assert warc.read_archives(warc.write_archives(table.limit(0), new_scratch_dir(spark, "test-warc"))).count() == 0


def test_main_text(spark):
    def page(i):
        return f"<nav>menu</nav><div><p>We ship worldwide</p><p>Story {i} &amp; more<p>Second  <b>part</b></div><div class='comments'>hi</div><footer>f</footer>"

    rows = [(i, "http://shop.example/" + str(i), page(i).replace("Second", f"Next {i}")) for i in range(5)]
    rows += [(10, None, None), (11, "http://x.example", "<article><h1>T</h1>a<br>b</article><p>other</p>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(table).collect()}
    assert got == {**{i: f"Story {i} & more\nNext {i} part" for i in range(5)}, 10: "", 11: "T\na b"}



def _page_texts(spark, pages: list[str | None]) -> list[str]:
    """The extracted texts of made-up pages of one host."""
    rows = [(i, f"http://news.example/{i}", p) for i, p in enumerate(pages)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_main_text_of_copies_on_one_host(spark):
    copies = [f"<article><h1>Title</h1><p>Same story</article><div class=ad>Offer {i // 2}</div>" for i in range(12)]
    others = [f"<article><h1>Title {i}</h1><p>Story {i}</article>" for i in range(3)]
    assert _page_texts(spark, copies + others) == ["Title\nSame story"] * 12 + [f"Title {i}\nStory {i}" for i in range(3)]
    assert _page_texts(spark, ["<h2>News</h2><p>a", "<h2>News</h2><p>a", "<h2>News</h2><p>b"]) == ["News\na", "News\na", "News\nb"]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'>{}<div class=sidebar>links</div></div>",
        "<form><div class='no-sidebar'><article>{}</article></div><div class=comments><p>hi</div></form>",
        "<div class='search-results'><div class=ad>buy</div>{}</div>",
        "<main><form>{}</form></main><div class=related><article>card</article></div>",
        "<div class='content has-sidebar'>{}</div><div id=comments>" + "<p>long replies of readers" * 9 + "</div>",
    ],
)
def test_main_text_in_wrappers_with_misleading_names(page):
    assert page_text.main_text(page.format("<p>A made-up story<p>with two parts")) == "A made-up story\nwith two parts"


def test_main_text_of_several_layouts_on_one_host(spark):
    first = [f"<div class=post-{i}><p>We ship worldwide<p>Story {i}</div>" for i in range(6)]
    second = [f"<table><tr><td>Call us<td><h2>Item {i}</h2></table>" for i in range(9)]
    expected = ["", "", "Not found", *(f"Story {i}" for i in range(6)), *(f"Item {i}" for i in range(9))]
    assert _page_texts(spark, [None, "", "<b>Not found</b>", *first, *second]) == expected


def test_headings_that_articles_share_stay(spark):
    parts = "<h1>Cake {0}</h1><p>Story {0}</p><h2>Ingredients</h2><p>List {0}</p><h2>Steps</h2><p>Bake {0}</p>"
    expected = [f"Cake {i}\nStory {i}\nIngredients\nList {i}\nSteps\nBake {i}" for i in range(8)]
    assert _page_texts(spark, [f"<article>{parts.format(i)}</article><p>Call us" for i in range(8)]) == expected
    assert _page_texts(spark, [f"<p>Welcome</p><div>{parts.format(i)}</div><p>Call us" for i in range(8)]) == expected


def _tree_scores(training: list[bytes], texts: list[bytes]) -> list[float]:
    """Log10 probability of each text by context-tree weighting, node by node."""
    depth = lm_score.DEPTH

    def steps(text: bytes):
        padded = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(padded)):
            for j in range(8):
                yield padded[i - depth : i], (1 << j) | (padded[i] >> (8 - j)), (padded[i] >> (7 - j)) & 1

    counts, children = {}, {}
    for text in training:
        for context, node, bit in steps(text):
            for d in range(depth + 1):
                here = context[depth - d :], node
                counts.setdefault(here, [0, 0])[bit] += 1
                if d:
                    children.setdefault((context[depth - d + 1 :], node), set()).add(here)

    def own(here) -> float:
        zeros, ones = counts[here]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def weighted(here) -> float:
        if len(here[0]) == depth:
            return own(here)
        x, y = own(here), sum(map(weighted, sorted(children[here])))
        return max(x, y) + math.log1p(math.exp(-abs(x - y))) - math.log(2)

    def probability(context: bytes, node: int, bit: int) -> float:
        mixed = 0.5
        path = [(context[depth - d :], node) for d in range(depth + 1) if (context[depth - d :], node) in counts]
        for here in reversed(path):
            estimate = (counts[here][bit] + 0.5) / (sum(counts[here]) + 1)
            share = 1 if here == path[-1] else math.exp(own(here) - weighted(here)) / 2
            mixed = share * estimate + (1 - share) * mixed
        return mixed

    return [sum(math.log10(probability(*step)) for step in steps(text)) for text in texts]


def test_context_trees_match_a_plain_version(spark):
    texts = [None, "", "a", "the cat sat on the mat", "The cat sat on the hat", "xyz \u00e9t\u00e9 the", "the cat " * 40]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = _by_id(lm_score.score_texts(table, F.col("doc_id") % 2 == 0))
    lower = [(t or "").encode().lower() for t in texts]
    for i, expected in enumerate(_tree_scores(lower[::2], lower)):
        assert math.isclose(rows[i].score, expected, rel_tol=1e-6)


def test_language_model_beats_single_words_on_held_out_texts(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    scores = lm_score.score_texts(table, F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base


def test_language_model(docs, empty):
    rows = _by_id(lm_score.score_texts(docs, F.col("doc_id") % 2 == 0))
    count = Counter(w for i, t in enumerate(TEXTS) if i % 2 == 0 for w in [*(t or "").encode().lower().split(), b""])
    total, distinct = sum(count.values()), len(count)
    for i, t in enumerate(TEXTS):
        words, r = [*(t or "").encode().lower().split(), b""], rows[i * 3]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
        assert r.score < 0
    assert lm_score.score_texts(empty, F.lit(True)).count() == 0


def test_languages_of_held_out_documents(spark, empty):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.train_language_model(table.filter("doc_id % 3 != 0"))
    held = table.filter("doc_id % 3 = 0").select("doc_id", "lang")
    right = language_id.predict_languages(table, model).join(held, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.predict_languages(odd, model).collect()} == {"und"}
    assert language_id.train_language_model(empty).machines == []


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "Some text.", None), (2, None, None), (3, "12 !?", None), (4, "Noch ein Text", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, table, "").collect()} == {1, 4}


def test_certainty_decides_only_below_that_of_held_out_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    model = language_id.train_language_model(table.filter("doc_id % 3 != 0"))
    certainty = language_id.least_certainty(table.filter("doc_id % 3 = 0"), model)
    scores = [r.score for r in language_id.predict_languages(table, model).filter("score > 0").collect()]
    assert certainty > 0 and sum(x < certainty for x in scores) <= len(scores) / 1000
    assert language_id.keep_identified(table, model, certainty=0.9).count() == sum(x >= 0.9 for x in scores)
