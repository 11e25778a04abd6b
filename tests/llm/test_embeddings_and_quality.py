"""Whitening, document quality and source wording against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parcelrank.llm import divergence, quality_rules, whitening

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, count int, term string, id string, kept string"


def _documents() -> list[tuple]:
    """Made-up documents with nulls, repeated rows and ids, upper case, symbols and repeated lines."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeßéñA", k=rng.randint(1, 4))) for _ in range(60)]
    rows = []
    for i in range(160):
        text = " ".join(rng.choices(words, k=rng.randint(1, 90))).replace(" a", rng.choice([" a", "\n", ".\n", "\t#"]))
        rows.append((i, text, rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "ß", None]), 1, "x", "y", "z"))
    line = "one line that is said again and again\n"
    odd = [None, "", " \n\t", "1234 56", line * 9, "word " * 30, "x" * 5000, "a b  "]
    rows += [(200 + i, t, "en", "odd", 1, None, None, None) for i, t in enumerate(odd)]
    rows += [(300, None, "tiny", "alone", 1, "", "", ""), (301, "few words", "tiny", "other", 1, "", "", "")]
    return rows + rows[:5] + [(None, *rows[7][1:])]


ROWS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOC_SCHEMA).repartition(3)


# ---- whitening ----


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) * [3, 2, 1, 1, 0.5, 0]).tolist()) for i in range(80)]
    rows += [(100 + i, rows[3][1]) for i in range(40)]
    rows += [(500, None), (501, []), (502, [1.0, None] * 3), (503, [float("nan")] * 6), (504, [float("-inf")] * 6)]
    return rows + [rows[0], (None, rows[1][1])]


def _plain_whitening(rows, weigh_copies=True):
    usable = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(np.array([v for _, v in usable]) * 64).astype(int) + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    return usable, n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9))


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_plain_version(spark, weigh_copies):
    rows = _vectors()
    vectors = spark.createDataFrame([(i, v, 0, "w") for i, v in rows], "vec_id bigint, embedding array<double>, n int, x string")
    got = whitening.whiten(vectors, weigh_copies=weigh_copies).toPandas()
    usable, n, deviation, whitened = _plain_whitening(rows, weigh_copies)
    # The last dimension is constant, so five components have variance.
    assert len(got) == 5 * len(usable) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for k in range(5):
        part = got[got.component == k + 1]
        pairs = sorted(zip(part.vec_id.fillna(-1), part.deviation, part.whitened))
        sign = np.sign(dict((i, w) for i, _, w in pairs)[2] * whitened[2, k])
        expected = sorted((-1 if i is None else i, d, w * sign) for (i, _), d, w in zip(usable, deviation, whitened[:, k]))
        assert [p[:2] for p in pairs] == [e[:2] for e in expected]
        assert np.allclose([p[2] for p in pairs], [e[2] for e in expected], atol=1e-9)
    assert abs(got.drop_duplicates("component").explained.sum() - 1) < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 0.5])], [(i, [1.0, 2.0]) for i in range(4)]):
        out = whitening.whiten(spark.createDataFrame(rows, schema))
        assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert out.count() == 0
    with pytest.raises(ValueError, match="dimensions"):
        whitening.whiten(spark.createDataFrame([(1, [0.5]), (2, [0.5, 1.0])], schema))


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(1, [3.0e7, 0.0]), (2, [-3.0e7, 1.0]), (3, [0.0, 0.0])]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = {r.vec_id: r.deviation for r in out.filter("component = 1").collect()}
    assert got[1] is None and got[2] is None and got[3] is not None


# ---- quality ----


def _plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_rule_statistics_equal_plain_version(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter((r["doc_id"], *(r[c] for c in names)) for r in quality_rules.rule_statistics(docs).collect())
    assert got == Counter((r[0], *_plain_statistics(r[1])) for r in ROWS)


def test_forest_rejects_unlike_documents_and_keeps_good_ones(spark):
    # Made-up prose, and made-up junk of capitals and symbols; a third of all are labelled.
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(500)]
    rows = []
    for i in range(900):
        text = " ".join(rng.choices(words, k=rng.randint(40, 200)))
        rows.append((i, "".join(w.upper() + " #&% " for w in text.split()) if i % 15 == 0 else text + "."))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 15 != 0)) for i in range(0, 900, 3)], "doc_id bigint, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs, labels).collect()}
    held_out = [i for i in range(900) if i % 3]
    good = [kept[i] for i in held_out if i % 15]
    assert sum(good) / len(good) > 0.95
    assert sum(kept[i] for i in range(0, 900, 15)) / 60 < 0.1


def test_quality_without_labels_or_documents(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    judged = quality_rules.judge_documents(docs, none).collect()
    assert len(judged) == len(ROWS)
    assert all(r.kept == (r.n_words >= 20 and 100 * r.n_repeat_words <= 30 * r.n_words) for r in judged)
    assert quality_rules.judge_documents(docs.limit(0), none).count() == 0


# ---- wording of sources ----


def _plain_divergence(rows) -> set[tuple]:
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= 10]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (count[t] + 2) // total for t in kept]

        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pair = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(own[s], own[o])), o.encode()) for o in names - {s}]
            term = [(-((p - q) ** 2 // (p + q)), t.encode()) for t, p, q in zip(kept, own[s], whole) if counts[lang, s][t] and p > q]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:10])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def _divergence_rows(docs):
    return {(r.lang, r.source, r.part, r.item, r.value, r.rank) for r in divergence.source_divergence(docs).collect()}


def test_divergence_equals_plain_version(docs):
    assert _divergence_rows(docs) == _plain_divergence(ROWS)


def test_divergence_over_several_blocks(docs, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    monkeypatch.setattr(divergence, "FRONT", 5)
    assert _divergence_rows(docs) == _plain_divergence(ROWS)


def test_divergence_of_no_documents(docs):
    assert divergence.source_divergence(docs.limit(0)).count() == 0
